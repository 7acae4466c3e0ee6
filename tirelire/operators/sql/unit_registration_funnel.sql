-- Per unit, requests whose token names exactly one settings row of it, and profiles by approval.
WITH t AS (
  SELECT DISTINCT id, ul_id, token FROM (
    SELECT id, ul_id, token_benevole AS token FROM ul_settings
    UNION ALL SELECT id, ul_id, token_benevole_1j FROM ul_settings
  ) WHERE token IS NOT NULL
),
one AS (SELECT token, min(ul_id) AS ul_id FROM t GROUP BY token HAVING count(*) = 1),
r AS (
  SELECT one.ul_id, count(*) AS n FROM registration_requests q JOIN one ON one.token = q.ul_registration_token
  GROUP BY one.ul_id
),
p AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS ul_id,
    count(*) FILTER (WHERE registration_approved IS NULL) AS pending,
    count(*) FILTER (WHERE registration_approved) AS approved,
    count(*) FILTER (WHERE NOT registration_approved) AS rejected
  FROM queteurs GROUP BY 1
)
SELECT u.id AS ul_id, coalesce(r.n, 0) AS registrations, coalesce(p.pending, 0) AS pending_profiles,
  coalesce(p.approved, 0) AS approved_profiles, coalesce(p.rejected, 0) AS rejected_profiles
FROM ul u LEFT JOIN r ON r.ul_id = u.id LEFT JOIN p ON p.ul_id = u.id
