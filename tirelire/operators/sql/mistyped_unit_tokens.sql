-- Registrations with an unknown unit token, and the units with a token at most one edit away.
WITH tokens AS (
  SELECT ul_id, token_benevole AS token FROM ul_settings WHERE token_benevole IS NOT NULL
  UNION ALL
  SELECT ul_id, token_benevole_1j FROM ul_settings WHERE token_benevole_1j IS NOT NULL
),
unknown AS (
  SELECT request_id, ul_registration_token AS token FROM registration_requests r
  WHERE ul_registration_token IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM tokens t WHERE t.token = r.ul_registration_token)
),
close AS (
  SELECT r.request_id, t.ul_id FROM unknown r JOIN tokens t
    ON levenshtein(lower(trim(r.token, ' ')), lower(trim(t.token, ' '))) <= 1
)
SELECT u.request_id, CASE WHEN count(DISTINCT c.ul_id) = 1 THEN max(c.ul_id) END AS ul_id,
  count(DISTINCT c.ul_id) AS units
FROM unknown u LEFT JOIN close c ON c.request_id = u.request_id
GROUP BY u.request_id
