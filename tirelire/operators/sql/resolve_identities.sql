-- Each request's caller mapped to the ids of its profile.
SELECT r.request_id, r.uid,
  CASE WHEN p.uid IS NULL THEN 'no_profile' ELSE 'ok' END AS status,
  TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS ul_id,
  TRY_CAST(NULLIF(regexp_extract(p.queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS queteur_id
FROM lookup_requests r LEFT JOIN queteurs p ON p.uid = r.uid
WHERE r.uid IS NOT NULL
