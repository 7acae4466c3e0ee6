-- Profiles after copying the id of the last eligible volunteer (by unit, then id) of each uid.
WITH e AS (
  SELECT * FROM queteur
  WHERE firebase_uid IS NOT NULL AND id > 0 AND octet_length(encode(nivol)) >= 1 AND active
),
w AS (
  SELECT firebase_uid, id FROM e
  QUALIFY row_number() OVER (PARTITION BY firebase_uid ORDER BY ul_id DESC NULLS LAST, id DESC) = 1
)
SELECT p.uid,
  TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS ul_id,
  coalesce(w.id, TRY_CAST(NULLIF(regexp_extract(p.queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT)) AS queteur_id
FROM queteurs p LEFT JOIN w ON w.firebase_uid = p.uid
