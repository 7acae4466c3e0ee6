-- Profiles linked to a volunteer id that is missing or disagrees.
WITH p AS (
  SELECT uid,
    TRY_CAST(NULLIF(regexp_extract(queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS queteur_id,
    TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS ul_id
  FROM queteurs
),
c AS (
  SELECT p.*,
    CASE WHEN q.id IS NULL THEN 'missing_volunteer'
         WHEN q.firebase_uid IS NULL OR q.firebase_uid <> p.uid THEN 'uid_mismatch'
         WHEN q.ul_id IS NULL OR p.ul_id IS NULL OR q.ul_id <> p.ul_id THEN 'unit_mismatch' END AS issue
  FROM p LEFT JOIN queteur q ON q.id = p.queteur_id
  WHERE p.queteur_id > 0
)
SELECT * FROM c WHERE issue IS NOT NULL
