-- One outcome per command: the caller's profile, the owned live session, the winner.
WITH p AS (
  SELECT uid,
    TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul,
    TRY_CAST(NULLIF(regexp_extract(queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pq
  FROM queteurs
),
c AS (
  SELECT u.*, p.uid IS NOT NULL AS has_profile, p.pul, p.pq,
    CASE WHEN u.isDepart THEN 'depart' ELSE 'retour' END AS field
  FROM tronc_updates u LEFT JOIN p ON p.uid = u.uid
),
a AS (
  SELECT c.* FROM c JOIN tronc_queteur t
    ON t.id = c.tqId AND t.deleted = false AND t.ul_id = c.pul AND t.queteur_id = c.pq
  WHERE c.has_profile
),
w AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY tqId, field ORDER BY seq DESC) = 1)
SELECT c.seq,
  CASE WHEN NOT c.has_profile THEN 'no_profile' WHEN a.seq IS NOT NULL THEN 'applied' ELSE 'no_match' END AS status,
  c.field,
  w.seq IS NOT NULL AS final
FROM c LEFT JOIN a ON a.seq = c.seq LEFT JOIN w ON w.seq = c.seq
