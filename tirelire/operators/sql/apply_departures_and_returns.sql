-- Sessions after the winning departure and return commands.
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
SELECT t.id, t.ul_id, t.queteur_id, t.point_quete_id, t.tronc_id, t.depart_theorique,
  CASE WHEN d.seq IS NOT NULL THEN d.date ELSE t.depart END AS depart,
  CASE WHEN r.seq IS NOT NULL THEN r.date ELSE t.retour END AS retour,
  t.comptage, t.cent1, t.cents2, t.cents5, t.cents10, t.cents20, t.cents50, t.euro1, t.euro2,
  t.euro5, t.euro10, t.euro20, t.euro50, t.euro100, t.euro200, t.euro500,
  t.don_cheque, t.don_creditcard, t.deleted
FROM tronc_queteur t
LEFT JOIN w d ON d.tqId = t.id AND d.field = 'depart'
LEFT JOIN w r ON r.tqId = t.id AND r.field = 'retour'
