-- Each caller's open sessions of their own unit, for active volunteers, with point details.
WITH ident AS (
  SELECT r.request_id, r.uid,
    TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul,
    TRY_CAST(NULLIF(regexp_extract(p.queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pq
  FROM lookup_requests r JOIN queteurs p ON p.uid = r.uid
  WHERE r.endpoint = 'prepared_sessions'
)
SELECT i.request_id, i.uid, t.id AS tronc_queteur_id, t.queteur_id, t.point_quete_id, t.tronc_id,
  t.depart_theorique, t.depart, pt.name, pt.latitude, pt.longitude, pt.address, pt.postal_code,
  pt.city, pt.advice, pt.localization
FROM ident i
JOIN tronc_queteur t ON t.queteur_id = i.pq AND t.ul_id = i.pul
JOIN queteur q ON q.id = t.queteur_id AND q.active
JOIN point_quete pt ON pt.id = t.point_quete_id
WHERE t.deleted = false AND t.depart_theorique IS NOT NULL AND (t.depart IS NULL OR t.retour IS NULL)
