-- Live planned sessions not yet both departed and returned.
SELECT id, ul_id, queteur_id, point_quete_id, tronc_id, depart_theorique, depart,
  CASE WHEN depart IS NULL THEN 'prepared' ELSE 'departed' END AS state
FROM tronc_queteur
WHERE deleted = false AND depart_theorique IS NOT NULL AND (depart IS NULL OR retour IS NULL)
