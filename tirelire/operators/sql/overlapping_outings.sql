-- Pairs of sessions in which one volunteer, or one box of a unit, was out twice at once.
WITH s AS (
  SELECT id, ul_id, queteur_id, tronc_id, depart, retour FROM tronc_queteur
  WHERE deleted = false AND retour > depart
)
SELECT k.kind, a.id AS first_id, b.id AS second_id,
  greatest(a.depart, b.depart) AS overlap_from, least(a.retour, b.retour) AS overlap_until
FROM s a
JOIN s b ON a.id < b.id AND a.depart < b.retour AND b.depart < a.retour
  AND (a.queteur_id = b.queteur_id OR (a.ul_id = b.ul_id AND a.tronc_id = b.tronc_id))
JOIN (VALUES ('volunteer'), ('box')) k(kind)
  ON CASE k.kind WHEN 'volunteer' THEN a.queteur_id = b.queteur_id ELSE a.ul_id = b.ul_id AND a.tronc_id = b.tronc_id END
