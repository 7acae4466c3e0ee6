-- Per unit and year, volunteers active there, first-timers, and those active there the year before.
WITH u AS (
  SELECT DISTINCT ul_id, queteur_id, CAST(year(depart) AS INTEGER) AS year
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL
    AND ul_id IS NOT NULL AND queteur_id IS NOT NULL
)
SELECT a.ul_id, a.year, count(*) AS volunteers,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM u e WHERE e.queteur_id = a.queteur_id AND e.year < a.year))
    AS new_volunteers,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM u p WHERE p.ul_id = a.ul_id AND p.queteur_id = a.queteur_id
                                                   AND p.year = a.year - 1)) AS returning_volunteers
FROM u a
GROUP BY a.ul_id, a.year
