-- Boxes out at every moment of departure, counted one by one.
WITH s AS (
  SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, depart, retour
  FROM tronc_queteur WHERE deleted = false AND retour > depart
),
moments AS (SELECT DISTINCT ul_id, year, depart AS moment FROM s),
boxes AS (
  SELECT m.ul_id, m.year, m.moment, count(*) AS n
  FROM moments m JOIN s ON s.ul_id IS NOT DISTINCT FROM m.ul_id AND s.year = m.year
    AND s.depart <= m.moment AND s.retour > m.moment
  GROUP BY ALL
)
SELECT ul_id, year, n AS peak, moment AS peak_at FROM boxes
QUALIFY row_number() OVER (PARTITION BY ul_id, year ORDER BY n DESC, moment) = 1
