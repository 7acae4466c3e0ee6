-- Coin and note counts far above what 99% of the counted sessions stay within.
WITH c AS (
  UNPIVOT (SELECT id, ul_id, cent1, cents2, cents5, cents10, cents20, cents50, euro1, euro2, euro5, euro10,
             euro20, euro50, euro100, euro200, euro500
           FROM tronc_queteur WHERE deleted = false AND comptage IS NOT NULL)
  ON cent1, cents2, cents5, cents10, cents20, cents50, euro1, euro2, euro5, euro10, euro20, euro50, euro100,
     euro200, euro500
  INTO NAME denomination VALUE counted
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY denomination ORDER BY counted) AS upto,
    count(*) OVER (PARTITION BY denomination) AS n
  FROM c
),
usual AS (SELECT denomination, min(counted) AS usual_max FROM ranked WHERE upto * 100 >= n * 99 GROUP BY denomination),
face(denomination, cents) AS (
  VALUES ('cent1', 1), ('cents2', 2), ('cents5', 5), ('cents10', 10), ('cents20', 20), ('cents50', 50),
    ('euro1', 100), ('euro2', 200), ('euro5', 500), ('euro10', 1000), ('euro20', 2000), ('euro50', 5000),
    ('euro100', 10000), ('euro200', 20000), ('euro500', 50000)
)
SELECT c.id, c.denomination, c.ul_id, c.counted, u.usual_max,
  CAST(CAST(c.counted AS DECIMAL(18,2)) * f.cents / 100 AS DECIMAL(18,2)) AS value
FROM c JOIN usual u USING (denomination) JOIN face f USING (denomination)
WHERE c.counted > 10 * greatest(u.usual_max, 1)
