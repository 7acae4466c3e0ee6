-- Each unit with all units below it, found by walking down from it.
WITH RECURSIVE below(top, id) AS (
  SELECT id, id FROM ul
  UNION
  SELECT b.top, u.id FROM below b JOIN ul u ON u.id_structure_rattachement = b.id
),
s AS (
  SELECT ul_id, queteur_id, CAST(year(depart) AS INTEGER) AS year,
    cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS amount
  FROM tronc_queteur WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL
)
SELECT b.top AS ul_id, s.year, (SELECT count(*) FROM below g WHERE g.top = b.top) AS units,
  count(*) AS sessions, count(DISTINCT s.queteur_id) AS volunteers, CAST(sum(s.amount) AS DECIMAL(18,2)) AS amount
FROM below b JOIN s ON s.ul_id = b.id GROUP BY b.top, s.year
