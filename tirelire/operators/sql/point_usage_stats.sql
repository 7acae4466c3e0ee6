-- Per point, used or not, over live counted sessions of any unit.
SELECT p.id, p.ul_id, p.name,
  count(t.id) AS sessions, count(DISTINCT t.queteur_id) AS volunteers,
  CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount, max(t.depart) AS last_depart
FROM point_quete p
LEFT JOIN tronc_queteur t ON t.point_quete_id = p.id AND t.deleted = false AND t.comptage IS NOT NULL
GROUP BY p.id, p.ul_id, p.name
