-- Per volunteer, all-time live counted sessions of any unit.
SELECT q.id AS queteur_id, q.ul_id, count(t.id) AS sessions,
  CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount,
  min(t.depart) AS first_depart, max(t.depart) AS last_depart,
  count(DISTINCT year(t.depart)) AS years_active
FROM queteur q
LEFT JOIN tronc_queteur t ON t.queteur_id = q.id AND t.deleted = false AND t.comptage IS NOT NULL
GROUP BY q.id, q.ul_id
