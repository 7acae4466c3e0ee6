-- Per unit and year, live counted sessions and their amount.
SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, count(*) AS sessions,
  CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount
FROM tronc_queteur WHERE deleted = false AND comptage IS NOT NULL
GROUP BY ul_id, year(depart)
