-- Per unit and year, the amount beside the amount of the year before.
WITH a AS (
  SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL AND ul_id IS NOT NULL
  GROUP BY ALL
)
SELECT a.ul_id, a.year, a.amount, b.amount AS previous_amount,
  CAST(a.amount - b.amount AS DECIMAL(18,2)) AS amount_change
FROM a LEFT JOIN a b ON b.ul_id = a.ul_id AND b.year = a.year - 1
