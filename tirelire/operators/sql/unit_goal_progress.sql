-- Per unit and year, the amount against the goal of that unit and year.
WITH a AS (
  SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL
  GROUP BY ALL
),
g AS (
  SELECT a.*, (SELECT CASE WHEN count(*) > 1 THEN error('several goals') ELSE max(y.amount) END
               FROM yearly_goal y WHERE y.ul_id = a.ul_id AND y.year = a.year) AS goal
  FROM a
)
SELECT ul_id, year, amount, CAST(goal AS DECIMAL(18,2)) AS amount_year_objective,
  CASE WHEN goal <> 0 THEN CAST(CAST(amount AS DECIMAL(38,10)) / goal AS DOUBLE) END AS progress
FROM g
