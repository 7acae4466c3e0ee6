-- Per unit and departure date, the day's amount and the running total within the year.
WITH d AS (
  SELECT ul_id, CAST(depart AS DATE) AS depart_date, CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS day_amount
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL AND ul_id IS NOT NULL
  GROUP BY ALL
)
SELECT d.ul_id, d.depart_date, d.day_amount,
  (SELECT CAST(sum(e.day_amount) AS DECIMAL(18,2)) FROM d e
   WHERE e.ul_id = d.ul_id AND year(e.depart_date) = year(d.depart_date) AND e.depart_date <= d.depart_date)
    AS running_amount
FROM d
