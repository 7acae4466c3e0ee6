-- Per unit and departure date, over live counted sessions with a departure.
SELECT ul_id, CAST(depart AS DATE) AS depart_date,
  count(*) AS sessions, count(DISTINCT queteur_id) AS volunteers,
  CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount,
  CAST(sum(cent1 * 2.30 + cents2 * 3.06 + cents5 * 3.92 + cents10 * 4.10 + cents20 * 5.74
      + cents50 * 7.80 + euro1 * 7.50 + euro2 * 8.50 + euro5 * 0.60 + euro10 * 0.70
      + euro20 * 0.80 + euro50 * 0.90 + euro100 * 1.00 + euro200 * 1.10 + euro500 * 1.10) AS DECIMAL(18,2)) AS weight,
  CAST(sum(date_sub('minute', depart, retour)) AS BIGINT) AS time_spent_in_minutes
FROM tronc_queteur
WHERE deleted = false AND comptage IS NOT NULL AND depart IS NOT NULL
GROUP BY ul_id, CAST(depart AS DATE)
