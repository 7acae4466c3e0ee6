-- Every session cut at each full hour; its amount shared out by time.
WITH s AS (
  SELECT point_quete_id, depart, retour,
    CAST(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS DOUBLE) AS amount
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND retour > depart
    AND point_quete_id IN (SELECT id FROM point_quete)
),
cut AS (
  SELECT *, unnest(generate_series(date_trunc('hour', depart), retour, INTERVAL 1 HOUR)) AS h
  FROM s WHERE amount IS NOT NULL
),
part AS (
  SELECT point_quete_id, CAST(hour(h) AS INTEGER) AS hour, amount,
    epoch_us(least(retour, h + INTERVAL 1 HOUR)) - epoch_us(greatest(depart, h)) AS spent,
    epoch_us(retour) - epoch_us(depart) AS total
  FROM cut
)
SELECT point_quete_id, hour, sum(spent) / 3.6e9 AS hours_spent, sum(amount * spent / total) AS amount,
  sum(amount * spent / total) / (sum(spent) / 3.6e9) AS amount_per_hour
FROM part WHERE spent > 0 GROUP BY point_quete_id, hour
