-- The volunteer-year store after the rebuild: the statistics of enabled units.
SELECT * FROM (
WITH m AS (
  SELECT *,
    year(depart) AS yr,
    cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS amt,
    cent1 * 2.30 + cents2 * 3.06 + cents5 * 3.92 + cents10 * 4.10 + cents20 * 5.74
      + cents50 * 7.80 + euro1 * 7.50 + euro2 * 8.50 + euro5 * 0.60 + euro10 * 0.70
      + euro20 * 0.80 + euro50 * 0.90 + euro100 * 1.00 + euro200 * 1.10 + euro500 * 1.10 AS wgt,
    date_sub('minute', depart, retour) AS mins
  FROM tronc_queteur
),
g AS (
  SELECT m.ul_id, m.queteur_id, m.yr, q.first_name, q.last_name,
    sum(amt) AS amount, sum(don_creditcard) AS amount_cb, sum(wgt) AS weight,
    sum(mins) AS minutes, count(*) AS n, count(DISTINCT point_quete_id) AS np
  FROM m JOIN queteur q ON q.id = m.queteur_id AND q.active
  WHERE m.deleted = false AND m.comptage IS NOT NULL
  GROUP BY m.ul_id, m.queteur_id, m.yr, q.first_name, q.last_name
)
SELECT
  g.ul_id, g.queteur_id, CAST(g.yr AS INTEGER) AS year, g.first_name, g.last_name,
  CAST(g.amount AS DECIMAL(18,2)) AS amount,
  CAST(g.amount_cb AS DECIMAL(18,2)) AS amount_cb,
  CAST((SELECT CASE WHEN count(*) > 1 THEN error('several goals') ELSE max(y.amount) END
        FROM yearly_goal y WHERE y.ul_id = g.ul_id AND y.year = g.yr) AS DECIMAL(18,2))
    AS amount_year_objective,
  CAST(g.weight AS DECIMAL(18,2)) AS weight,
  CAST(g.minutes AS BIGINT) AS time_spent_in_minutes,
  CAST(g.n AS BIGINT) AS number_of_tronc_queteur,
  CAST(g.np AS BIGINT) AS number_of_point_quete,
  CAST((SELECT count(*) FROM point_quete p WHERE p.ul_id = g.ul_id) AS BIGINT)
    AS total_number_of_point_quete,
  CAST(coalesce((SELECT count(DISTINCT day(t.depart)) FROM tronc_queteur t
                 WHERE t.queteur_id = g.queteur_id AND year(t.depart) = g.yr), 0) AS BIGINT)
    AS number_of_days_quete
FROM g
) s WHERE ul_id IN (SELECT id FROM ul WHERE date_demarrage_rcq IS NOT NULL)
