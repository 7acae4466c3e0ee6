-- Per session unit, 2026 measures of live counted sessions of any volunteer.
WITH m AS (
  SELECT *,
    cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS amt,
    cent1 * 2.30 + cents2 * 3.06 + cents5 * 3.92 + cents10 * 4.10 + cents20 * 5.74
      + cents50 * 7.80 + euro1 * 7.50 + euro2 * 8.50 + euro5 * 0.60 + euro10 * 0.70
      + euro20 * 0.80 + euro50 * 0.90 + euro100 * 1.00 + euro200 * 1.10 + euro500 * 1.10 AS wgt,
    date_sub('minute', depart, retour) AS mins
  FROM tronc_queteur
  WHERE deleted = false AND comptage IS NOT NULL AND year(depart) = 2026
),
g AS (
  SELECT ul_id,
    sum(amt) AS amount, sum(don_creditcard) AS amount_cb, sum(wgt) AS weight,
    sum(mins) AS minutes, count(*) AS n, count(DISTINCT point_quete_id) AS np,
    count(DISTINCT CAST(depart AS DATE)) AS cal,
    min(id) AS first_id
  FROM m GROUP BY ul_id
)
SELECT
  g.ul_id, 2026 AS year,
  CAST(g.amount AS DECIMAL(18,2)) AS amount,
  CAST(g.amount_cb AS DECIMAL(18,2)) AS amount_cb,
  CAST((SELECT CASE WHEN count(*) > 1 THEN error('several goals') ELSE max(y.amount) END
        FROM yearly_goal y WHERE y.ul_id = g.ul_id AND y.year = 2026) AS DECIMAL(18,2))
    AS amount_year_objective,
  CAST(g.weight AS DECIMAL(18,2)) AS weight,
  CAST(g.minutes AS BIGINT) AS time_spent_in_minutes,
  CAST(g.n AS BIGINT) AS number_of_tronc_queteur,
  CAST(g.np AS BIGINT) AS number_of_point_quete,
  CAST((SELECT count(*) FROM point_quete p WHERE p.ul_id = g.ul_id) AS BIGINT)
    AS total_number_of_point_quete,
  CAST(coalesce((SELECT count(DISTINCT day(t.depart)) FROM tronc_queteur t
                 WHERE t.queteur_id = (SELECT m2.queteur_id FROM m m2 WHERE m2.id = g.first_id
                                       AND m2.ul_id IS NOT DISTINCT FROM g.ul_id LIMIT 1)
                   AND year(t.depart) = 2026), 0) AS BIGINT)
    AS number_of_days_quete,
  CAST(g.cal AS BIGINT) AS number_of_calendar_days
FROM g
