-- Per unit and issue, live sessions showing it.
WITH s AS (
  SELECT t.*, p.id AS pid, q.id AS qid, q.ul_id AS qul, cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard AS amt
  FROM tronc_queteur t
  LEFT JOIN point_quete p ON p.id = t.point_quete_id
  LEFT JOIN queteur q ON q.id = t.queteur_id
  WHERE t.deleted = false
),
i AS (
  SELECT ul_id, 'counted_without_depart' AS issue FROM s WHERE comptage IS NOT NULL AND depart IS NULL
  UNION ALL SELECT ul_id, 'return_before_depart' FROM s WHERE retour < depart
  UNION ALL SELECT ul_id, 'over_12_hours' FROM s WHERE retour > depart + INTERVAL 12 HOUR
  UNION ALL SELECT ul_id, 'missing_point' FROM s WHERE pid IS NULL
  UNION ALL SELECT ul_id, 'unknown_volunteer' FROM s WHERE qid IS NULL
  UNION ALL SELECT ul_id, 'unit_differs_from_volunteer' FROM s WHERE qid IS NOT NULL AND qul IS DISTINCT FROM ul_id
  UNION ALL SELECT ul_id, 'null_amount_when_counted' FROM s WHERE comptage IS NOT NULL AND amt IS NULL
)
SELECT ul_id, issue, count(*) AS sessions FROM i GROUP BY ALL
