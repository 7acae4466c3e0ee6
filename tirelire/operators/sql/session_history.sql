-- Each caller's counted 2026 sessions whose volunteer belongs to the caller's unit.
WITH ident AS (
  SELECT r.request_id, r.uid,
    TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul,
    TRY_CAST(NULLIF(regexp_extract(p.queteur_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pq
  FROM lookup_requests r JOIN queteurs p ON p.uid = r.uid
  WHERE r.endpoint = 'session_history'
),
s AS (
  SELECT i.request_id, i.uid, t.id, t.point_quete_id, pt.name AS point_quete, t.tronc_id,
    t.depart_theorique, t.depart, t.retour, t.comptage,
    CAST(t.cent1 * 0.01 + t.cents2 * 0.02 + t.cents5 * 0.05 + t.cents10 * 0.10 + t.cents20 * 0.20
      + t.cents50 * 0.50 + t.euro1 * 1 + t.euro2 * 2 + t.euro5 * 5 + t.euro10 * 10 + t.euro20 * 20
      + t.euro50 * 50 + t.euro100 * 100 + t.euro200 * 200 + t.euro500 * 500
      + t.don_cheque + t.don_creditcard AS DECIMAL(18,2)) AS amount,
    CAST(t.cent1 * 2.30 + t.cents2 * 3.06 + t.cents5 * 3.92 + t.cents10 * 4.10 + t.cents20 * 5.74
      + t.cents50 * 7.80 + t.euro1 * 7.50 + t.euro2 * 8.50 + t.euro5 * 0.60 + t.euro10 * 0.70
      + t.euro20 * 0.80 + t.euro50 * 0.90 + t.euro100 * 1.00 + t.euro200 * 1.10 + t.euro500 * 1.10
      AS DECIMAL(18,2)) AS weight,
    CAST(sign(date_sub('second', t.depart, t.retour))
       * ((abs(date_sub('second', t.depart, t.retour)) * 50 + 9) // 18) AS DECIMAL(18,0)) * 0.0001
      AS time_spent_in_hours,
    t.don_creditcard, t.don_cheque
  FROM ident i
  JOIN tronc_queteur t ON t.queteur_id = i.pq
  JOIN queteur q ON q.id = t.queteur_id AND q.ul_id = i.pul
  JOIN point_quete pt ON pt.id = t.point_quete_id
  WHERE t.deleted = false AND t.comptage IS NOT NULL AND year(t.depart) = 2026
)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY id DESC) AS INTEGER) AS position FROM s
