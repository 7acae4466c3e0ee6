-- Leaderboard of active volunteers per session unit, largest amount first, NULL last.
WITH a AS (
  SELECT t.ul_id, t.queteur_id, q.first_name, q.last_name,
    CAST(sum(cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) AS DECIMAL(18,2)) AS amount
  FROM tronc_queteur t JOIN queteur q ON q.id = t.queteur_id AND q.active
  WHERE t.deleted = false 
  GROUP BY t.ul_id, t.queteur_id, q.first_name, q.last_name
)
SELECT *, CAST(row_number() OVER (PARTITION BY ul_id ORDER BY amount DESC NULLS LAST, queteur_id) AS INTEGER) AS position
FROM a
