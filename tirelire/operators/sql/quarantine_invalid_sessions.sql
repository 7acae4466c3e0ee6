-- Live counted sessions failing a rule, with the first rule they fail.
WITH s AS (
  SELECT t.id, t.ul_id,
    CASE WHEN t.depart IS NULL THEN 'no_depart'
         WHEN t.retour IS NOT NULL AND t.retour < t.depart THEN 'negative_duration'
         WHEN (cent1 * 0.01 + cents2 * 0.02 + cents5 * 0.05 + cents10 * 0.10 + cents20 * 0.20
      + cents50 * 0.50 + euro1 * 1 + euro2 * 2 + euro5 * 5 + euro10 * 10 + euro20 * 20
      + euro50 * 50 + euro100 * 100 + euro200 * 200 + euro500 * 500
      + don_cheque + don_creditcard) IS NULL THEN 'null_amount'
         WHEN p.id IS NULL THEN 'unknown_point' END AS reason
  FROM tronc_queteur t LEFT JOIN point_quete p ON p.id = t.point_quete_id
  WHERE t.deleted = false AND t.comptage IS NOT NULL
)
SELECT * FROM s WHERE reason IS NOT NULL
