-- Per unit and year, denomination counts and gifts of live counted sessions.
SELECT ul_id, CAST(year(depart) AS INTEGER) AS year, count(*) AS sessions,
  CAST(sum(cent1) AS BIGINT) AS cent1,
  CAST(sum(cents2) AS BIGINT) AS cents2,
  CAST(sum(cents5) AS BIGINT) AS cents5,
  CAST(sum(cents10) AS BIGINT) AS cents10,
  CAST(sum(cents20) AS BIGINT) AS cents20,
  CAST(sum(cents50) AS BIGINT) AS cents50,
  CAST(sum(euro1) AS BIGINT) AS euro1,
  CAST(sum(euro2) AS BIGINT) AS euro2,
  CAST(sum(euro5) AS BIGINT) AS euro5,
  CAST(sum(euro10) AS BIGINT) AS euro10,
  CAST(sum(euro20) AS BIGINT) AS euro20,
  CAST(sum(euro50) AS BIGINT) AS euro50,
  CAST(sum(euro100) AS BIGINT) AS euro100,
  CAST(sum(euro200) AS BIGINT) AS euro200,
  CAST(sum(euro500) AS BIGINT) AS euro500,
  CAST(sum(don_cheque) AS DECIMAL(18,2)) AS don_cheque, CAST(sum(don_creditcard) AS DECIMAL(18,2)) AS don_creditcard
FROM tronc_queteur WHERE deleted = false AND comptage IS NOT NULL
GROUP BY ul_id, year(depart)
