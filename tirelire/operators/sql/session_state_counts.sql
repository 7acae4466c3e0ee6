-- Per unit, live sessions by their furthest state.
SELECT ul_id,
  CASE WHEN comptage IS NOT NULL THEN 'counted' WHEN retour IS NOT NULL THEN 'returned'
       WHEN depart IS NOT NULL THEN 'departed' ELSE 'prepared' END AS state,
  count(*) AS sessions
FROM tronc_queteur WHERE deleted = false
GROUP BY ALL
