-- The caller's unit preference document if it has exactly one, else the defaults.
WITH ident AS (
  SELECT r.request_id, p.uid AS puid,
    TRY_CAST(NULLIF(regexp_extract(p.ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul
  FROM lookup_requests r LEFT JOIN queteurs p ON p.uid = r.uid
  WHERE r.endpoint = 'unit_prefs'
),
d AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(ul_id, '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT) AS pul,
    rq_display_daily_stats, rq_display_queteur_ranking, rq_autonomous_depart_and_return
  FROM ul_prefs
),
c AS (SELECT pul, count(*) AS k FROM d WHERE pul IS NOT NULL GROUP BY pul)
SELECT i.request_id,
  CASE WHEN i.puid IS NULL THEN 'no_profile' WHEN c.k = 1 THEN 'ok' ELSE 'default' END AS status,
  CASE WHEN i.puid IS NULL THEN NULL WHEN c.k = 1 THEN i.pul ELSE 0 END AS ul_id,
  CASE WHEN i.puid IS NOT NULL AND c.k = 1 THEN d.rq_display_daily_stats ELSE false END AS rq_display_daily_stats,
  CASE WHEN i.puid IS NOT NULL AND c.k = 1 THEN d.rq_display_queteur_ranking ELSE 'NON' END AS rq_display_queteur_ranking,
  CASE WHEN i.puid IS NOT NULL AND c.k = 1 THEN d.rq_autonomous_depart_and_return ELSE false END AS rq_autonomous_depart_and_return
FROM ident i LEFT JOIN c ON c.pul = i.pul
             LEFT JOIN d ON d.pul = i.pul AND c.k = 1
