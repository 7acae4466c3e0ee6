-- Age of each cached history at 2026-07-01 and whether it may still be served.
WITH p AS (
  SELECT uid, try_strptime(historiqueTQLastUpdate, '%Y-%m-%dT%H:%M:%S.%gZ') AS history_updated,
    CAST(len(historiqueTQ) AS INTEGER) AS history_size
  FROM queteurs
)
SELECT uid, history_updated,
  CAST(date_sub('second', history_updated, TIMESTAMP '2026-07-01 00:00:00') AS BIGINT) AS age_seconds,
  history_size,
  coalesce(history_updated IS NOT NULL AND history_size IS NOT NULL
    AND date_sub('second', history_updated, TIMESTAMP '2026-07-01 00:00:00')
        <= CASE WHEN history_size > 0 THEN 300 ELSE 60 END, false) AS fresh
FROM p
