-- The five nearest other points of each collection point, from all distances.
WITH p AS (
  SELECT id, radians(latitude) AS lat, radians(longitude) AS lon FROM point_quete
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
d AS (
  SELECT a.id AS point_quete_id, b.id AS near_point_id,
    CAST(round(2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))))) AS BIGINT) AS distance_m
  FROM p a JOIN p b ON a.id <> b.id
)
SELECT point_quete_id,
  CAST(row_number() OVER (PARTITION BY point_quete_id ORDER BY distance_m, near_point_id) AS INTEGER) AS position,
  near_point_id, distance_m
FROM d QUALIFY position <= 5
