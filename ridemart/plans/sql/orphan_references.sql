, refs AS (
  SELECT 'trips' AS source, 'rider_id' AS reference, CAST(rider_id AS VARCHAR) AS v,
         rider_id IN (SELECT rider_id FROM riders) AS hit FROM trips
  UNION ALL SELECT 'trips', 'start_station_id', start_station_id,
         start_station_id IN (SELECT station_id FROM stations) FROM trips
  UNION ALL SELECT 'trips', 'end_station_id', end_station_id,
         end_station_id IN (SELECT station_id FROM stations) FROM trips
  UNION ALL SELECT 'payments', 'rider_id', CAST(rider_id AS VARCHAR),
         rider_id IN (SELECT rider_id FROM riders) FROM payments
), tagged AS (
  SELECT source, reference, v, CASE WHEN v IS NULL THEN 'null' WHEN NOT hit THEN 'unknown' END AS kind FROM refs
), grid AS (
  SELECT * FROM (VALUES ('trips', 'rider_id'), ('trips', 'start_station_id'), ('trips', 'end_station_id'),
                        ('payments', 'rider_id')) AS g(source, reference),
                (VALUES ('null'), ('unknown')) AS k(kind)
)
SELECT g.source, g.reference, g.kind, count(t.kind) AS rows, count(DISTINCT t.v) AS distinct_values
FROM grid g LEFT JOIN tagged t ON g.source = t.source AND g.reference = t.reference AND g.kind = t.kind
GROUP BY g.source, g.reference, g.kind
