, versions AS (
  SELECT trip_id, count(*) AS copies FROM trips
  GROUP BY trip_id, rideable_type, start_at, ended_at, start_station_id, end_station_id, rider_id
)
SELECT trip_id, CAST(sum(copies) AS BIGINT) AS deliveries, count(*) AS versions, count(*) > 1 AS corrected
FROM versions GROUP BY trip_id HAVING sum(copies) > 1
