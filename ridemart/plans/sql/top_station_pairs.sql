, p AS (
  SELECT start_station_id, end_station_id, count(*) AS trips, avg(time_spent) AS avg_time_spent FROM fact_trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
  start_station_id, end_station_id, trips, avg_time_spent
FROM p ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20
