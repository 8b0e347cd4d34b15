, rides AS (
  SELECT trip_id, start_station_id, end_station_id, time_spent FROM fact_trips
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND time_spent > 0
), routes AS (
  SELECT start_station_id, end_station_id, quantile_cont(time_spent, 0.25) AS low, quantile_cont(time_spent, 0.75) AS high
  FROM rides GROUP BY 1, 2
)
SELECT trip_id, start_station_id, end_station_id, time_spent, high + 3 * (high - low) AS limit_seconds
FROM rides JOIN routes USING (start_station_id, end_station_id) WHERE time_spent > high + 3 * (high - low)
