SELECT CAST(GROUPING(start_station_id, end_station_id) AS INTEGER) AS grouping_level, start_station_id, end_station_id,
  count(*) AS trips, avg(time_spent) AS avg_time_spent, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips GROUP BY GROUPING SETS ((start_station_id, end_station_id), (start_station_id), (end_station_id), ())
