SELECT start_station_id, end_station_id, avg(time_spent) AS avg_time_spent,
  CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips GROUP BY start_station_id, end_station_id
