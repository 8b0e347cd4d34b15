SELECT rider_id, CAST(year(start_at_date) AS INTEGER) AS year, CAST(month(start_at_date) AS INTEGER) AS month,
  count(*) AS trips, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent,
  count(DISTINCT start_station_id) AS start_stations, min(start_at) AS first_start
FROM fact_trips WHERE start_at_date IS NOT NULL GROUP BY 1, 2, 3
