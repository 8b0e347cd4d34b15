SELECT CAST(dayofweek(start_at) + 1 AS INTEGER) AS day_of_week, CAST(hour(start_at) AS INTEGER) AS hour,
  CAST(floor(minute(start_at) / 15) + 1 AS BIGINT) AS time_15_min, count(*) AS trips,
  avg(time_spent) AS avg_time_spent, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips WHERE start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2, 3
