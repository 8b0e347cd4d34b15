SELECT c.day_of_week, CAST(floor(minute(f.start_at) / 15) + 1 AS BIGINT) AS time_15_min,
  avg(f.time_spent) AS avg_time_spent, CAST(sum(f.time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips f JOIN calendar c ON f.start_at_date = c.date
GROUP BY 1, 2 ORDER BY 1, 2
