SELECT rider_age_at_time, avg(time_spent) AS avg_time_spent,
  CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips GROUP BY rider_age_at_time ORDER BY rider_age_at_time NULLS FIRST
