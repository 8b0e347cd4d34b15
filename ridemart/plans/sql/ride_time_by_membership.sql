SELECT r.is_member, avg(f.time_spent) AS avg_time_spent,
  CAST(sum(f.time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips f JOIN dim_riders r ON f.rider_id = r.rider_id GROUP BY r.is_member
