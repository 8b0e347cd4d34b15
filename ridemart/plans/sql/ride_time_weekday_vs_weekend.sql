SELECT CASE WHEN isodow(start_at_date) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day, is_member, count(*) AS trips,
  avg(time_spent) AS avg_time_spent, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips_plus WHERE start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
