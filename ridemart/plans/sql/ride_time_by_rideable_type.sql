SELECT lower(regexp_replace(rideable_type, '^\s+|\s+$', '', 'g')) AS rideable_type, count(*) AS trips,
  count(*) FILTER (WHERE time_spent < 0) AS negative_trips,
  avg(time_spent) AS avg_time_spent, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM fact_trips GROUP BY 1
