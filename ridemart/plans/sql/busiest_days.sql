, d AS (
  SELECT start_at_date AS date, count(*) AS trips, count(DISTINCT rider_id) AS riders,
    CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
  FROM fact_trips WHERE start_at_date IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, date) AS INTEGER) AS rank, date, trips, riders, sum_time_spent
FROM d ORDER BY trips DESC, date LIMIT 10
