, rides AS (
  SELECT rider_id, max(start_at_date) AS last_ride, count(*) AS rides
  FROM fact_trips WHERE start_at_date IS NOT NULL GROUP BY 1
), measures AS (
  SELECT r.rider_id, CAST((SELECT max(last_ride) FROM rides) - last_ride AS INTEGER) AS recency_days, rides,
    CAST(coalesce((SELECT sum(amount) FROM fact_payments p WHERE p.rider_id = r.rider_id), 0) AS DECIMAL(20, 0)) AS spend
  FROM rides r
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY rides) - 1) // count(*) OVER () AS INTEGER) AS rides_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM measures
