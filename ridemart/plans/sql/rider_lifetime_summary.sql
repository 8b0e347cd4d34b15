, t AS (
  SELECT rider_id, count(*) AS trips, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent,
    min(start_at) AS first_start, max(start_at) AS last_start
  FROM fact_trips GROUP BY rider_id
), p AS (
  SELECT rider_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 0)) AS total_spend
  FROM fact_payments GROUP BY rider_id
)
SELECT r.rider_id, r.is_member, coalesce(t.trips, 0) AS trips, t.sum_time_spent, t.first_start, t.last_start,
  coalesce(p.payments, 0) AS payments, p.total_spend
FROM dim_riders r LEFT JOIN t ON r.rider_id = t.rider_id LEFT JOIN p ON r.rider_id = p.rider_id
