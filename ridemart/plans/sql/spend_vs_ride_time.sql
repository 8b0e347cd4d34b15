, spend AS (
  SELECT p.rider_id, c.month, c.year, CAST(sum(p.amount) AS DECIMAL(20, 0)) AS sum_amount
  FROM fact_payments p JOIN calendar c ON p.date = c.date GROUP BY 1, 2, 3
), rides AS (
  SELECT f.rider_id, c.month, c.year, CAST(sum(f.time_spent) AS BIGINT) AS sum_time_spent
  FROM fact_trips f JOIN calendar c ON f.start_at_date = c.date GROUP BY 1, 2, 3
)
SELECT s.rider_id, s.month, s.year, s.sum_amount, r.sum_time_spent
FROM spend s JOIN rides r ON s.rider_id = r.rider_id AND s.month = r.month AND s.year = r.year
