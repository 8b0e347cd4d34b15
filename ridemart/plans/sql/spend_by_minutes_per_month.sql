, s AS (
  SELECT rider_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(sum(amount) AS DECIMAL(20, 0)) AS sum_amount
  FROM fact_payments WHERE date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' GROUP BY 1, 2, 3
), t AS (
  SELECT rider_id, CAST(year(start_at_date) AS INTEGER) AS year, CAST(month(start_at_date) AS INTEGER) AS month,
    sum(time_spent) AS secs
  FROM fact_trips WHERE start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' GROUP BY 1, 2, 3
)
SELECT s.rider_id, s.year, s.month, s.sum_amount, coalesce(CAST(t.secs AS DOUBLE), 0.0) / 60.0 AS minutes_ridden
FROM s LEFT JOIN t ON s.rider_id = t.rider_id AND s.year = t.year AND s.month = t.month
