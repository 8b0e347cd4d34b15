, s AS (
  SELECT rider_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 0)) AS sum_amount
  FROM fact_payments WHERE date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' GROUP BY 1, 2, 3
)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM fact_trips f WHERE f.rider_id = s.rider_id AND year(f.start_at_date) = s.year
    AND month(f.start_at_date) = s.month AND f.start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31')
