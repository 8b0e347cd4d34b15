, m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(sum(amount) AS DECIMAL(20, 0)) AS spend
  FROM fact_payments WHERE date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' GROUP BY 1, 2
)
SELECT a.year, a.month, a.spend, b.spend AS previous_spend, CAST(a.spend - b.spend AS DECIMAL(21, 0)) AS change
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
