, p AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter_of_year,
    CAST(month(date) AS INTEGER) AS month, amount
  FROM fact_payments WHERE date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
)
SELECT CAST(GROUPING(year) + GROUPING(quarter_of_year) + GROUPING(month) AS INTEGER) AS level, year, quarter_of_year, month,
  count(*) AS payments, CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) AS HUGEINT) * 20000 + count(amount)) // nullif(2 * count(amount), 0)) * 0.0001 AS DECIMAL(14, 4)) AS avg_amount, CAST(sum(amount) AS DECIMAL(20, 0)) AS sum_amount
FROM p GROUP BY ROLLUP (year, quarter_of_year, month)
