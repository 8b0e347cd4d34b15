, s AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, rider_id,
    CAST(sum(amount) AS DECIMAL(20, 0)) AS spend
  FROM fact_payments WHERE date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31' AND amount IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY spend DESC, rider_id) AS INTEGER) AS rank FROM s
)
SELECT year, month, rank, rider_id, spend FROM r WHERE rank <= 10
