SELECT payment_id, rider_id, date, amount,
  row_number() OVER w AS payment_number,
  CAST(sum(amount) OVER w AS DECIMAL(20, 0)) AS running_spend
FROM fact_payments WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY rider_id ORDER BY date, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
