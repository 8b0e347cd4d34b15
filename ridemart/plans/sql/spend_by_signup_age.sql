SELECT rider_age_account_start,
  CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) AS HUGEINT) * 20000 + count(amount))
       // nullif(2 * count(amount), 0)) * 0.0001 AS DECIMAL(14, 4)) AS avg_amount,
  CAST(sum(amount) AS DECIMAL(20, 0)) AS sum_amount
FROM fact_payments GROUP BY rider_age_account_start ORDER BY 1 NULLS FIRST
