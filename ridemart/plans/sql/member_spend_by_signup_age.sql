, m AS (
  SELECT rider_id, rider_age_account_start, coalesce(sum(amount), 0) AS total
  FROM fact_payments_plus WHERE is_member GROUP BY rider_id, rider_age_account_start
)
SELECT rider_age_account_start, count(*) AS members, CAST(sum(total) AS DECIMAL(20, 0)) AS total_spend,
  CAST(sum(total) AS DOUBLE) / count(*) AS avg_spend_per_member
FROM m GROUP BY rider_age_account_start
