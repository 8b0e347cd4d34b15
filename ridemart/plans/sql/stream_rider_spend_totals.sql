SELECT CAST(rider_id AS BIGINT) AS rider_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(20, 0)) AS total_amount,
  max(date) AS last_date
FROM payments_parsed WHERE rider_id IS NOT NULL GROUP BY 1
