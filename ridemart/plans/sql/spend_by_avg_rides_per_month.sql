, rm AS (
  SELECT rider_id, year(start_at_date) AS y, month(start_at_date) AS m, count(*) AS n
  FROM fact_trips_plus WHERE is_member AND start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
  GROUP BY 1, 2, 3
), r AS (SELECT rider_id, CAST(floor(sum(n) / count(*)) AS BIGINT) AS rides_per_month FROM rm GROUP BY rider_id),
pm AS (
  SELECT rider_id, year(date) AS y, month(date) AS m, sum(amount) AS s
  FROM fact_payments_plus WHERE is_member AND date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
  GROUP BY 1, 2, 3
), p AS (SELECT rider_id, CAST(sum(s) AS DOUBLE) / count(*) AS monthly FROM pm GROUP BY rider_id)
SELECT r.rides_per_month, count(*) AS members, avg(p.monthly) AS avg_monthly_spend
FROM r JOIN p ON r.rider_id = p.rider_id GROUP BY r.rides_per_month
