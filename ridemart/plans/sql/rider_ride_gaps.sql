, d AS (SELECT DISTINCT rider_id, start_at_date AS d FROM fact_trips WHERE start_at_date IS NOT NULL),
g AS (SELECT rider_id, d, d - lag(d) OVER (PARTITION BY rider_id ORDER BY d) AS gap FROM d)
SELECT rider_id, count(*) AS riding_days, (max(d) - min(d)) / (count(*) - 1) AS avg_gap_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY rider_id HAVING count(*) >= 2
