, rides AS (
  SELECT f.rider_id, c.year, f.start_station_id, f.time_spent, sum(f.time_spent) OVER (PARTITION BY f.rider_id, c.year) AS all_seconds
  FROM fact_trips f JOIN calendar c ON f.start_at_date = c.date WHERE f.time_spent > 0
), spend AS (
  SELECT p.rider_id, c.year, CAST(sum(p.amount) AS DOUBLE) AS spend
  FROM fact_payments p JOIN calendar c ON p.date = c.date GROUP BY 1, 2
)
SELECT r.year, true AS shared, start_station_id, count(*) AS rides, coalesce(sum(spend * time_spent / all_seconds), 0.0) AS spend
FROM rides r LEFT JOIN spend s ON r.rider_id = s.rider_id AND r.year = s.year GROUP BY r.year, start_station_id
UNION ALL
SELECT year, false, NULL, 0, coalesce(sum(spend), 0.0) FROM spend
WHERE (rider_id, year) NOT IN (SELECT rider_id, year FROM rides) GROUP BY year
