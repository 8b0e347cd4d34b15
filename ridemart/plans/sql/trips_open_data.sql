, t0 AS (
  SELECT *, start_station_id AS s, end_station_id AS e, start_at_date AS d, year(start_at_date) AS y, month(start_at_date) AS m
  FROM (SELECT DISTINCT * FROM fact_trips)
), n1 AS (SELECT *, count(DISTINCT rider_id) OVER (PARTITION BY s, e, d) AS n FROM t0),
n2 AS (SELECT * EXCLUDE (n), count(DISTINCT rider_id) OVER (PARTITION BY s, e, y, m) AS n FROM n1 WHERE n < 5),
n3 AS (SELECT * EXCLUDE (n), count(DISTINCT rider_id) OVER (PARTITION BY s, y, m) AS n FROM n2 WHERE n < 5),
n4 AS (SELECT * EXCLUDE (n), count(DISTINCT rider_id) OVER (PARTITION BY s, y) AS n FROM n3 WHERE n < 5),
published AS (
  SELECT 1 AS level, * FROM n1 WHERE n >= 5 UNION ALL SELECT 2, * FROM n2 WHERE n >= 5
  UNION ALL SELECT 3, * FROM n3 WHERE n >= 5 UNION ALL SELECT 4, * FROM n4 WHERE n >= 5
)
SELECT CAST(level AS INTEGER), s, CASE WHEN level <= 2 THEN e END, CAST(y AS INTEGER), CASE WHEN level <= 3 THEN CAST(m AS INTEGER) END,
  CASE WHEN level = 1 THEN d END, lower(trim(rideable_type)), CAST(floor(time_spent / 60.0) AS BIGINT)
FROM published
