, r AS (SELECT start_at AS s, ended_at AS e FROM fact_trips WHERE start_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at > start_at),
days AS (
  SELECT DISTINCT CAST(d AS DATE) AS day FROM r, LATERAL (SELECT unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d)
),
instants AS (
  SELECT CAST(day AS TIMESTAMP) AS t, day FROM days
  UNION SELECT s, CAST(s AS DATE) FROM r
),
cover AS (
  SELECT i.day, i.t, count(r.s) AS n FROM instants i LEFT JOIN r ON r.s <= i.t AND r.e > i.t GROUP BY i.day, i.t
)
SELECT day AS date, max(n) AS peak FROM cover GROUP BY day HAVING max(n) > 0
