, d AS (
  SELECT start_station_id AS station_id, start_at_date AS date, count(*) AS n FROM fact_trips
  WHERE start_station_id IS NOT NULL AND start_at_date IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT end_station_id AS station_id, ended_at_date AS date, count(*) AS n FROM fact_trips
  WHERE end_station_id IS NOT NULL AND ended_at_date IS NOT NULL GROUP BY 1, 2
), f AS (
  SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.date, a.date) AS date,
    coalesce(a.n, 0) - coalesce(d.n, 0) AS net
  FROM d FULL OUTER JOIN a ON d.station_id = a.station_id AND d.date = a.date
)
SELECT station_id, date, net,
  CAST(sum(net) OVER (PARTITION BY station_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS cumulative_net
FROM f
