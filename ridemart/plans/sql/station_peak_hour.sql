, h AS (
  SELECT start_station_id, CAST(hour(start_at) AS INTEGER) AS hour, count(*) AS n FROM fact_trips
  WHERE start_station_id IS NOT NULL AND start_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY n DESC, hour) AS k,
    sum(n) OVER (PARTITION BY start_station_id) AS total FROM h
)
SELECT start_station_id, hour AS peak_hour, n AS peak_departures, CAST(total AS BIGINT) AS departures FROM r WHERE k = 1
