, t AS (
  SELECT start_station_id, CAST(floor(epoch(start_at) / 900) * 900 AS BIGINT) AS w
  FROM trips_parsed WHERE start_at IS NOT NULL AND start_station_id IS NOT NULL
)
SELECT start_station_id, make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 900) * 1000000) AS window_end,
  count(*) AS departures
FROM t GROUP BY start_station_id, w
