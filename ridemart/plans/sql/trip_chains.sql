, t AS (SELECT DISTINCT * FROM fact_trips WHERE start_at IS NOT NULL),
o AS (
  SELECT rider_id, start_at, start_station_id,
    lag(end_station_id) OVER w AS prev_end_station, lag(ended_at) OVER w AS prev_ended_at,
    row_number() OVER w AS rn
  FROM t WINDOW w AS (PARTITION BY rider_id ORDER BY start_at, trip_id, ended_at NULLS LAST)
)
SELECT rider_id, count(*) AS trips,
  count(*) FILTER (WHERE rn > 1 AND prev_end_station IS NOT NULL AND start_station_id = prev_end_station
                   AND prev_ended_at IS NOT NULL AND start_at >= prev_ended_at
                   AND epoch(start_at) - epoch(prev_ended_at) <= 1800) AS links
FROM o GROUP BY rider_id HAVING links > 0
