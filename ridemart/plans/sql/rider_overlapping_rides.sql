, rides AS (
  SELECT rider_id, trip_id, min(start_at) AS s, max(ended_at) AS e FROM fact_trips WHERE ended_at > start_at GROUP BY 1, 2
), met AS (
  SELECT rider_id, trip_id, EXISTS (SELECT 1 FROM rides o
    WHERE o.rider_id = r.rider_id AND o.trip_id <> r.trip_id AND o.s < r.e AND o.e > r.s) AS met
  FROM rides r
), changes AS (
  SELECT rider_id, moment, sum(change) AS change
  FROM (SELECT rider_id, s AS moment, 1 AS change FROM rides UNION ALL SELECT rider_id, e, -1 FROM rides) GROUP BY 1, 2
), at_once AS (
  SELECT rider_id, sum(change) OVER w AS n, epoch(lead(moment) OVER w) - epoch(moment) AS seconds
  FROM changes WINDOW w AS (PARTITION BY rider_id ORDER BY moment)
), busy AS (
  SELECT rider_id, CAST(max(n) AS BIGINT) AS most_at_once, CAST(sum(seconds) AS BIGINT) AS overlap_seconds
  FROM at_once WHERE n > 1 GROUP BY 1
)
SELECT rider_id, count(*) AS rides, count(*) FILTER (met) AS overlapping_rides, any_value(most_at_once), any_value(overlap_seconds)
FROM met JOIN busy USING (rider_id) GROUP BY 1
