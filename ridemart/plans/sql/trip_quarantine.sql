, t AS (SELECT t.*, p.start_at AS ps, p.ended_at AS pe FROM trips t POSITIONAL JOIN trips_parsed p),
tagged AS (
  SELECT trip_id, rideable_type, start_at, ended_at, start_station_id, end_station_id, rider_id,
    CASE WHEN rider_id IS NULL THEN 'missing_rider'
         WHEN NOT EXISTS (SELECT 1 FROM riders r WHERE r.rider_id = t.rider_id) THEN 'unknown_rider'
         WHEN ps IS NULL THEN 'bad_start_at'
         WHEN pe IS NULL THEN 'bad_ended_at'
         WHEN pe < ps THEN 'negative_duration'
         WHEN (start_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = t.start_station_id))
           OR (end_station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = t.end_station_id))
         THEN 'unknown_station'
    END AS reason
  FROM t
)
SELECT * FROM tagged WHERE reason IS NOT NULL
