SELECT trip_id, rideable_type, start_at, ended_at, start_station_id, end_station_id,
  CAST(rider_id AS VARCHAR) AS rider_id
FROM trips
