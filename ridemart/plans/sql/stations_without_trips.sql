SELECT station_id, name FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.start_station_id = s.station_id OR t.end_station_id = s.station_id)
