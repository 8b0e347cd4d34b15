SELECT * FROM dim_stations
