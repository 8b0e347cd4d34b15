SELECT * FROM dim_riders
