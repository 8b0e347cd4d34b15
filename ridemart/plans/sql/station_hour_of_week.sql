SELECT start_station_id, CAST(isodow(start_at) AS INTEGER) AS weekday, CAST(hour(start_at) AS INTEGER) AS hour,
  count(*) AS departures, avg(time_spent) AS mean_time_spent
FROM fact_trips WHERE start_station_id IS NOT NULL AND start_at IS NOT NULL GROUP BY 1, 2, 3
