, cal AS (SELECT * FROM calendar)
SELECT 'bronze_payments' AS table_name, count(*) AS row_count FROM payments
UNION ALL SELECT 'bronze_riders', count(*) FROM riders
UNION ALL SELECT 'bronze_stations', count(*) FROM stations
UNION ALL SELECT 'bronze_trips', count(*) FROM trips
UNION ALL SELECT 'dim_riders', count(*) FROM dim_riders
UNION ALL SELECT 'dim_stations', count(*) FROM dim_stations
UNION ALL SELECT 'dim_date', count(*) FROM cal
UNION ALL SELECT 'fact_trips', count(*) FROM fact_trips
UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments
UNION ALL SELECT 'gold_trips_time_per_age', count(DISTINCT coalesce(CAST(rider_age_at_time AS VARCHAR), 'null')) FROM fact_trips
UNION ALL SELECT 'gold_trips_time_per_membertype', count(DISTINCT coalesce(CAST(r.is_member AS VARCHAR), 'null'))
  FROM fact_trips f JOIN dim_riders r ON f.rider_id = r.rider_id
UNION ALL SELECT 'gold_trips_time_per_stations', count(*) FROM (SELECT DISTINCT start_station_id, end_station_id FROM fact_trips)
UNION ALL SELECT 'gold_payments_per_date', count(*) FROM (
  SELECT DISTINCT c.year, c.month FROM fact_payments p JOIN cal c ON p.date = c.date)
UNION ALL SELECT 'gold_payments_per_age', count(DISTINCT coalesce(CAST(rider_age_account_start AS VARCHAR), 'null')) FROM fact_payments
UNION ALL SELECT 'gold_trips_per_date', count(*) FROM (
  SELECT DISTINCT c.day_of_week, floor(minute(f.start_at) / 15) FROM fact_trips f JOIN cal c ON f.start_at_date = c.date)
UNION ALL SELECT 'gold_payments_per_rides', count(*) FROM (
  SELECT DISTINCT p.rider_id, c.month FROM fact_payments p JOIN cal c ON p.date = c.date)
UNION ALL SELECT 'gold_payments_per_rides_minutes', count(*) FROM (
  SELECT DISTINCT p.rider_id, c.month, c.year FROM fact_payments p JOIN cal c ON p.date = c.date
  INTERSECT
  SELECT DISTINCT f.rider_id, c.month, c.year FROM fact_trips f JOIN cal c ON f.start_at_date = c.date)
