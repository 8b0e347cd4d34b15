, p AS (SELECT station_id, CAST(latitude AS DOUBLE) AS la, CAST(longitude AS DOUBLE) AS lo FROM dim_stations
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (
  SELECT lower(regexp_replace(f.rideable_type, '^\s+|\s+$', '', 'g')) AS k, f.time_spent,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.la - a.la) / 2), 2)
      + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS km
  FROM fact_trips f JOIN p a ON f.start_station_id = a.station_id JOIN p b ON f.end_station_id = b.station_id
)
SELECT k AS rideable_type, count(*) AS trips, avg(km) AS avg_distance_km,
  avg(km / (time_spent / 3600.0)) FILTER (WHERE time_spent > 0) AS avg_speed_kmh
FROM t GROUP BY k
