, p AS (SELECT station_id, CAST(latitude AS DOUBLE) AS la, CAST(longitude AS DOUBLE) AS lo FROM dim_stations
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.station_id, b.station_id AS other,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.la - a.la) / 2), 2)
      + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS km
  FROM p a JOIN p b ON a.station_id <> b.station_id
), r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY km, other) AS k FROM d)
SELECT station_id, other AS nearest_station_id, km AS distance_km FROM r WHERE k = 1
