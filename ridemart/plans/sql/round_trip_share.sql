SELECT lower(regexp_replace(rideable_type, '^\s+|\s+$', '', 'g')) AS rideable_type, count(*) AS trips,
  count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
  count(*) FILTER (WHERE start_station_id = end_station_id) / count(*) AS share
FROM fact_trips GROUP BY 1
