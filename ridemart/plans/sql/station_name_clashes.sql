, keyed AS (
  SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name_key, station_id FROM stations WHERE name IS NOT NULL
)
SELECT name_key, count(DISTINCT station_id) AS stations, list_sort(list(DISTINCT station_id)) AS station_ids
FROM keyed GROUP BY name_key HAVING count(DISTINCT station_id) >= 2
