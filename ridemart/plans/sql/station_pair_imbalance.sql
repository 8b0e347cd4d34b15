, t AS (
  SELECT least(start_station_id, end_station_id) AS a, greatest(start_station_id, end_station_id) AS b, start_station_id AS s
  FROM fact_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
)
SELECT a AS station_a, b AS station_b, count(*) FILTER (WHERE s = a) AS a_to_b, count(*) FILTER (WHERE s = b) AS b_to_a,
  count(*) FILTER (WHERE s = a) - count(*) FILTER (WHERE s = b) AS imbalance
FROM t GROUP BY a, b
