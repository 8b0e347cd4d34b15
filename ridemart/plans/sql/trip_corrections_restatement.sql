, newest AS (
  SELECT trip_id, start_at, ended_at, rider_id FROM trip_deliveries
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY delivered_on DESC, record_id DESC) = 1
), versions AS (
  SELECT 'before' AS version, start_at, ended_at, rider_id FROM trips
  UNION ALL SELECT 'after', start_at, ended_at, rider_id FROM newest
  UNION ALL SELECT 'after', start_at, ended_at, rider_id FROM trips
  WHERE trip_id IS NULL OR trip_id NOT IN (SELECT trip_id FROM newest)
), times AS (
  SELECT version,
    CASE WHEN regexp_full_match(trim(start_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(start_at), 'T', ' ') AS TIMESTAMP) END AS start_at,
    CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(ended_at), 'T', ' ') AS TIMESTAMP) END AS ended_at
  FROM versions JOIN dim_riders ON CAST(versions.rider_id AS INTEGER) = dim_riders.rider_id
)
SELECT CAST(year(start_at) AS INTEGER) AS year, CAST(month(start_at) AS INTEGER) AS month,
  count(*) FILTER (version = 'before') AS trips_before, count(*) FILTER (version = 'after') AS trips_after,
  CAST(sum(epoch(ended_at) - epoch(start_at)) FILTER (version = 'before') AS BIGINT) AS seconds_before,
  CAST(sum(epoch(ended_at) - epoch(start_at)) FILTER (version = 'after') AS BIGINT) AS seconds_after
FROM times GROUP BY 1, 2
