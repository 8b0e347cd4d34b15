, dated AS (
  SELECT *, TRY_CAST(delivered_on AS DATE) AS day FROM trip_deliveries
  WHERE regexp_full_match(trim(delivered_on), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), ends AS (
  SELECT last_day(CAST(m AS DATE)) AS as_of
  FROM (SELECT unnest(range(date_trunc('month', min(day))::TIMESTAMP, max(day)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS m FROM dated)
), known AS (
  SELECT as_of, start_at, ended_at FROM ends JOIN dated ON day <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, trip_id ORDER BY day DESC, record_id DESC) = 1
), times AS (
  SELECT as_of,
    CASE WHEN regexp_full_match(trim(start_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(start_at), 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(ended_at), 'T', ' ') AS TIMESTAMP) END AS e
  FROM known
)
SELECT as_of, CAST(year(s) AS INTEGER) AS year, CAST(month(s) AS INTEGER) AS month, count(*) AS trips,
  CAST(sum(epoch(e) - epoch(s)) AS BIGINT) AS seconds
FROM times WHERE s IS NOT NULL GROUP BY 1, 2, 3
