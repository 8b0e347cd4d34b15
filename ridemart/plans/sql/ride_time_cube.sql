, t AS (
  SELECT CAST(floor(rider_age_at_time / 10) * 10 AS INTEGER) AS age_band, is_member,
    lower(regexp_replace(rideable_type, '^\s+|\s+$', '', 'g')) AS rideable_type, time_spent
  FROM fact_trips_plus
)
SELECT CAST(GROUPING(age_band, is_member, rideable_type) AS INTEGER) AS grouping_id, age_band, is_member, rideable_type,
  count(*) AS trips, CAST(sum(time_spent) AS BIGINT) AS sum_time_spent
FROM t GROUP BY CUBE (age_band, is_member, rideable_type)
