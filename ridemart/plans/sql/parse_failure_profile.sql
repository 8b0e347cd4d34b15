, vals AS (
  SELECT 'payments' AS table_name, 'date' AS column_name, p.date AS v,
         CASE WHEN p.date IS NOT NULL AND q.date IS NULL THEN 1 ELSE 0 END AS bad
  FROM payments p POSITIONAL JOIN payments_parsed q
  UNION ALL
  SELECT 'payments', 'amount', p.amount, CASE WHEN p.amount IS NOT NULL AND q.amount IS NULL THEN 1 ELSE 0 END
  FROM payments p POSITIONAL JOIN payments_parsed q
  UNION ALL
  SELECT 'riders', 'birthday', r.birthday, CASE WHEN r.birthday IS NOT NULL AND d.birthday IS NULL THEN 1 ELSE 0 END
  FROM riders r POSITIONAL JOIN dim_riders d
  UNION ALL
  SELECT 'riders', 'account_start_date', r.account_start_date,
         CASE WHEN r.account_start_date IS NOT NULL AND d.account_start_date IS NULL THEN 1 ELSE 0 END
  FROM riders r POSITIONAL JOIN dim_riders d
  UNION ALL
  SELECT 'riders', 'account_end_date', r.account_end_date,
         CASE WHEN r.account_end_date IS NOT NULL AND d.account_end_date IS NULL THEN 1 ELSE 0 END
  FROM riders r POSITIONAL JOIN dim_riders d
  UNION ALL
  SELECT 'riders', 'is_member', r.is_member, CASE WHEN r.is_member IS NOT NULL AND d.is_member IS NULL THEN 1 ELSE 0 END
  FROM riders r POSITIONAL JOIN dim_riders d
  UNION ALL
  SELECT 'stations', 'latitude', s.latitude, CASE WHEN s.latitude IS NOT NULL AND d.latitude IS NULL THEN 1 ELSE 0 END
  FROM stations s POSITIONAL JOIN dim_stations d
  UNION ALL
  SELECT 'stations', 'longitude', s.longitude, CASE WHEN s.longitude IS NOT NULL AND d.longitude IS NULL THEN 1 ELSE 0 END
  FROM stations s POSITIONAL JOIN dim_stations d
  UNION ALL
  SELECT 'trips', 'start_at', t.start_at, CASE WHEN t.start_at IS NOT NULL AND q.start_at IS NULL THEN 1 ELSE 0 END
  FROM trips t POSITIONAL JOIN trips_parsed q
  UNION ALL
  SELECT 'trips', 'ended_at', t.ended_at, CASE WHEN t.ended_at IS NOT NULL AND q.ended_at IS NULL THEN 1 ELSE 0 END
  FROM trips t POSITIONAL JOIN trips_parsed q
)
SELECT table_name, column_name, count(*) AS rows, count(*) - count(v) AS null_values,
  CAST(sum(bad) AS BIGINT) AS bad_values, min(CASE WHEN bad = 1 THEN v END) AS example
FROM vals GROUP BY table_name, column_name
