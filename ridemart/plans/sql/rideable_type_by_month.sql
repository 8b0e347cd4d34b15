, t AS (
  SELECT CAST(year(start_at_date) AS INTEGER) AS year, CAST(month(start_at_date) AS INTEGER) AS month,
    lower(regexp_replace(rideable_type, '^\s+|\s+$', '', 'g')) AS k
  FROM fact_trips WHERE start_at_date BETWEEN DATE '2015-01-01' AND DATE '2030-12-31'
)
SELECT year, month, count(*) FILTER (WHERE k = 'classic_bike') AS classic_bike,
  count(*) FILTER (WHERE k = 'electric_bike') AS electric_bike, count(*) FILTER (WHERE k = 'docked_bike') AS docked_bike,
  count(*) FILTER (WHERE k IS NULL OR k NOT IN ('classic_bike', 'electric_bike', 'docked_bike')) AS other
FROM t GROUP BY year, month
