, c AS (
  SELECT rider_id, year(account_start_date) AS cy, month(account_start_date) AS cm FROM dim_riders
  WHERE account_start_date IS NOT NULL
), sizes AS (SELECT cy, cm, count(*) AS cohort_size FROM c GROUP BY cy, cm),
act AS (
  SELECT DISTINCT f.rider_id, c.cy, c.cm,
    12 * (year(f.start_at_date) - c.cy) + (month(f.start_at_date) - c.cm) AS months_since
  FROM fact_trips f JOIN c ON f.rider_id = c.rider_id WHERE f.start_at_date IS NOT NULL
)
SELECT CAST(a.cy AS INTEGER) AS cohort_year, CAST(a.cm AS INTEGER) AS cohort_month, CAST(a.months_since AS INTEGER) AS months_since,
  s.cohort_size, count(*) AS active_riders, count(*) / s.cohort_size AS retention
FROM act a JOIN sizes s ON a.cy = s.cy AND a.cm = s.cm
WHERE a.months_since >= 0 GROUP BY a.cy, a.cm, a.months_since, s.cohort_size
