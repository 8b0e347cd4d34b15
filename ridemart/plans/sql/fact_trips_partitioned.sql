SELECT CAST(year(start_at_date) AS INTEGER) AS start_year, CAST(month(start_at_date) AS INTEGER) AS start_month,
  count(*) AS rows
FROM fact_trips GROUP BY 1, 2
