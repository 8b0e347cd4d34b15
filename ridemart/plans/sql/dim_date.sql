, d AS (SELECT CAST(t AS DATE) AS date FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS r(t))
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_int, date,
  CAST(year(date) AS INTEGER) AS year, strftime(date, '%B') AS calendar_month, CAST(month(date) AS INTEGER) AS month,
  strftime(date, '%A') AS calendar_day, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
  CAST(isodow(date) AS INTEGER) AS day_of_week_start_monday,
  CASE WHEN isodow(date) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day, CAST(day(date) AS INTEGER) AS day_of_month,
  CASE WHEN date = last_day(date) THEN 'Y' ELSE 'N' END AS is_last_day_of_month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year, CAST(weekofyear(date) AS INTEGER) AS week_of_year_iso,
  CAST(quarter(date) AS INTEGER) AS quarter_of_year
FROM d
