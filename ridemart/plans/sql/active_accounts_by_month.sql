, months AS (
  SELECT DISTINCT year, month, make_date(year, month, 1) AS first_day, last_day(make_date(year, month, 1)) AS last_day
  FROM calendar
)
SELECT m.year, m.month,
  count(r.rider_id) AS accounts, count(r.rider_id) FILTER (WHERE r.is_member) AS members
FROM months m LEFT JOIN dim_riders r
  ON r.account_start_date IS NOT NULL AND r.account_start_date <= m.last_day
 AND (r.account_end_date IS NULL OR r.account_end_date >= m.first_day)
 AND (r.account_end_date IS NULL OR r.account_end_date >= r.account_start_date)
GROUP BY m.year, m.month
