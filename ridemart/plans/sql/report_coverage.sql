, rows_of AS (
  SELECT 'trips' AS source, rider_id, CAST(start_at AS DATE) AS date,
    CAST(epoch(ended_at) - epoch(start_at) AS BIGINT) AS seconds, NULL AS amount FROM trips_parsed
  UNION ALL SELECT 'payments', rider_id, date, NULL, amount FROM payments_parsed
), judged AS (
  SELECT *, rider_id IN (SELECT rider_id FROM dim_riders) AS known, date IN (SELECT date FROM calendar) AS dated,
    EXISTS (SELECT 1 FROM rows_of o WHERE o.source <> r.source AND o.rider_id = r.rider_id
      AND year(o.date) = year(r.date) AND month(o.date) = month(r.date)) AS both_sides
  FROM rows_of r
), reports(report, source, needs_date, needs_both) AS (
  VALUES ('ride_time_by_age', 'trips', false, false), ('ride_time_by_membership', 'trips', false, false),
    ('ride_time_by_station_pair', 'trips', false, false), ('ride_time_by_weekday_slot', 'trips', true, false),
    ('spend_vs_ride_time', 'trips', true, true), ('spend_by_month', 'payments', true, false),
    ('spend_by_signup_age', 'payments', false, false), ('spend_by_rider_month', 'payments', true, false),
    ('spend_vs_ride_time', 'payments', true, true)
)
SELECT report, source,
  CASE WHEN known IS NOT TRUE THEN 'no_rider' WHEN needs_date AND dated IS NOT TRUE THEN 'outside_calendar'
    WHEN needs_both AND NOT both_sides THEN 'one_sided_month' ELSE 'included' END AS outcome,
  count(*) AS rows, CAST(sum(seconds) AS BIGINT) AS total_seconds, CAST(sum(amount) AS DECIMAL(20, 0)) AS total_amount
FROM judged JOIN reports USING (source) GROUP BY 1, 2, 3
