SELECT trip_id, rider_id, start_at_date, account_start_date, account_end_date,
  CASE WHEN start_at_date < account_start_date THEN 'before_start' ELSE 'after_end' END AS side
FROM fact_trips_plus
WHERE start_at_date IS NOT NULL
  AND (start_at_date < account_start_date OR start_at_date > account_end_date)
