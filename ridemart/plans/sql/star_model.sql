-- DuckDB definitions of the star model over the raw export views
-- trips, riders, payments and stations; each query's SQL builds on them.
dim_riders AS (
  SELECT CAST(rider_id AS INTEGER) AS rider_id, first, last, address,
    CASE WHEN regexp_full_match(trim(birthday), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(birthday) AS DATE) END AS birthday,
    CASE WHEN regexp_full_match(trim(account_start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(account_start_date) AS DATE) END AS account_start_date,
    CASE WHEN regexp_full_match(trim(account_end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(account_end_date) AS DATE) END AS account_end_date,
    CASE WHEN lower(trim(is_member)) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim(is_member)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_member
  FROM riders
),
dim_stations AS (
  SELECT station_id, name,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(trim(latitude) AS FLOAT) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(trim(longitude) AS FLOAT) END AS longitude
  FROM stations
),
calendar AS (
  SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year,
    CAST(quarter(d) AS INTEGER) AS quarter_of_year, CAST(month(d) AS INTEGER) AS month,
    CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
    CASE WHEN isodow(d) <= 5 THEN 'Y' ELSE 'N' END AS is_week_day
  FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) AS t(d)
),
trips_parsed AS (
  SELECT trip_id, rideable_type,
    CASE WHEN regexp_full_match(trim(start_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(start_at), 'T', ' ') AS TIMESTAMP) END AS start_at,
    CASE WHEN regexp_full_match(trim(ended_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(replace(trim(ended_at), 'T', ' ') AS TIMESTAMP) END AS ended_at,
    start_station_id, end_station_id, CAST(rider_id AS INTEGER) AS rider_id
  FROM trips
),
fact_trips_plus AS (
  SELECT t.trip_id, t.rideable_type, t.start_at, t.ended_at, t.start_station_id,
    t.end_station_id, t.rider_id,
    CAST(t.start_at AS DATE) AS start_at_date, CAST(t.ended_at AS DATE) AS ended_at_date,
    CAST(epoch(t.ended_at) - epoch(t.start_at) AS BIGINT) AS time_spent,
    CAST(trunc(round(
        12 * (year(t.start_at) - year(r.birthday)) + month(t.start_at) - month(r.birthday)
        + CASE WHEN day(t.start_at) = day(r.birthday)
                 OR (CAST(t.start_at AS DATE) = last_day(t.start_at) AND r.birthday = last_day(r.birthday))
               THEN 0.0
               ELSE (day(t.start_at) - day(r.birthday)
                     + (hour(t.start_at) * 3600 + minute(t.start_at) * 60 + second(t.start_at)) / 86400.0) / 31.0
          END, 8) / 12) AS INTEGER) AS rider_age_at_time,
    r.is_member, r.account_start_date, r.account_end_date
  FROM trips_parsed t JOIN dim_riders r ON t.rider_id = r.rider_id
),
fact_trips AS (
  SELECT trip_id, rideable_type, start_at, ended_at, start_station_id, end_station_id, rider_id,
    start_at_date, ended_at_date, time_spent, rider_age_at_time
  FROM fact_trips_plus
),
payments_parsed AS (
  SELECT CAST(payment_id AS INTEGER) AS payment_id,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(date) AS DATE) END AS date,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(round(TRY_CAST(trim(amount) AS DECIMAL(18, 4)), 0) AS DECIMAL(10, 0)) END AS amount,
    CAST(rider_id AS INTEGER) AS rider_id
  FROM payments
),
fact_payments_plus AS (
  SELECT p.payment_id, p.date, p.amount, p.rider_id,
    CAST(trunc(round(
        12 * (year(r.account_start_date) - year(r.birthday)) + month(r.account_start_date) - month(r.birthday)
        + CASE WHEN day(r.account_start_date) = day(r.birthday)
                 OR (r.account_start_date = last_day(r.account_start_date) AND r.birthday = last_day(r.birthday))
               THEN 0.0
               ELSE (day(r.account_start_date) - day(r.birthday)) / 31.0
          END, 8) / 12) AS INTEGER) AS rider_age_account_start,
    r.is_member
  FROM payments_parsed p JOIN dim_riders r ON p.rider_id = r.rider_id
),
fact_payments AS (
  SELECT payment_id, date, amount, rider_id, rider_age_account_start FROM fact_payments_plus
)
