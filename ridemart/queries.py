"""Runnable queries: each takes a SparkSession and a folder of raw exports.

The folder holds `trips`, `riders`, `payments` and `stations` exports as
Parquet (`<dir>/<table>.parquet`). Every function returns a DataFrame built
from the whole tables. Landing tables, dimensions, facts and core reports are
also stored in the warehouse, and the stored rows returned. Those, and graph,
nearest-station, zone, forecast, learned, storage and streaming queries, run jobs
when called; the others are lazy. All but storage and streaming queries also take
a `Star` in place of the folder, set up for CSV exports, cents or other calendar bounds.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.plans import (
    corrections,
    coverage,
    learning,
    open_data,
    pipeline,
    quality,
    rebalancing,
    reports,
    rider_analytics,
    rider_scores,
    shared_accounts,
    spend_analytics,
    station_revenue,
    trip_analytics,
)
from ridemart.plans.model import Star
from ridemart.sources.storage import state_folder
from ridemart.sources.warehouse import Warehouse
from ridemart.streaming import jobs as stream_jobs
from ridemart.streaming.warehouse import update_warehouse


def _star(spark: SparkSession, source_dir: str | Star) -> Star:
    return source_dir if isinstance(source_dir, Star) else Star.from_dir(spark, source_dir)


def _stored(spark: SparkSession, table: str, rows: DataFrame, *order: str) -> DataFrame:
    """Replace warehouse table `table` with `rows` and return what was stored, sorted by `order`."""
    stored = Warehouse(spark).store(rows, table)
    return stored.orderBy(*[F.col(k).asc_nulls_first() for k in order]) if order else stored


# ------------------------------------------------------------- landing tables


def ingest_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "bronze_payments", _star(spark, source_dir).landing("payments"))


def ingest_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "bronze_riders", _star(spark, source_dir).landing("riders"))


def ingest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "bronze_stations", _star(spark, source_dir).landing("stations"))


def ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "bronze_trips", _star(spark, source_dir).landing("trips"))


# ------------------------------------------------------ dimensions and facts


def dim_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_riders", _star(spark, source_dir).dim_riders())


def dim_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "dim_stations", _star(spark, source_dir).dim_stations())


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_date()


def fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "fact_trips", _star(spark, source_dir).fact_trips())


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "fact_payments", _star(spark, source_dir).fact_payments())


# -------------------------------------------------------------------- reports


def ride_time_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    report = reports.ride_time_by_age(_star(spark, source_dir).fact_trips(), sort=False)
    return _stored(spark, "gold_trips_time_per_age", report, "rider_age_at_time")


def ride_time_by_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    report = reports.ride_time_by_membership(_star(spark, source_dir).trips_enriched())
    return _stored(spark, "gold_trips_time_per_membertype", report)


def ride_time_by_station_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    report = reports.ride_time_by_station_pair(_star(spark, source_dir).fact_trips())
    return _stored(spark, "gold_trips_time_per_stations", report)


def spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    report = reports.spend_by_month(s.fact_payments(), s.dim_date(), days=s.calendar_days, sort=False)
    return _stored(spark, "gold_payments_per_date", report, "year", "quarter_of_year", "month")


def spend_by_signup_age(spark: SparkSession, source_dir: str) -> DataFrame:
    report = reports.spend_by_signup_age(_star(spark, source_dir).fact_payments(), sort=False)
    return _stored(spark, "gold_payments_per_age", report, "rider_age_account_start")


def ride_time_by_weekday_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    report = reports.ride_time_by_weekday_slot(s.trips_enriched(), s.dim_date(), days=s.calendar_days, sort=False)
    return _stored(spark, "gold_trips_per_date", report, "day_of_week", "time_15_min")


def spend_by_rider_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    report = reports.spend_by_rider_month(s.fact_payments(), s.dim_date(), days=s.calendar_days, sort=False)
    return _stored(spark, "gold_payments_per_rides", report, "rider_id", "month")


def spend_vs_ride_time(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    both = reports.spend_vs_ride_time(s.typed_payments(), s.typed_trips(), s.dim_date(), days=s.calendar_days)
    return _stored(spark, "gold_payments_per_rides_minutes", s.of_known_riders(both))


# ----------------------------------------------------------------- data quality


def report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.report_coverage(_star(spark, source_dir))


def ride_figures_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    return corrections.ride_figures_as_known(_star(spark, source_dir).exports.read("trip_deliveries"))


def trips_open_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_data.trips_open_data(_star(spark, source_dir).fact_trips())


def trips_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trips_distinct(_star(spark, source_dir).exports.trips())


def trip_redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trip_redelivery_report(_star(spark, source_dir).exports.trips())


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _star(spark, source_dir).exports
    return quality.orphan_references(e.trips(), e.payments(), e.riders(), e.stations())


def stations_without_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _star(spark, source_dir).exports
    return quality.stations_without_trips(e.stations(), e.trips())


def station_name_clashes(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.station_name_clashes(_star(spark, source_dir).exports.stations())


def rider_account_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.rider_account_anomalies(_star(spark, source_dir).exports.riders())


def trips_outside_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trips_outside_account(_star(spark, source_dir).trips_enriched())


def parse_failure_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    e = _star(spark, source_dir).exports
    return quality.parse_failure_profile({t: e.read(t) for t in ("payments", "riders", "stations", "trips")})


def payment_amount_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.payment_amount_audit(_star(spark, source_dir).exports.payments())


# --------------------------------------------------------------- trip analytics


def ride_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.ride_duration_histogram(_star(spark, source_dir).fact_trips())


def ride_time_by_hour_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return trip_analytics.ride_time_by_hour_slot(s.trips_enriched(), s.in_calendar)


def ride_time_by_station_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.ride_time_by_station_sets(_star(spark, source_dir).fact_trips())


def ride_time_weekday_vs_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return trip_analytics.ride_time_weekday_vs_weekend(s.trips_enriched(), s.in_calendar)


def ride_time_by_rideable_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.ride_time_by_rideable_type(_star(spark, source_dir).fact_trips())


def ride_time_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.ride_time_cube(_star(spark, source_dir).trips_enriched())


def rideable_type_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return trip_analytics.rideable_type_by_month(s.fact_trips(), s.in_calendar)


def round_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.round_trip_share(_star(spark, source_dir).fact_trips())


def busiest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.busiest_days(_star(spark, source_dir).fact_trips())


def approx_ride_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.approx_ride_time_quantiles(_star(spark, source_dir).trips_enriched())


def approx_distinct_riders_by_station_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.approx_distinct_riders_by_station_month(_star(spark, source_dir).fact_trips())


def approx_heavy_station_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.approx_heavy_station_pairs(_star(spark, source_dir).fact_trips())


def stratified_trip_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.stratified_trip_sample(_star(spark, source_dir).fact_trips())


def concurrent_rides_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.concurrent_rides_peak(_star(spark, source_dir).trips_enriched())


# -------------------------------------------------------------- rider analytics


def rider_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return s.of_known_riders(rider_analytics.rider_monthly_activity(s.typed_trips()))


def rider_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return rider_analytics.rider_lifetime_summary(s.dim_riders(), s.typed_trips(), s.typed_payments())


def active_accounts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return rider_analytics.active_accounts_by_month(s.dim_riders(), s.dim_date(), s.calendar_begin, s.calendar_end)


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return rider_analytics.signup_cohort_retention(s.dim_riders(), s.fact_trips())


def trip_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return s.of_known_riders(rider_analytics.trip_chains(s.typed_trips()))


def rider_ride_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return rider_analytics.rider_ride_gaps(_star(spark, source_dir).fact_trips())


def rider_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return rider_scores.rider_value_scores(s.typed_trips(), s.typed_payments(), s.dim_riders())


def rider_overlapping_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return shared_accounts.rider_overlapping_rides(s.typed_trips(), s.dim_riders())


def rider_churn_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return rider_analytics.rider_churn_by_cohort(star.fact_trips(), star.dim_riders())


def route_duration_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trip_analytics.route_duration_outliers(_star(spark, source_dir).fact_trips())


def trip_merge_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trip_merge_history(spark.read.parquet(f"{source_dir}/trip_deliveries.parquet"))


# -------------------------------------------------------------- spend analytics


def spend_rollup_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.spend_rollup_by_period(s.fact_payments(), s.in_calendar)


def member_spend_by_signup_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_analytics.member_spend_by_signup_age(_star(spark, source_dir).payments_enriched())


def spend_by_avg_rides_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.spend_by_avg_rides_per_month(s.payments_enriched(), s.trips_enriched(), s.in_calendar)


def spend_by_minutes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.spend_by_minutes_per_month(s.fact_payments(), s.fact_trips(), s.in_calendar)


def payments_without_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.payments_without_rides(s.fact_payments(), s.fact_trips(), s.in_calendar)


def top_spenders_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.top_spenders_per_month(s.fact_payments(), s.in_calendar)


def running_spend_per_rider(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_analytics.running_spend_per_rider(_star(spark, source_dir).fact_payments())


def spend_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return spend_analytics.spend_month_over_month(s.fact_payments(), s.in_calendar)


# ------------------------------------------------------------ station analytics


def spend_by_start_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return station_revenue.spend_by_start_station(_star(spark, source_dir))


def rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return rebalancing.rebalancing_plan(s.fact_trips(), s.dim_stations())


# -------------------------------------------------------- stored warehouse


def warehouse_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all seventeen jobs and store their tables; one row per stored table."""
    return pipeline.rebuild(spark, source_dir)


def trip_corrections_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply delivered corrections to the stored trips and their reports; each month's figures before and after."""
    return corrections.restate_trips(Warehouse(spark), _star(spark, source_dir))


def fact_trips_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the trips fact partitioned by start year and month; rows per partition."""
    key = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    path = f"{Warehouse(spark).root}/fact_trips_by_start_month/{key}/v={uuid.uuid4().hex[:12]}"
    stored = pipeline.write_partitioned_by_month(_star(spark, source_dir).fact_trips(), path, new_folder=True)
    return pipeline.rows_per_partition(stored)


def trip_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store clean and quarantined raw trips; returns the quarantined rows."""
    e = _star(spark, source_dir).exports
    return pipeline.store_quarantine(Warehouse(spark), e.trips(), e.riders(), e.stations())


# ---------------------------------------------------------------- streaming


def _stream_source(source_dir: str, table: str) -> str:
    """Deliveries of a table are the Parquet files named `<table>*.parquet`."""
    return f"{source_dir.rstrip('/')}/{table}*.parquet"


def stream_ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land new trip deliveries in the table stream_bronze_trips."""
    src = _stream_source(source_dir, "trips")
    state = state_folder(spark, "ingest_trips", src)
    landed = stream_jobs.run_ingest_trips(spark, src, state)
    Warehouse(spark).adopt("stream_bronze_trips", f"{state}/landing")
    return landed


def stream_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land new deliveries of all exports and bring the seventeen tables up to date."""
    return update_warehouse(spark, source_dir, state_folder(spark, "warehouse", source_dir), Warehouse(spark))


def stream_trip_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _stream_source(source_dir, "trips")
    return stream_jobs.run_trip_dedup(spark, src, state_folder(spark, "trip_dedup", src))


def stream_station_departures_15min(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _stream_source(source_dir, "trips")
    return stream_jobs.run_station_departures(
        spark, src, state_folder(spark, "station_departures", src)
    )


def stream_station_departures_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _stream_source(source_dir, "trips")
    return stream_jobs.run_station_departures(
        spark, src, state_folder(spark, "station_departures_wm", src), watermark="2 hours"
    )


def stream_rider_spend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _stream_source(source_dir, "payments")
    totals = stream_jobs.run_rider_spend_totals(spark, src, state_folder(spark, "rider_spend", src))
    return _stored(spark, "stream_rider_spend_totals", totals)


# ------------------------------------------------------------------ learning


def member_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return learning.member_classifier(s.trips_enriched(), s.dim_riders())


def ride_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.ride_duration_model(_star(spark, source_dir).trips_enriched())
