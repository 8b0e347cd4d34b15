"""Relations that must hold between reports, and results that must not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from ridemart.plans import reports, spend_analytics, trip_analytics
from ridemart.plans.model import Star
from ridemart.sources.exports import read_export
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return Star.from_dir(spark, data_dir(request.param))


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_ride_time_totals_agree(star):
    f = star.fact_trips()
    a = total(reports.ride_time_by_age(f), "sum_time_spent")
    b = total(reports.ride_time_by_membership(star.trips_enriched()), "sum_time_spent")
    c = total(reports.ride_time_by_station_pair(f), "sum_time_spent")
    assert a == b == c == total(f, "time_spent")


def test_spend_totals_agree(star):
    p, cal, days = star.fact_payments(), star.dim_date(), star.calendar_days
    by_month = reports.spend_by_month(p, cal, days=days)
    by_rider = reports.spend_by_rider_month(p, cal, days=days)
    assert total(by_month, "sum_amount") == total(by_rider, "sum_amount")
    in_calendar = p.filter(star.in_calendar(F.col("date"))).count()
    assert total(by_rider, "count_rides") == in_calendar
    level0 = spend_analytics.spend_rollup_by_period(p, star.in_calendar).filter("level = 0").drop("level", "payments")
    assert as_bag(level0.collect()) == as_bag(by_month.collect())


def test_spend_vs_ride_time_keys_unique_and_partition_months(star):
    p, t, cal, days = star.fact_payments(), star.fact_trips(), star.dim_date(), star.calendar_days
    both = reports.spend_vs_ride_time(p, t, cal, days=days)
    assert both.groupBy("rider_id", "month", "year").count().filter("count > 1").count() == 0
    def keys(df):
        return {(r["rider_id"], r["year"], r["month"]) for r in df.collect()}

    paid = keys(spend_analytics.spend_by_minutes_per_month(p, t, star.in_calendar))
    without = keys(spend_analytics.payments_without_rides(p, t, star.in_calendar))
    assert keys(both) | without == paid and not (keys(both) & without)


def test_hour_slots_sum_to_weekday_slots(star):
    f = star.trips_enriched()
    hours = trip_analytics.ride_time_by_hour_slot(f, star.in_calendar).groupBy("day_of_week", "time_15_min").agg(
        F.sum("sum_time_spent").alias("s")
    )
    slots = reports.ride_time_by_weekday_slot(f, star.dim_date(), days=star.calendar_days)
    assert {(r[0], r[1]): r[2] for r in hours.collect()} == {(r[0], r[1]): r[3] for r in slots.collect()}


def test_histogram_and_type_counts_cover_the_fact(star):
    f = star.fact_trips()
    n = f.count()
    assert total(trip_analytics.ride_duration_histogram(f), "trips") == n
    assert total(trip_analytics.ride_time_by_rideable_type(f), "trips") == n


def test_results_do_not_depend_on_partitioning(spark, star):
    f = star.fact_trips()
    again = f.repartition(13, "trip_id")
    for build in (reports.ride_time_by_age, trip_analytics.ride_time_cube):
        src = star.trips_enriched() if build is trip_analytics.ride_time_cube else f
        other = src.repartition(13, "trip_id")
        assert as_bag(build(src).collect()) == as_bag(build(other).collect())
    assert as_bag(reports.ride_time_by_station_pair(f).collect()) == as_bag(reports.ride_time_by_station_pair(again).collect())


def test_csv_reader_tolerates_ragged_and_empty_files(spark, tmp_path):
    # Made-up rows: a short row, an extra field and a blank line.
    (tmp_path / "a.csv").write_text("1,2021-01-01,9.00,7\n2,2021-01-02\n3,2021-01-03,1.00,8,extra\n\n")
    (tmp_path / "b.csv").write_text("")
    got = read_export(spark, str(tmp_path / "*.csv"), "payments", fmt="csv").collect()
    assert [tuple(r) for r in got] == [
        ("1", "2021-01-01", "9.00", "7"),
        ("2", "2021-01-02", None, None),
        ("3", "2021-01-03", "1.00", "8"),
    ]
