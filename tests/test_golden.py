"""Hand-computed results over four tiny CSV exports read with the CSV reader.

The rows are made up for the test. They cover a quoted comma, a leap-day
birthday, bad dates, flags and amounts, a fractional id, rounding halves,
a negative duration, dates outside the calendar and unknown riders.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridemart import queries
from ridemart.plans import quality, reports
from ridemart.plans.model import Star

RIDERS = """1,Ana,Ruiz,"1 Main St, Apt 2",1990-06-15,2019-06-14,,True
2,Bo,Li,2 Oak Ave,2000-02-29,2019-02-28,2022-01-01,False
3,Cy,Ng,3 Elm Rd,not-a-date,2020-01-01,,maybe
4,Di,Fox,4 Pine Ct,1980-01-01,2014-01-01,,True
"""
STATIONS = """S1,North Pier,41.875,-87.625
007,Lake & 5th,41.75,-87.5
S3,Depot,n/a,
"""
PAYMENTS = """1,2021-06-01,9.49,1
2,2021-06-20,9.50,1
3,2022-06-01,9.00,1
4,2021-02-01,20.50,2
5,2021-02-15,-2.50,2
6,2021-03-01,oops,3
7,2014-12-31,9.00,4
8,2021-06-01,5.00,99
9,bad-date,4.00,1.0
"""
TRIPS = """T1,classic_bike,2021-06-14 23:59:59,2021-06-15 00:09:59,S1,007,1
T2,electric_bike,2021-06-15 00:00:00,2021-06-15 00:20:00,S1,007,1
T3,classic_bike,2021-06-15 17:14:59,2021-06-15 17:19:59,007,S1,1
T4,docked_bike,2021-02-28 23:45:00,2021-03-01 00:15:00,S3,,2
T5,classic_bike,2021-03-01 08:15:00,2021-03-01 08:14:00,S1,S1,3
T6,classic_bike,2014-12-31 10:30:00,2014-12-31 10:40:00,S1,S9,4
T7,classic_bike,2021-06-16 09:00:00,2021-06-16 09:05:00,S1,007,99
T8,electric_bike,2021-07-03 12:30:00,junk,007,S1,1
"""


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    for name, text in [("riders", RIDERS), ("stations", STATIONS), ("payments", PAYMENTS), ("trips", TRIPS)]:
        (folder / f"{name}.csv").write_text(text)
    return Star.from_dir(spark, str(folder), fmt="csv")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def d(v):
    return None if v is None else Decimal(v)


def test_fact_trips(star):
    got = rows(star.fact_trips().select("trip_id", "time_spent", "rider_age_at_time"))
    assert got == sorted(
        [("T1", 600, 30), ("T2", 1200, 31), ("T3", 300, 31), ("T4", 1800, 21), ("T5", -60, None), ("T6", 600, 34), ("T8", None, 31)],
        key=repr,
    )


def test_fact_payments(star):
    got = rows(star.fact_payments().select("payment_id", "amount", "rider_id", "rider_age_account_start"))
    expected = [(1, "9", 1, 28), (2, "10", 1, 28), (3, "9", 1, 28), (4, "21", 2, 19), (5, "-3", 2, 19), (6, None, 3, None), (7, "9", 4, 34), (9, "4", 1, 28)]
    assert got == sorted([(a, d(b), c, e) for a, b, c, e in expected], key=repr)


def test_fact_schemas(star):
    assert star.fact_trips().dtypes == [
        ("trip_id", "string"), ("rideable_type", "string"), ("start_at", "timestamp"), ("ended_at", "timestamp"),
        ("start_station_id", "string"), ("end_station_id", "string"), ("rider_id", "int"), ("start_at_date", "date"),
        ("ended_at_date", "date"), ("time_spent", "bigint"), ("rider_age_at_time", "int"),
    ]
    assert star.fact_payments().dtypes == [
        ("payment_id", "int"), ("date", "date"), ("amount", "decimal(10,0)"), ("rider_id", "int"),
        ("rider_age_account_start", "int"),
    ]


def test_ride_time_reports(star):
    f = star.fact_trips()
    assert [tuple(r) for r in reports.ride_time_by_age(f).collect()] == [
        (None, -60.0, -60), (21, 1800.0, 1800), (30, 600.0, 600), (31, 750.0, 1500), (34, 600.0, 600)
    ]
    assert rows(reports.ride_time_by_membership(f, star.dim_riders())) == rows(
        reports.ride_time_by_membership(star.trips_enriched())
    )
    assert rows(reports.ride_time_by_membership(star.trips_enriched())) == sorted(
        [(None, -60.0, -60), (False, 1800.0, 1800), (True, 675.0, 2700)], key=repr
    )
    assert rows(reports.ride_time_by_station_pair(f)) == sorted(
        [("007", "S1", 300.0, 300), ("S1", "007", 900.0, 1800), ("S1", "S1", -60.0, -60), ("S1", "S9", 600.0, 600), ("S3", None, 1800.0, 1800)],
        key=repr,
    )
    slots = reports.ride_time_by_weekday_slot(f, star.dim_date(), days=star.calendar_days)
    assert [tuple(r) for r in slots.collect()] == [
        (1, 4, 1800.0, 1800), (2, 2, -60.0, -60), (2, 4, 600.0, 600), (3, 1, 750.0, 1500), (7, 3, None, None)
    ]


def test_spend_reports(star):
    p, cal, days = star.fact_payments(), star.dim_date(), star.calendar_days
    assert [tuple(r) for r in reports.spend_by_month(p, cal, days=days).collect()] == [
        (2021, 1, 2, d("9.0000"), d("18")), (2021, 1, 3, None, None), (2021, 2, 6, d("9.5000"), d("19")), (2022, 2, 6, d("9.0000"), d("9"))
    ]
    assert [tuple(r) for r in reports.spend_by_signup_age(p).collect()] == [
        (None, None, None), (19, d("9.0000"), d("18")), (28, d("8.0000"), d("32")), (34, d("9.0000"), d("9"))
    ]
    assert [tuple(r) for r in reports.spend_by_rider_month(p, cal, days=days).collect()] == [
        (1, 6, d("9.3333"), d("28"), 3), (2, 2, d("9.0000"), d("18"), 2), (3, 3, None, None, 1)
    ]
    assert rows(reports.spend_vs_ride_time(p, star.fact_trips(), cal, days=days)) == sorted(
        [(1, 6, 2021, d("19"), 2100), (2, 2, 2021, d("18"), 1800), (3, 3, 2021, None, -60)], key=repr
    )


def test_calendar_samples(star):
    cal = {r["date_int"]: tuple(r) for r in star.dim_date().collect()}
    assert len(cal) == 5844
    import datetime as dt

    assert cal[20150101] == (20150101, dt.date(2015, 1, 1), 2015, "January", 1, "Thursday", 5, 4, "Y", 1, "N", 1, 1, 1)
    assert cal[20200229] == (20200229, dt.date(2020, 2, 29), 2020, "February", 2, "Saturday", 7, 6, "N", 29, "Y", 60, 9, 1)
    assert cal[20210103] == (20210103, dt.date(2021, 1, 3), 2021, "January", 1, "Sunday", 1, 7, "N", 3, "N", 3, 53, 1)
    assert cal[20301231] == (20301231, dt.date(2030, 12, 31), 2030, "December", 12, "Tuesday", 3, 2, "Y", 31, "Y", 365, 1, 4)


def test_landing_keeps_text(star):
    riders = star.landing("riders").collect()
    assert riders[0]["address"] == "1 Main St, Apt 2"
    assert {r["is_member"] for r in riders} == {"True", "False", "maybe"}
    stations = {r["station_id"]: (r["latitude"], r["longitude"]) for r in star.landing("stations").collect()}
    assert stations["S3"] == (None, None)
    assert stations["007"] == (41.75, -87.5)


def test_rebuild_from_csv_exports(spark, star, tmp_path):
    from ridemart.plans import pipeline
    from ridemart.sources.warehouse import Warehouse

    wh = Warehouse(spark, root=str(tmp_path / "wh"), namespace="golden_csv")
    counts = {r[0]: r[1] for r in pipeline.rebuild(spark, star.exports.source_dir, wh, fmt="csv").collect()}
    assert counts["bronze_trips"] == 8 and counts["fact_trips"] == 7
    assert counts["bronze_payments"] == 9 and counts["fact_payments"] == 8
    assert counts["gold_payments_per_rides_minutes"] == 3 and counts["dim_date"] == 5844
    stored = sorted((tuple(r) for r in wh.table("gold_trips_time_per_age").collect()), key=repr)
    assert stored == sorted([(None, -60.0, -60), (21, 1800.0, 1800), (30, 600.0, 600), (31, 750.0, 1500), (34, 600.0, 600)], key=repr)


def test_queries_take_csv_exports_with_cents(spark, star):
    cents = Star(star.exports, amount_type="decimal(14,2)")
    got = {r.payment_id: r.amount for r in queries.fact_payments(spark, cents).collect()}
    assert got[1] == Decimal("9.49") and got[5] == Decimal("-2.50") and got[6] is None and 8 not in got


def test_quarantine_of_csv_exports(spark, star):
    got = {r.trip_id: r.reason for r in queries.trip_quarantine(spark, star).collect()}
    assert got == {"T5": "negative_duration", "T6": "unknown_station", "T7": "unknown_rider", "T8": "bad_ended_at"}


def test_malformed_rider_ids_are_quarantined(star):
    trips, riders, stations = star.exports.trips(), star.exports.riders(), star.exports.stations()
    broken = F.lit("12x")
    for given, reason in [
        ((trips.withColumn("rider_id", broken), riders), "missing_rider"),
        ((trips, riders.limit(1).withColumn("rider_id", broken)), "unknown_rider"),
    ]:
        assert {r.reason for r in quality.quarantine_reason(*given, stations).collect()} == {reason}
