"""Corrected and merged trips: right rows, and only what changes is written."""

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from ridemart.plans import corrections, model, pipeline
from ridemart.plans.model import Star
from ridemart.sources.warehouse import Warehouse
from tests.conftest import as_bag, data_dir

TRIP = "trip_id string, rideable_type string, start_at string, ended_at string, start_station_id string, end_station_id string, rider_id long"


def fresh_warehouse(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, root=str(tmp_path / f"wh-{tag}"), namespace=f"c_{tag}")


def trip(trip_id, start, minutes=10, rider=1):
    """A made-up raw trip."""
    return (trip_id, "classic_bike", f"{start} 10:00:00", f"{start} 10:{minutes:02}:00", "A", "B", rider)


@pytest.fixture(scope="module")
def riders(spark):
    return spark.createDataFrame([(1, "1990-01-01"), (2, None)], "rider_id int, birthday string").select(
        "rider_id",
        F.to_date("birthday").alias("birthday"),
        F.lit(True).alias("is_member"),
        *(F.lit(None).cast("date").alias(c) for c in ("account_start_date", "account_end_date")),
    )


def test_applying_the_same_deliveries_again_writes_nothing(spark, tmp_path):
    wh, star = fresh_warehouse(spark, tmp_path), Star.from_dir(spark, data_dir("sf0.001"))
    wh.replace(star.fact_trips(), "fact_trips")
    first = as_bag(corrections.restate_trips(wh, star).collect())
    raw = corrections.corrected_trips(star.exports.trips(), star.exports.read("trip_deliveries"))
    corrected = model.fact_trips(raw, star.dim_riders())
    assert as_bag(wh.table("fact_trips").collect()) == as_bag(corrected.collect())
    for name, report in corrections.trip_reports(star, corrected).items():
        assert as_bag(wh.table(name).collect()) == as_bag(report.collect()), name
    written = wh.latest()
    assert as_bag(corrections.restate_trips(wh, star).collect()) == first
    assert wh.latest() == written


def test_the_newest_record_stands_for_a_trip(spark):
    old, new = trip("a", "2020-01-01"), trip("a", "2020-01-02")
    trips = spark.createDataFrame([trip("a", "2019-12-31"), old, trip("b", "2020-01-01")], TRIP)
    records = [(7, "2020-02-01", *new), (9, "2020-01-31", *old), (3, "2020-02-01", *old), (4, "2020-01-01", *trip("c", "2020-03-03"))]
    deliveries = spark.createDataFrame(records, f"record_id long, delivered_on string, {TRIP}")
    got = {(r.trip_id, r.start_at[:10]) for r in corrections.corrected_trips(trips, deliveries).collect()}
    assert got == {("a", "2020-01-02"), ("b", "2020-01-01"), ("c", "2020-03-03")}


def test_merges_write_only_months_that_change(spark, tmp_path, riders):
    wh = fresh_warehouse(spark, tmp_path)
    stored = [trip("a", "2020-01-05"), trip("b", "2020-02-05"), trip("c", "2020-03-05"), ("d", None, None, None, None, None, 1)]
    wh.replace(model.fact_trips(spark.createDataFrame(stored, TRIP), riders), "fact_trips")
    merge = lambda *rows: pipeline.store_merged_trips(wh, spark.createDataFrame(rows, TRIP), riders)
    folders = lambda: {part: folder for part, folder, _ in wh.parts("fact_trips")}
    trips = lambda: {r.trip_id: str(r.start_at_date) for r in wh.table("fact_trips").collect()}
    assert merge(trip("a", "2020-01-05")) == []
    before = folders()
    assert set(before) == {202001, 202002, 202003, None}
    # The only trip of February moves to January.
    assert set(merge(trip("b", "2020-01-07"))) == {202001, 202002}
    after = folders()
    assert set(after) == {202001, 202003, None} and after[202001] != before[202001]
    assert after[202003] == before[202003] and after[None] == before[None]
    assert trips() == {"a": "2020-01-05", "b": "2020-01-07", "c": "2020-03-05", "d": "None"}
    # A trip without a date gets one, and one of an unknown rider goes.
    assert set(merge(trip("d", "2020-03-09"), trip("a", "2020-01-05", rider=99))) == {None, 202001, 202003}
    assert trips() == {"b": "2020-01-07", "c": "2020-03-05", "d": "2020-03-09"}
    assert wh.latest()["fact_trips"][1] == 3


def test_all_parts_can_go(spark, tmp_path, riders):
    wh = fresh_warehouse(spark, tmp_path)
    fact = model.fact_trips(spark.createDataFrame([trip("a", "2020-01-05")], TRIP), riders)
    wh.replace_parts(fact, "fact_trips", pipeline.start_month())
    wh.replace_parts(fact.limit(0), "fact_trips", pipeline.start_month(), [202001])
    assert wh.table("fact_trips").columns == fact.columns and wh.table("fact_trips").count() == 0


def test_rows_that_differ_only_in_the_place_of_a_null_are_written(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    kind = "a string, b string"
    assert wh.replace_changed(spark.createDataFrame([("x", None)], kind), "t") == [0]
    assert wh.replace_changed(spark.createDataFrame([("x", None)], kind), "t") == []
    assert wh.replace_changed(spark.createDataFrame([(None, "x")], kind), "t") == [0]


def test_readers_always_find_a_table_whose_columns_change(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    wh.replace(spark.range(3).withColumn("c0", F.lit(0)), "t")
    done, seen, errors = threading.Event(), set(), []

    def read():
        while not done.is_set():
            try:
                table = spark.table(f"{wh.namespace}.t")
                seen.add((table.columns[1], table.count()))
            except Exception as err:
                errors.append(err)

    reader = threading.Thread(target=read)
    reader.start()
    for k in range(1, 6):
        wh.replace(spark.range(3).withColumn(f"c{k}", F.lit(k)), "t")
    done.set()
    reader.join()
    assert not errors and seen and {rows for _, rows in seen} == {3}
