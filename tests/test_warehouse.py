"""Stored warehouse tables: contents, reruns, resumed runs, partitions and merges."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from ridemart import queries
from ridemart.plans import model, pipeline, quality
from ridemart.plans.model import Star
from ridemart.sources.warehouse import Warehouse
from tests.conftest import as_bag, data_dir

SOURCE = "sf0.001"

# Stored table and the query whose rows it must hold.
STORED_AS = {
    "bronze_payments": "ingest_payments",
    "bronze_riders": "ingest_riders",
    "bronze_stations": "ingest_stations",
    "bronze_trips": "ingest_trips",
    "dim_riders": "dim_riders",
    "dim_stations": "dim_stations",
    "dim_date": "dim_date",
    "fact_trips": "fact_trips",
    "fact_payments": "fact_payments",
    "gold_trips_time_per_age": "ride_time_by_age",
    "gold_trips_time_per_membertype": "ride_time_by_membership",
    "gold_trips_time_per_stations": "ride_time_by_station_pair",
    "gold_payments_per_date": "spend_by_month",
    "gold_payments_per_age": "spend_by_signup_age",
    "gold_trips_per_date": "ride_time_by_weekday_slot",
    "gold_payments_per_rides": "spend_by_rider_month",
    "gold_payments_per_rides_minutes": "spend_vs_ride_time",
}


def fresh_warehouse(spark, tmp_path):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(spark, root=str(tmp_path / f"wh-{tag}"), namespace=f"t_{tag}")


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    wh = fresh_warehouse(spark, tmp_path_factory.mktemp("wh"))
    counts = {r[0]: r[1] for r in pipeline.rebuild(spark, data_dir(SOURCE), wh).collect()}
    return wh, counts


def test_rebuild_stores_every_query(spark, built):
    wh, counts = built
    assert list(counts) == list(pipeline.JOB_ORDER)
    for table, query in STORED_AS.items():
        expected = getattr(queries, query)(spark, data_dir(SOURCE))
        stored = wh.table(table)
        assert stored.columns == expected.columns, table
        assert counts[table] == expected.count(), table
        assert as_bag(stored.collect()) == as_bag(expected.collect()), table


def test_rerun_gives_same_tables(spark, built):
    wh, counts = built
    before = {t: as_bag(wh.table(t).collect()) for t in ("fact_trips", "gold_payments_per_rides_minutes")}
    again = {r[0]: r[1] for r in pipeline.rebuild(spark, data_dir(SOURCE), wh).collect()}
    assert again == counts
    for t, bag in before.items():
        assert as_bag(wh.table(t).collect()) == bag


class Stop(Exception):
    pass


def test_stopped_run_resumes(spark, tmp_path, built):
    _, counts = built
    wh = fresh_warehouse(spark, tmp_path)
    run_id = "resume-test"
    written = []

    def stop_after_facts(name):
        written.append(name)
        if name == "fact_payments":
            raise Stop(name)

    with pytest.raises(Stop):
        pipeline.rebuild(spark, data_dir(SOURCE), wh, run_id, after_job=stop_after_facts)
    assert "gold_trips_time_per_age" not in wh.latest(run_id)
    written.clear()
    resumed = {r[0]: r[1] for r in pipeline.rebuild(spark, data_dir(SOURCE), wh, run_id, after_job=written.append).collect()}
    assert resumed == counts
    # Only the jobs that had not committed ran again.
    assert set(written) == set(pipeline.JOB_ORDER[9:])


def test_failed_write_keeps_previous_version(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    good = spark.range(5).withColumn("v", F.lit("old"))
    wh.replace(good, "t")
    broken = spark.range(5).withColumn("v", F.when(F.col("id") < 3, F.lit("new")).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        wh.replace(broken, "t")
    assert sorted(r["v"] for r in wh.table("t").collect()) == ["old"] * 5


def test_dim_date_is_clustered(spark, built):
    wh, _ = built
    files = wh.table("dim_date").select(F.input_file_name().alias("f"), "date").groupBy("f").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(files, files[1:]):
        assert a["hi"] < b["lo"]


def test_partitioned_fact_and_month_rewrite(spark, tmp_path):
    star = Star.from_dir(spark, data_dir(SOURCE))
    fact = star.fact_trips()
    path = str(tmp_path / "by_month")
    stored = pipeline.write_partitioned_by_month(fact, path, new_folder=True)
    assert as_bag(stored.select(*model.FACT_TRIPS_COLUMNS).collect()) == as_bag(fact.collect())
    counts = {(r[0], r[1]): r[2] for r in pipeline.rows_per_partition(stored).collect()}
    some = next(k for k in counts if k[0] is not None)
    one_month = fact.filter((F.year("start_at_date") == some[0]) & (F.month("start_at_date") == some[1])).limit(1)
    pipeline.write_partitioned_by_month(one_month, path)
    after = {(r[0], r[1]): r[2] for r in pipeline.rows_per_partition(spark.read.parquet(path)).collect()}
    assert after[some] == 1
    assert {k: v for k, v in after.items() if k != some} == {k: v for k, v in counts.items() if k != some}


def test_merge_replaces_rows_by_trip_id(spark):
    star = Star.from_dir(spark, data_dir("odd"))
    trips = star.exports.trips()
    riders = star.dim_riders()
    initial = trips.filter(F.coalesce(F.col("ended_at") < "2022-01-01", F.lit(True)))
    delivery = trips.filter(F.coalesce(F.col("ended_at") >= "2021-06-01", F.lit(False)))
    merged = pipeline.merge_trip_delivery(model.fact_trips(initial, riders), delivery, riders)
    ids = {r[0] for r in delivery.select("trip_id").distinct().collect()}
    kept = [tuple(r) for r in model.fact_trips(initial, riders).collect() if r["trip_id"] not in ids]
    fresh = [tuple(r) for r in model.fact_trips(delivery, riders).collect()]
    assert as_bag(merged.collect()) == as_bag(kept + fresh)


def test_quarantine_split_is_complete(spark, tmp_path):
    star = Star.from_dir(spark, data_dir("odd"))
    e = star.exports
    wh = fresh_warehouse(spark, tmp_path)
    bad = pipeline.store_quarantine(wh, e.trips(), e.riders(), e.stations())
    clean = wh.table("trips_clean")
    assert clean.count() + bad.count() == e.trips().count()
    assert bad.filter(F.col("reason").isNull()).count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"missing_rider", "unknown_rider", "bad_start_at", "bad_ended_at", "negative_duration", "unknown_station"}
    tagged = quality.quarantine_reason(e.trips(), e.riders(), e.stations())
    assert as_bag(tagged.filter("reason is not null").collect()) == as_bag(bad.collect())


def test_replacing_with_new_columns_updates_the_table(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    wh.replace(spark.range(3).withColumn("a", F.lit(1)), "t")
    wh.replace(spark.range(2).withColumn("b", F.lit("x")), "t")
    got = wh.table("t")
    assert got.columns == ["id", "b"] and got.count() == 2


def test_table_from_a_query_on_a_temporary_view(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    spark.range(5).createOrReplaceTempView("numbers")
    assert wh.replace_from_query("small", "SELECT id FROM numbers WHERE id < 3") == 3
    assert {r.id for r in wh.table("small").collect()} == {0, 1, 2}
    wh.drop("small")
    assert not spark.catalog.tableExists(f"{wh.namespace}.small")


def test_queries_store_the_rows_they_return(spark):
    wh = Warehouse(spark)
    for table, query in STORED_AS.items():
        if table != "dim_date":
            returned = getattr(queries, query)(spark, data_dir("odd"))
            assert as_bag(wh.table(table).collect()) == as_bag(returned.collect()), table


def test_two_rebuilds_at_once_keep_to_their_own_inputs(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    folders = [data_dir("sf0.001"), data_dir("odd")]
    with ThreadPoolExecutor(2) as pool:
        runs = list(pool.map(lambda folder: dict(pipeline.rebuild(spark, folder, wh).collect()), folders))
    for folder, counts in zip(folders, runs, strict=True):
        star = Star.from_dir(spark, folder)
        assert counts["bronze_trips"] == star.exports.trips().count()
        assert counts["fact_trips"] == star.fact_trips().count()
        assert counts["fact_payments"] == star.fact_payments().count()


def test_rebuild_keeps_cents_and_calendar_bounds(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    options = {"amount_type": "decimal(14,2)", "calendar_begin": "2021-01-01", "calendar_end": "2021-12-31"}
    assert dict(pipeline.rebuild(spark, data_dir(SOURCE), wh, **options).collect())["dim_date"] == 365
    assert wh.table("fact_payments").schema["amount"].dataType.simpleString() == "decimal(14,2)"
