"""Streaming jobs: restarts lose and repeat nothing, and results equal batch runs."""

import pytest
from pyspark.sql import functions as F

from ridemart import queries
from ridemart.plans import model
from ridemart.sources.exports import read_export
from ridemart.streaming import jobs
from tests.conftest import as_bag, data_dir


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """The trips export cut into three delivery files, as a folder."""
    folder = tmp_path_factory.mktemp("deliveries")
    trips = spark.read.parquet(f"{data_dir('sf0.001')}/trips.parquet")
    parts = trips.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(folder / f"part-{i}"))
    return folder, trips


def _deliver(folder, i):
    return str(folder / f"part-{i}" / "*.parquet")


def _stage(tmp_path, folder, upto):
    """A delivery folder holding the first `upto` delivery files."""
    import shutil

    target = tmp_path / "incoming"
    target.mkdir(exist_ok=True)
    for i in range(upto):
        for f in (folder / f"part-{i}").glob("*.parquet"):
            dest = target / f"trips-{i}.parquet"
            if not dest.exists():
                shutil.copy(f, dest)
    return str(target / "trips*.parquet")


def test_ingest_survives_restart(spark, deliveries, tmp_path):
    folder, trips = deliveries
    state = str(tmp_path / "state")
    first = jobs.run_ingest_trips(spark, _stage(tmp_path, folder, 2), state)
    assert first.count() < trips.count()
    again = jobs.run_ingest_trips(spark, _stage(tmp_path, folder, 2), state)
    assert again.count() == first.count()
    final = jobs.run_ingest_trips(spark, _stage(tmp_path, folder, 3), state)
    assert as_bag(final.collect()) == as_bag(model.ingest_trips(trips).collect())


def test_dedup_emits_each_id_once_across_restarts(spark, deliveries, tmp_path):
    folder, trips = deliveries
    state = str(tmp_path / "state")
    jobs.run_trip_dedup(spark, _stage(tmp_path, folder, 1), state)
    out = jobs.run_trip_dedup(spark, _stage(tmp_path, folder, 3), state)
    assert out.count() == trips.select("trip_id").distinct().count()
    assert out.groupBy("trip_id").count().filter("count > 1").count() == 0
    # Every output row is one of the deliveries, all columns from one row.
    assert out.exceptAll(trips).count() == 0


def _batch_departures(trips):
    fact_like = model.ingest_trips(trips)
    from ridemart.functions import epoch_seconds, parse_local_timestamp, utc_instant

    t = fact_like.select("start_station_id", utc_instant(epoch_seconds(parse_local_timestamp(F.col("start_at")))).alias("ts"))
    t = t.filter(F.col("ts").isNotNull() & F.col("start_station_id").isNotNull())
    w = F.window("ts", "15 minutes")
    return t.groupBy("start_station_id", w).count().select(
        "start_station_id", F.col("window.start"), F.col("window.end"), "count"
    )


def test_departures_update_late_windows(spark, deliveries, tmp_path):
    folder, trips = deliveries
    state = str(tmp_path / "state")
    jobs.run_station_departures(spark, _stage(tmp_path, folder, 2), state)
    out = jobs.run_station_departures(spark, _stage(tmp_path, folder, 3), state)
    assert as_bag(out.collect()) == as_bag(_batch_departures(trips).collect())


def _write_trips(spark, path, starts):
    """A made-up delivery of trips from station a with the given start times."""
    rows = [(f"{path.name}-{k}", "bike", at, at, "a", "b", 1) for k, at in enumerate(starts)]
    names = "trip_id string, rideable_type string, start_at string, ended_at string, start_station_id string, end_station_id string, rider_id long"
    spark.createDataFrame(rows, names).coalesce(1).write.parquet(str(path))


def test_watermark_drops_what_is_too_late_and_nothing_else(spark, tmp_path):
    state, source = str(tmp_path / "state"), str(tmp_path / "trips*.parquet")
    _write_trips(spark, tmp_path / "trips-1.parquet", ["2022-03-01 10:00:00", "2022-03-01 14:00:00"])
    jobs.run_station_departures(spark, source, state, watermark="2 hours")
    _write_trips(spark, tmp_path / "trips-2.parquet", ["2022-03-01 10:05:00", "2022-03-01 13:50:00", "2022-03-01 14:05:00"])
    out = jobs.run_station_departures(spark, source, state, watermark="2 hours")
    got = {f"{r.window_start:%H:%M}": r.departures for r in out.collect()}
    assert got == {"10:00": 1, "13:45": 1, "14:00": 2}


def test_called_again_a_stream_query_reads_only_new_files(spark, tmp_path):
    _write_trips(spark, tmp_path / "trips-1.parquet", ["2022-03-01 10:00:00"])
    first = {r.trip_id for r in queries.stream_ingest_trips(spark, str(tmp_path)).collect()}
    _write_trips(spark, tmp_path / "trips-2.parquet", ["2022-03-01 11:00:00"])
    landed = queries.stream_ingest_trips(spark, str(tmp_path))
    assert first == {"trips-1.parquet-0"}
    assert sorted(r.trip_id for r in landed.collect()) == ["trips-1.parquet-0", "trips-2.parquet-0"]
    assert as_bag(spark.table("ridemart.stream_bronze_trips").collect()) == as_bag(landed.collect())
    assert landed.select(F.input_file_name()).distinct().count() == 2


def test_rider_spend_totals_upsert(spark, tmp_path):
    payments = spark.read.parquet(f"{data_dir('sf0.001')}/payments.parquet")
    incoming = tmp_path / "incoming"
    halves = payments.randomSplit([1.0, 1.0], seed=5)
    state = str(tmp_path / "state")
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        incoming.mkdir(exist_ok=True)
        for f in (tmp_path / f"p{i}").glob("*.parquet"):
            f.rename(incoming / f"payments-{i}.parquet")
        out = jobs.run_rider_spend_totals(spark, str(incoming / "payments*.parquet"), state)
    from ridemart.functions import parse_date, parse_decimal

    expected = (
        payments.filter(F.col("rider_id").isNotNull())
        .groupBy(F.col("rider_id").cast("bigint").alias("rider_id"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(parse_decimal(F.col("amount"))).cast("decimal(20,0)").alias("total_amount"),
            F.max(parse_date(F.col("date"))).alias("last_date"),
        )
    )
    assert as_bag(out.collect()) == as_bag(expected.collect())
    assert out.groupBy("rider_id").count().filter("count > 1").count() == 0


def test_read_export_binds_columns_by_position(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "b", 2)], "w long, x string, y string, z long")
    df.write.parquet(str(tmp_path / "payments.parquet"))
    got = read_export(spark, str(tmp_path / "payments.parquet"), "payments")
    assert got.columns == ["payment_id", "date", "amount", "rider_id"]
