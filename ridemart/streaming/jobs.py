"""Structured Streaming jobs over deliveries of raw export files.

Every job reads a folder (or file pattern) of Parquet deliveries with the
export's declared schema, keeps its progress in a checkpoint folder, and writes
to a sink that tolerates a restart:

* appends go to Spark's Parquet file sink, whose own log makes each batch's
  files visible exactly once;
* aggregates that change over time are written with `foreachBatch` to an
  `UpsertLog`, whose table is the newest row of each key.

`run_*` functions start the query, process everything available
(`availableNow`), stop, and return the sink as a batch DataFrame. A restart
with the same `state_dir` continues where the previous run stopped. Without a
watermark, stateful jobs keep one state entry per key; for very many keys set
`spark.sql.streaming.stateStore.providerClass` to the RocksDB provider.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemart.functions import (
    epoch_seconds,
    parse_date,
    parse_decimal,
    parse_int,
    parse_local_timestamp,
    utc_instant,
)
from ridemart.plans.model import ingest_trips
from ridemart.sources.exports import EXPORT_COLUMNS, stream_export
from ridemart.streaming.upserts import UpsertLog


def export_schema(spark: SparkSession, path: str) -> StructType:
    """The stored schema of a Parquet export (read from file footers only)."""
    return spark.read.parquet(path).schema


def run_stream(spark: SparkSession, writer, state_dir: str, state_partitions: int | None = None) -> None:
    """Process everything available, then stop.

    A stateful query fixes its number of state partitions when it first
    starts (from `spark.sql.shuffle.partitions`); `state_partitions` sets it
    for that first start only, and the checkpoint keeps it for restarts.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ------------------------------------------------------------------ ingest


def run_ingest_trips(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Land trip deliveries as text rows, each delivered row exactly once."""
    stream = stream_export(spark, source, "trips", export_schema(spark, source))
    sink = f"{state_dir}/landing"
    run_stream(spark, ingest_trips(stream).writeStream.format("parquet").option("path", sink).outputMode("append"), state_dir)
    return spark.read.parquet(sink)


#: Delivered rows for one state partition, which a task holds in memory.
ROWS_PER_STATE_PARTITION = 500_000


def default_state_partitions(spark: SparkSession, source: str) -> int:
    """One state partition per core of the cluster, and more if the first deliveries are large."""
    rows = spark.read.parquet(source).count()
    return max(1, spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_STATE_PARTITION))


def run_trip_dedup(
    spark: SparkSession, source: str, state_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Keep the first delivery of every trip id; later deliveries are discarded."""
    stream = stream_export(spark, source, "trips", export_schema(spark, source))
    sink = f"{state_dir}/trips"
    deduped = stream.dropDuplicates(["trip_id"]).select(*EXPORT_COLUMNS["trips"])
    run_stream(
        spark,
        deduped.writeStream.format("parquet").option("path", sink).outputMode("append"),
        state_dir,
        state_partitions or default_state_partitions(spark, source),
    )
    return spark.read.parquet(sink)


# ------------------------------------------------------------- aggregates


def _departure_windows(stream: DataFrame, watermark: str | None) -> DataFrame:
    local = parse_local_timestamp(F.col("start_at"))
    events = stream.select(
        "start_station_id", utc_instant(epoch_seconds(local)).alias("event_time")
    ).filter(F.col("event_time").isNotNull() & F.col("start_station_id").isNotNull())
    if watermark is not None:
        events = events.withWatermark("event_time", watermark)
    # Few trips share a window, so they are dealt out before they are counted: each task then holds its own windows only.
    windows = events.select("start_station_id", F.window("event_time", "15 minutes").alias("window"))
    return windows.repartition("start_station_id", "window").groupBy("start_station_id", "window").agg(
        F.count(F.lit(1)).alias("departures")
    ).select(
        "start_station_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "departures",
    )


def run_station_departures(
    spark: SparkSession,
    source: str,
    state_dir: str,
    watermark: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Departures per start station and 15-minute event-time window.

    Without a watermark every late row still updates its window. With one
    (say "2 hours") rows arriving later than that behind the newest event
    are dropped and old windows leave the state.
    """
    stream = stream_export(spark, source, "trips", export_schema(spark, source))
    agg = _departure_windows(stream, watermark)
    log = UpsertLog(f"{state_dir}/windows", ["start_station_id", "window_start"], agg.schema)
    run_stream(
        spark,
        agg.writeStream.outputMode("update").foreachBatch(log.write_batch),
        state_dir,
        state_partitions or default_state_partitions(spark, source),
    )
    return log.table(spark)


def run_rider_spend_totals(
    spark: SparkSession, source: str, state_dir: str, state_partitions: int | None = None
) -> DataFrame:
    """Per-rider payment count, total and latest date, upserted as payments arrive."""
    stream = stream_export(spark, source, "payments", export_schema(spark, source))
    rid = parse_int(F.col("rider_id"), stream.schema["rider_id"].dataType)
    totals = (
        stream.select(
            rid.cast("bigint").alias("rider_id"),
            parse_decimal(F.col("amount")).alias("amount"),
            parse_date(F.col("date")).alias("date"),
        )
        .filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast("decimal(20,0)").alias("total_amount"),
            F.max("date").alias("last_date"),
        )
    )
    log = UpsertLog(f"{state_dir}/totals", ["rider_id"], totals.schema)
    run_stream(
        spark,
        totals.writeStream.outputMode("update").foreachBatch(log.write_batch),
        state_dir,
        state_partitions or default_state_partitions(spark, source),
    )
    return log.table(spark)
