"""Keep the whole warehouse up to date while deliveries of its exports arrive in any order.

Each export is a stream of delivered files whose rows are landed exactly once. The
tables are then brought up to date from all landed rows, so a trip or payment
that came before its rider counts as soon as the rider is there, and neither the order
nor the size of deliveries matters.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.functions import as_text
from ridemart.plans.pipeline import Rebuild, control_totals, rebuilt_tables
from ridemart.sources.exports import EXPORT_COLUMNS, Exports, stream_export, text_schema
from ridemart.sources.warehouse import Warehouse
from ridemart.streaming.jobs import export_schema, run_stream
from ridemart.streaming.upserts import read_if_written

EXPORTS = ("stations", "riders", "trips", "payments")


@dataclass
class LandedExports(Exports):
    """Exports as landed so far; one without any delivery is empty."""

    def read(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_if_written(self.spark, self.path(table), text_schema(table))
        return self._cache[table]


def land_export(spark: SparkSession, source: str, table: str, landed: str, state_dir: str) -> None:
    """Append the rows of newly delivered files to the folder `landed` as text, each exactly once."""
    stream = stream_export(spark, source, table, export_schema(spark, source))
    rows = stream.select(*(as_text(stream[c], stream.schema[c].dataType).alias(c) for c in EXPORT_COLUMNS[table]))
    run_stream(spark, rows.writeStream.format("parquet").option("path", landed).outputMode("append"), state_dir)


def update_warehouse(spark: SparkSession, source_dir: str, state_dir: str, warehouse: Warehouse) -> DataFrame:
    """Land what was delivered to `source_dir` since the last call, then bring all tables up to date.

    Deliveries of an export are the Parquet files named after it (`trips*.parquet`).
    `state_dir` keeps the progress; a call that stops at any point is made good by the next.
    Returns rows, seconds ridden and money of each stored table.
    """
    exports = LandedExports(spark, f"{state_dir}/landed")
    for table in EXPORTS:
        source = f"{source_dir.rstrip('/')}/{table}*.parquet"
        if delivered(spark, source):
            land_export(spark, source, table, exports.path(table), f"{state_dir}/{table}")
    run_id = f"stream-{uuid.uuid4().hex}"
    Rebuild(exports, warehouse, run_id).run()
    totals = control_totals(rebuilt_tables(warehouse, run_id))
    return totals.select("table_name", "row_count", "total_seconds", F.col("total_amount").cast("decimal(38,0)").alias("total_amount"))


def delivered(spark: SparkSession, source: str) -> bool:
    """Whether any file matches the pattern `source`."""
    try:
        spark.read.parquet(source)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise
    return True
