"""A table kept up to date by the micro-batches of a stream.

Every micro-batch writes the rows that it changed to a folder of its own, which a
retry of the batch rewrites whole. Now and then the newest row of each key goes to
a snapshot. Readers start from the newest snapshot and add only later batches,
so that reading follows the number of keys, however long the stream has run.
A snapshot counts only once it is listed, after it was written completely.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Batches between two snapshots.
BATCHES = 10


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet rows at `path`, none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


@dataclass
class UpsertLog:
    """The changed rows of a stream below `folder`; `keys` name a row, `schema` has all its columns."""

    folder: str
    keys: list[str]
    schema: StructType
    batches: int = BATCHES

    @property
    def _snapshots(self) -> str:
        return f"{self.folder}-snapshots"

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's changed rows; the function to pass to `foreachBatch`."""
        changed.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")
        if (batch_id + 1) % self.batches == 0:
            self.write_snapshot(changed.sparkSession, batch_id)

    def write_snapshot(self, spark: SparkSession, batch_id: int) -> None:
        """Store the table as it is after `batch_id`, then list the snapshot."""
        name = uuid.uuid4().hex
        rows = f"{self._snapshots}/rows/{name}"
        self._newest(spark, batch_id).write.parquet(rows)
        listed = spark.createDataFrame([(batch_id, rows)], "batch long, rows string")
        listed.coalesce(1).write.parquet(f"{self._snapshots}/list/{name}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The present row of every key."""
        return self._newest(spark, None).drop("batch")

    def _newest(self, spark: SparkSession, upto: int | None) -> DataFrame:
        rows = StructType([*self.schema.fields, StructField("batch", LongType())])
        listed = read_if_written(spark, f"{self._snapshots}/list/*", "batch long, rows string")
        if upto is not None:
            listed = listed.filter(F.col("batch") < upto)
        last = listed.orderBy(F.col("batch").desc()).first()
        log = read_if_written(spark, self.folder, rows)
        if last is not None:
            log = log.filter(F.col("batch") > last["batch"]).unionByName(read_if_written(spark, last["rows"], rows))
        if upto is not None:
            log = log.filter(F.col("batch") <= upto)
        rest = [c for c in rows.names if c not in self.keys]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*rows.names)
