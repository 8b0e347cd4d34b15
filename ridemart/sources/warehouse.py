"""Catalog tables stored as versioned folders, replaced atomically.

Replacing a table writes its rows to a new folder; only after that write has
committed is the table re-pointed at it and the commit recorded. Readers see
either the previous complete version or the new complete version, never a
half-written one, and a job may read a table while its replacement is being
written. In the catalog a table is a view of its present version: Spark replaces
a view in one step whatever its columns, so a reader always finds the table.
The commit record, one small appended Parquet file per write, lives
beside the tables so a later process (a restarted run) can find every
completed write of a run and skip it.

A large table can be stored in parts, such as months. A write then replaces
some parts and leaves the files of all others where they are. The version of such a
table is a list of its parts with the folder that holds each.

Parquet is the default format; any format Spark can write by path works.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ridemart.sources.storage import warehouse_root

COMMIT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("run_id", StringType(), True),
        StructField("row_count", LongType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)

#: Column that names the part of a row, in the files of tables stored in parts.
PART = "_part"
PART_LIST_SCHEMA = "part int, folder string, row_count long"


def is_part(part: Column, values: list[int | None]) -> Column:
    """True for the listed parts, of which one may be null."""
    known = part.isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | part.isNull() if None in values else F.coalesce(known, F.lit(False))


def fingerprints(df: DataFrame, part: Column | None = None) -> dict[int | None, tuple]:
    """For each part its number of rows and a sum of their 64-bit hashes, which don't depend on the order of rows.

    Nulls are hashed by their place, since Spark's hash skips them.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*columns, *(c.isNull() for c in columns)).cast("decimal(20,0)")
    keyed = df.select((F.lit(0) if part is None else part).alias(PART), row.alias("_row"))
    return {r[0]: (r[1], r[2]) for r in keyed.groupBy(PART).agg(F.count("*"), F.sum("_row")).collect()}


def differing_parts(before: dict[int | None, tuple], after: dict[int | None, tuple]) -> list[int | None]:
    """The parts whose fingerprints differ, or that only one side has."""
    return [p for p in {**before, **after} if before.get(p) != after.get(p)]


@dataclass
class Warehouse:
    """A namespace of tables under one shared folder."""

    spark: SparkSession
    root: str | None = None
    namespace: str = "ridemart"
    fmt: str = "parquet"

    def __post_init__(self) -> None:
        if self.root is None:
            self.root = f"{warehouse_root(self.spark)}/{self.namespace}"
        self.root = self.root.rstrip("/")

    # ------------------------------------------------------------ namespace

    def ensure_namespace(self) -> None:
        """Create the catalog namespace if it is missing."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION '{self.root}/_catalog'")

    @property
    def commit_log(self) -> str:
        return f"{self.root}/_commits"

    # --------------------------------------------------------------- writes

    def replace(self, df: DataFrame, name: str, **how) -> int:
        """Replace table `name` with `df`'s rows; returns the stored row count."""
        return self.write_version(df, name, **how)[1]

    def store(self, df: DataFrame, name: str, **how) -> DataFrame:
        """Replace table `name` with `df`'s rows; returns the rows of the version just written."""
        return self.version(self.write_version(df, name, **how)[0])

    def write_version(
        self,
        df: DataFrame,
        name: str,
        run_id: str | None = None,
        partition_by: list[str] | None = None,
        cluster_by: str | None = None,
        files: int | None = None,
    ) -> tuple[str, int]:
        """Write a new version of table `name`; returns its folder and row count.

        `cluster_by` range-partitions and sorts the rows on one column so
        files hold disjoint ranges and scans filtering on it skip files.
        """
        path = self._new_folder(name)
        out = df
        if cluster_by is not None:
            parts = (files, cluster_by) if files else (cluster_by,)
            out = out.repartitionByRange(*parts).sortWithinPartitions(cluster_by)
        writer = out.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        rows = self.version(path).count()
        self._commit(name, path, run_id, rows)
        return path, rows

    def replace_parts(self, df: DataFrame, name: str, part: Column, replaced: list[int | None] | None = None) -> str:
        """Replace the parts `replaced` of table `name`, by default all, with the rows of `df`.

        `part` gives a row's part as an integer or null. Parts that aren't
        replaced keep their files. A replaced part without new rows is gone.
        Returns the version's folder. One writer at a time may change a table.
        """
        kept = [] if replaced is None else [p for p in self.parts(name) or [] if p[0] not in replaced]
        folder = self._new_folder(name)
        keyed = df.withColumn(PART, part.cast("int"))
        keyed.hint("rebalance", PART).write.format(self.fmt).partitionBy(PART).save(folder)
        written = self.spark.read.format(self.fmt).schema(keyed.schema).load(folder).groupBy(PART).count().collect()
        listed = [*kept, *((r[0], folder, r[1]) for r in written)]
        if not listed:
            return self.write_version(df.limit(0), name)[0]
        path = self._new_folder(name, "parts")
        self.spark.createDataFrame(listed, PART_LIST_SCHEMA).coalesce(1).write.parquet(path)
        self._commit(name, path, None, sum(rows for *_, rows in listed))
        return path

    def replace_changed(self, df: DataFrame, name: str, part: Column | None = None) -> list[int | None]:
        """Make table `name` hold the rows of `df`, writing only if they differ from those stored.

        With `part`, only the parts that differ are written. Returns the parts
        written: nothing if the table had the same rows already, and [0] for a table without parts.
        """
        stored = self.table(name) if self.exists(name) else None
        same_columns = stored is not None and stored.dtypes == df.dtypes
        if not same_columns:
            # All rows are new, so they are written without being compared first.
            if part is None:
                self.replace(df, name)
                return [0]
            self.replace_parts(df, name, part)
            return [p[0] for p in self.parts(name) or []]
        changed = differing_parts(fingerprints(stored, part), fingerprints(df, part))
        if not changed:
            return []
        if part is None:
            self.replace(df, name)
            return [0]
        if self.parts(name) is not None:
            self.replace_parts(df.filter(is_part(part, changed)), name, part, changed)
        else:
            self.replace_parts(df, name, part)
        return changed

    def _new_folder(self, name: str, kind: str = "v") -> str:
        self.ensure_namespace()
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{name}/{kind}={stamp}-{uuid.uuid4().hex[:12]}"

    def _commit(self, name: str, path: str, run_id: str | None, rows: int) -> None:
        """Point the table at a written version, then record the write."""
        self._point(name, path)
        record = self.spark.createDataFrame(
            [(name, path, run_id, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], COMMIT_SCHEMA
        )
        # One folder per record, so concurrent writers never share a folder.
        record.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.commit_log}/{name}-{uuid.uuid4().hex}"
        )

    def replace_from_query(self, name: str, sql: str, run_id: str | None = None, **kw) -> int:
        """Replace table `name` with the rows of a SELECT statement."""
        return self.replace(self.spark.sql(sql), name, run_id=run_id, **kw)

    def drop(self, name: str) -> None:
        """Forget table `name` in the catalog; its stored versions stay readable by path."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.namespace}.{name}")

    def _point(self, name: str, path: str) -> None:
        """Make the catalog's table `name` show the version at `path`, whatever its columns."""
        qualified, select = f"{self.namespace}.{name}", self._select(path)
        if not self.spark.catalog.tableExists(qualified):
            # Another writer may create it at the same moment.
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {qualified} AS {select}")
        self.spark.sql(f"ALTER VIEW {qualified} AS {select}")

    def _select(self, path: str, only: list[int | None] | None = None) -> str:
        """The SELECT statement for the rows of a version, or for some of its parts."""
        if not self._in_parts(path):
            return f"SELECT * FROM {self.fmt}.`{path}`"
        folders: dict[str, list[int | None]] = {}
        for part, folder, _ in self._part_list(path):
            if only is None or part in only:
                folders.setdefault(folder, []).append(part)
        selects = []
        for folder, parts in folders.items():
            numbers = ", ".join(str(p) for p in parts if p is not None)
            tests = [f"{PART} IN ({numbers})"] * bool(numbers) + [f"{PART} IS NULL"] * (None in parts)
            selects.append(f"SELECT * EXCEPT ({PART}) FROM {self.fmt}.`{folder}` WHERE {' OR '.join(tests)}")
        return " UNION ALL ".join(selects)

    @staticmethod
    def _in_parts(path: str) -> bool:
        return path.rsplit("/", 1)[-1].startswith("parts=")

    def _part_list(self, path: str) -> list[tuple[int | None, str, int]]:
        return [tuple(r) for r in self.spark.read.parquet(path).collect()]

    # ---------------------------------------------------------------- reads

    def commits(self) -> DataFrame:
        """Every recorded write, newest last; empty when nothing was written yet."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.commit_log}/*")
        except Exception as err:
            # The log folder does not exist before the first write.
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def latest(self, run_id: str | None = None) -> dict[str, tuple[str, int]]:
        """table -> (path, rows) of the newest commit, optionally of one run."""
        c = self.commits()
        if run_id is not None:
            c = c.filter(F.col("run_id") == run_id)
        newest = c.groupBy("table_name").agg(
            F.max_by(F.struct("path", "row_count"), "committed_at").alias("v")
        )
        return {r["table_name"]: (r["v"]["path"], r["v"]["row_count"]) for r in newest.collect()}

    def version(self, path: str) -> DataFrame:
        """The rows of one stored version, whatever the table points at now."""
        return self.spark.sql(self._select(path)) if self._in_parts(path) else self.spark.read.format(self.fmt).load(path)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}") or name in self.latest()

    def table(self, name: str) -> DataFrame:
        """The current version of a stored table."""
        qualified = f"{self.namespace}.{name}"
        if self.spark.catalog.tableExists(qualified):
            return self.spark.table(qualified)
        found = self.latest().get(name)
        if found is None:
            raise KeyError(f"table {name} has never been written under {self.root}")
        self.adopt(name, found[0])
        return self.spark.table(qualified)

    def parts(self, name: str) -> list[tuple[int | None, str, int]] | None:
        """(part, folder, rows) of a table stored in parts; None for any other."""
        found = self.latest().get(name)
        return self._part_list(found[0]) if found and self._in_parts(found[0]) else None

    def table_parts(self, name: str, only: list[int | None]) -> DataFrame:
        """The rows of some parts of a table stored in parts; no other files are read."""
        select = self._select(self.latest()[name][0], only)
        return self.spark.sql(select) if select else self.table(name).limit(0)

    def adopt(self, name: str, path: str) -> None:
        """Point table `name` at an already committed version folder."""
        self.ensure_namespace()
        self._point(name, path)
