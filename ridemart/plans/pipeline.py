"""The warehouse rebuild and the jobs that maintain stored tables.

`rebuild` runs the seventeen jobs in dependency order: four landings, three
dimensions (riders, stations, the calendar), two facts and eight reports. Each
job reads the stored output of the jobs before it, so the stored tables are the
interface between steps, as in any layered warehouse. Every write goes through
`Warehouse.replace`, so a stopped run leaves each table either at its previous
or at its new complete version, and a rerun with the same `run_id` skips the
jobs that already committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.plans import model, quality, reports
from ridemart.sources.exports import Exports
from ridemart.sources.storage import ensure_checkpoint_dir
from ridemart.sources.warehouse import Warehouse, differing_parts, fingerprints, is_part

# Stored table names in run order.
JOB_ORDER = (
    "bronze_payments",
    "bronze_riders",
    "bronze_stations",
    "bronze_trips",
    "dim_riders",
    "dim_stations",
    "dim_date",
    "fact_trips",
    "fact_payments",
    "gold_trips_time_per_age",
    "gold_trips_time_per_membertype",
    "gold_trips_time_per_stations",
    "gold_payments_per_date",
    "gold_payments_per_age",
    "gold_trips_per_date",
    "gold_payments_per_rides",
    "gold_payments_per_rides_minutes",
)

# Jobs in dependency waves: every job reads only tables of earlier waves, so
# the jobs of one wave run as concurrent Spark jobs.
WAVES = (
    ("bronze_payments", "bronze_riders", "bronze_stations", "bronze_trips", "dim_date"),
    ("dim_riders", "dim_stations"),
    ("fact_trips", "fact_payments"),
    JOB_ORDER[9:],
)


#: More riders than Spark sends to every task; their joins then look them up in hash tables.
MANY_RIDERS = 500_000


def riders_to_join(stored: DataFrame) -> DataFrame:
    """The stored riders for a join to a whole fact, which isn't sorted for it if riders are many.

    Each task holds its share of the riders in memory, one short row for each. Few
    riders are left to Spark, which may send them to every task instead.
    """
    return stored.hint("shuffle_hash") if stored.count() > MANY_RIDERS else stored


@dataclass
class Rebuild:
    """One run of the full warehouse rebuild over a folder of exports."""

    exports: Exports
    warehouse: Warehouse
    run_id: str
    calendar_begin: str = model.CALENDAR_BEGIN
    calendar_end: str = model.CALENDAR_END
    amount_type: str = "decimal(10,0)"
    _versions: dict[str, str] = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.exports.spark

    def _t(self, name: str) -> DataFrame:
        """The version of a table that this run wrote, even if another run has replaced it since."""
        return self.warehouse.version(self._versions[name])

    def job(self, name: str) -> DataFrame:
        """The DataFrame job `name` writes, built from stored inputs."""
        t = self._t
        days = model.calendar_days(self.calendar_begin, self.calendar_end)
        jobs: dict[str, Callable[[], DataFrame]] = {
            "bronze_payments": lambda: model.ingest_payments(self.exports.payments()),
            "bronze_riders": lambda: model.ingest_riders(self.exports.riders()),
            "bronze_stations": lambda: model.ingest_stations(self.exports.stations()),
            "bronze_trips": lambda: model.ingest_trips(self.exports.trips()),
            "dim_riders": lambda: model.dim_riders(t("bronze_riders")),
            "dim_stations": lambda: model.dim_stations(t("bronze_stations")),
            "dim_date": lambda: model.dim_date(self.spark, self.calendar_begin, self.calendar_end),
            "fact_trips": lambda: model.fact_trips(t("bronze_trips"), riders_to_join(t("dim_riders"))),
            "fact_payments": lambda: model.fact_payments(
                t("bronze_payments"), riders_to_join(t("dim_riders")), self.amount_type
            ),
            "gold_trips_time_per_age": lambda: reports.ride_time_by_age(t("fact_trips"), sort=False),
            "gold_trips_time_per_membertype": lambda: reports.ride_time_by_membership(t("fact_trips"), t("dim_riders")),
            "gold_trips_time_per_stations": lambda: reports.ride_time_by_station_pair(t("fact_trips")),
            "gold_payments_per_date": lambda: reports.spend_by_month(t("fact_payments"), t("dim_date"), sort=False, days=days),
            "gold_payments_per_age": lambda: reports.spend_by_signup_age(t("fact_payments"), sort=False),
            "gold_trips_per_date": lambda: reports.ride_time_by_weekday_slot(t("fact_trips"), t("dim_date"), sort=False, days=days),
            "gold_payments_per_rides": lambda: reports.spend_by_rider_month(t("fact_payments"), t("dim_date"), sort=False, days=days),
            "gold_payments_per_rides_minutes": lambda: reports.spend_vs_ride_time(t("fact_payments"), t("fact_trips"), t("dim_date"), days=days),
        }
        return jobs[name]()

    def _run_job(self, name: str, after_job: Callable[[str], None] | None) -> int:
        cluster = "date" if name == "dim_date" else None
        self._versions[name], rows = self.warehouse.write_version(
            self.job(name), name, run_id=self.run_id, cluster_by=cluster
        )
        if after_job is not None:
            after_job(name)
        return rows

    def run(self, after_job: Callable[[str], None] | None = None, parallel: bool = True) -> DataFrame:
        """Run every job not yet committed in this run; returns (table_name, row_count).

        Jobs of one wave run concurrently (`parallel=True`). If any job fails,
        the others of its wave still finish and commit, and the first error is
        raised; a rerun with the same `run_id` continues from there.
        """
        self.warehouse.ensure_namespace()
        done = self.warehouse.latest(self.run_id)
        counts: dict[str, int] = {}
        for wave in WAVES:
            todo = []
            for name in wave:
                if name in done:
                    path, rows = done[name]
                    self.warehouse.adopt(name, path)
                    self._versions[name] = path
                    counts[name] = rows
                else:
                    todo.append(name)
            if not todo:
                continue
            errors: list[BaseException] = []
            if parallel and len(todo) > 1:
                with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                    futures = {pool.submit(self._run_job, n, after_job): n for n in todo}
                    for fut, name in futures.items():
                        try:
                            counts[name] = fut.result()
                        except BaseException as err:
                            errors.append(err)
            else:
                for name in todo:
                    counts[name] = self._run_job(name, after_job)
            if errors:
                raise errors[0]
        return self.spark.createDataFrame(
            [(n, counts[n]) for n in JOB_ORDER], "table_name string, row_count bigint"
        )


def rebuilt_tables(warehouse: Warehouse, run_id: str) -> dict[str, DataFrame]:
    """The tables that one run of the rebuild stored, whatever was stored since."""
    stored = warehouse.latest(run_id)
    return {name: warehouse.version(stored[name][0]) for name in JOB_ORDER}


def rebuild(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
    after_job: Callable[[str], None] | None = None,
    fmt: str = "parquet",
    multi_line: bool = True,
    **model_options: str,
) -> DataFrame:
    """Run (or, with a known `run_id`, resume) the full rebuild of a warehouse.

    For CSV exports, `fmt="csv"`; `multi_line` is explained at `read_export`.
    `model_options` are `amount_type`, `calendar_begin` and `calendar_end`.
    """
    wh = warehouse or Warehouse(spark)
    run = Rebuild(Exports(spark, source_dir, fmt, multi_line), wh, run_id or uuid.uuid4().hex, **model_options)
    return run.run(after_job)


# Columns that hold money and ride time, in facts and in reports.
AMOUNTS = ("amount", "sum_amount")
SECONDS = ("time_spent", "sum_time_spent")


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, money and seconds ridden of each stored table, to compare two loads of the same data.

    Landing tables hold text only and have no totals, and neither have dimensions.
    """
    out = None
    for name, rows in tables.items():
        text = name.startswith("bronze_")
        amount, seconds = (next((c for c in kind if c in rows.columns and not text), None) for kind in (AMOUNTS, SECONDS))
        totals = rows.agg(
            F.count("*").alias("row_count"),
            (F.sum(amount) if amount else F.lit(None)).cast("decimal(38,2)").alias("total_amount"),
            (F.sum(seconds) if seconds else F.lit(None)).cast("long").alias("total_seconds"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = totals if out is None else out.unionByName(totals)
    return out


# ------------------------------------------------------- maintained facts


def write_partitioned_by_month(fact: DataFrame, path: str, new_folder: bool = False) -> DataFrame:
    """Write the trips fact under `path` partitioned by start year and month.

    With `new_folder=True` the folder must not exist yet (a full build). By
    default only the partitions present in `fact` are replaced and all others
    kept, so rewriting one month touches only that month's folder. Rows are
    grouped by partition before the write so each task writes few files; Spark
    splits months that are too large for a task.
    """
    keyed = fact.withColumns(
        {"start_year": F.year("start_at_date"), "start_month": F.month("start_at_date")}
    ).hint("rebalance", "start_year", "start_month")
    writer = keyed.write.partitionBy("start_year", "start_month")
    if new_folder:
        writer.mode("errorifexists").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return fact.sparkSession.read.parquet(path)


def rows_per_partition(stored: DataFrame) -> DataFrame:
    """Rows per (start_year, start_month) partition of a stored partitioned fact."""
    return stored.groupBy(
        F.col("start_year").cast("int").alias("start_year"), F.col("start_month").cast("int").alias("start_month")
    ).agg(F.count(F.lit(1)).alias("rows"))


#: So many trip ids at most are sent to every task, to find their trips without shuffling the fact.
FEW_TRIP_IDS = 500_000


def merge_trip_delivery(
    stored_fact: DataFrame, delivery: DataFrame, riders: DataFrame, replaced: DataFrame | None = None
) -> DataFrame:
    """The trips fact after merging a new delivery of raw trips by trip id.

    Every stored row whose trip id appears in the delivery is replaced by the
    delivery's rows for that id; other stored rows are kept. Only the
    delivery's distinct ids meet the stored fact, in an anti join, so the
    stored fact is neither re-parsed nor re-joined to riders. `replaced` are those
    ids that the stored fact has, if the caller knows them.
    """
    fresh = model.fact_trips(delivery, riders)
    ids = delivery.select("trip_id").distinct() if replaced is None else replaced
    kept = stored_fact.join(ids, "trip_id", "left_anti")
    return kept.select(*model.FACT_TRIPS_COLUMNS).unionByName(fresh.select(*model.FACT_TRIPS_COLUMNS))


def start_month() -> Column:
    """The month in which a trip starts as one number (202407), null without a date: the parts of the stored fact."""
    return F.year("start_at_date") * 100 + F.month("start_at_date")


def store_merged_trips(warehouse: Warehouse, delivery: DataFrame, riders: DataFrame) -> list[int | None]:
    """Merge a delivery into the stored `fact_trips`, writing only months whose trips change.

    The stored ids find the rows that the delivery replaces, which may lie in other
    months than the new ones. Only ids are shuffled for that: those found are usually few
    and go to every task. Returns the months that change; a delivery that changes nothing
    writes nothing. The first merge divides the table into months as it writes it.
    """
    ensure_checkpoint_dir(warehouse.spark)
    stored = warehouse.table("fact_trips").select(*model.FACT_TRIPS_COLUMNS)
    replaced = stored.select("trip_id").join(delivery.select("trip_id"), "trip_id", "left_semi").distinct().checkpoint()
    if replaced.count() <= FEW_TRIP_IDS:
        replaced = F.broadcast(replaced)
    old, fresh = stored.join(replaced, "trip_id", "left_semi"), model.fact_trips(delivery, riders)
    old = old.select(*model.FACT_TRIPS_COLUMNS)
    months = differing_parts(fingerprints(old, start_month()), fingerprints(fresh, start_month()))
    if warehouse.parts("fact_trips") is None:
        warehouse.replace_parts(merge_trip_delivery(stored, delivery, riders, replaced), "fact_trips", start_month())
    elif months:
        merged = merge_trip_delivery(warehouse.table_parts("fact_trips", months), delivery, riders, replaced)
        warehouse.replace_parts(merged.filter(is_part(start_month(), months)), "fact_trips", start_month(), months)
    return months


def store_quarantine(warehouse: Warehouse, trips: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Store clean trips as `trips_clean` and the rest, with reasons, as `trips_quarantine`."""
    ensure_checkpoint_dir(warehouse.spark)
    tagged = quality.quarantine_reason(trips, riders, stations).checkpoint()
    warehouse.replace(tagged.filter(F.col("reason").isNull()).drop("reason"), "trips_clean")
    warehouse.replace(tagged.filter(F.col("reason").isNotNull()), "trips_quarantine")
    return warehouse.table("trips_quarantine")
