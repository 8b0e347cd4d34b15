"""Data-quality jobs on the raw exports: validation, deduplication and audits.

Reference checks (does a rider or station id exist?) first reduce the large
side to its distinct values with counts, so the lookup join moves one row per
distinct id rather than one per trip, and a hot id costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ridemart.functions import (
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_float,
    parse_int,
    parse_local_timestamp,
)
from ridemart.sources.exports import EXPORT_COLUMNS

TRIP_COLUMNS = list(EXPORT_COLUMNS["trips"])


def _as_bigint(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, IntegralType):
        return df[name].cast("bigint")
    return parse_int(df[name]).cast("bigint")


# ------------------------------------------------------------------ quarantine


def quarantine_reason(trips: DataFrame, rider_ids: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Raw trips with the first reason, if any, that makes a row unusable.

    Reasons in order: missing_rider, unknown_rider, bad_start_at, bad_ended_at,
    negative_duration, unknown_station. `reason` is NULL for clean rows.
    """
    riders = rider_ids.select(_as_bigint(rider_ids, "rider_id").alias("_rid")).withColumn(
        "_known_rider", F.lit(True)
    )
    starts = station_ids.select(F.col("station_id").alias("_sid")).withColumn(
        "_known_start", F.lit(True)
    )
    ends = station_ids.select(F.col("station_id").alias("_eid")).withColumn(
        "_known_end", F.lit(True)
    )
    t = trips.withColumn("_rider", _as_bigint(trips, "rider_id"))
    t = t.join(riders, t["_rider"] == riders["_rid"], "left")
    t = t.join(starts, t["start_station_id"] == starts["_sid"], "left")
    t = t.join(ends, t["end_station_id"] == ends["_eid"], "left")
    start = parse_local_timestamp(F.col("start_at"))
    end = parse_local_timestamp(F.col("ended_at"))
    unknown_station = (F.col("start_station_id").isNotNull() & F.col("_known_start").isNull()) | (
        F.col("end_station_id").isNotNull() & F.col("_known_end").isNull()
    )
    reason = (
        F.when(F.col("_rider").isNull(), "missing_rider")
        .when(F.col("_known_rider").isNull(), "unknown_rider")
        .when(start.isNull(), "bad_start_at")
        .when(end.isNull(), "bad_ended_at")
        .when(end < start, "negative_duration")
        .when(unknown_station, "unknown_station")
    )
    return t.select(*[t[c] for c in TRIP_COLUMNS[:-1]], F.col("_rider").alias("rider_id"), reason.alias("reason"))


# -------------------------------------------------------------- redeliveries


def trips_distinct(trips: DataFrame) -> DataFrame:
    """One row per distinct raw trip row; corrected versions of an id all stay.

    Copies are rare, so rows are dealt out by id and sorted there: looking for copies
    in each input file before would only fill memory.
    """
    copies = Window.partitionBy(*trips.columns).orderBy("trip_id")
    numbered = trips.repartition("trip_id").withColumn("_copy", F.row_number().over(copies))
    return numbered.filter("_copy = 1").drop("_copy")


def trip_redelivery_report(trips: DataFrame) -> DataFrame:
    """Trip ids delivered more than once, with deliveries and distinct versions."""
    versions = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("trip_id").agg(
        F.sum("_copies").alias("deliveries"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.filter(F.col("deliveries") > 1).select(
        "trip_id", "deliveries", "versions", (F.col("versions") > 1).alias("corrected")
    )


# ------------------------------------------------------------------ references


def _reference_counts(
    values: DataFrame, value_col: str, known: DataFrame, key_col: str, source: str, reference: str
) -> DataFrame:
    per_value = values.groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    k = known.select(F.col(key_col).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = per_value.join(k, per_value["_v"] == k["_k"], "left")
    kind = F.when(F.col("_v").isNull(), "null").when(F.col("_hit").isNull(), "unknown")
    return (
        joined.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.sum("_rows").alias("rows"), F.count("_v").alias("distinct_values"))
        .select(F.lit(source).alias("source"), F.lit(reference).alias("reference"), "*")
    )


def orphan_references(
    trips: DataFrame, payments: DataFrame, riders: DataFrame, stations: DataFrame
) -> DataFrame:
    """Null and dangling rider and station references of trips and payments.

    Always eight rows, one per (source, reference, kind), zero where none.
    """
    t = trips.select(
        _as_bigint(trips, "rider_id").alias("rider_id"), "start_station_id", "end_station_id"
    )
    p = payments.select(_as_bigint(payments, "rider_id").alias("rider_id"))
    r = riders.select(_as_bigint(riders, "rider_id").alias("rider_id"))
    found = (
        _reference_counts(t, "rider_id", r, "rider_id", "trips", "rider_id")
        .unionByName(_reference_counts(t, "start_station_id", stations, "station_id", "trips", "start_station_id"))
        .unionByName(_reference_counts(t, "end_station_id", stations, "station_id", "trips", "end_station_id"))
        .unionByName(_reference_counts(p, "rider_id", r, "rider_id", "payments", "rider_id"))
    )
    spark = trips.sparkSession
    combos = [
        (s, ref, k)
        for s, ref in [
            ("trips", "rider_id"),
            ("trips", "start_station_id"),
            ("trips", "end_station_id"),
            ("payments", "rider_id"),
        ]
        for k in ("null", "unknown")
    ]
    grid = spark.createDataFrame(combos, "source string, reference string, kind string")
    return grid.join(found, ["source", "reference", "kind"], "left").select(
        "source",
        "reference",
        "kind",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def stations_without_trips(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Stations never named as the start or end of any raw trip (exact text)."""
    used = (
        trips.select(F.col("start_station_id").alias("station_id"))
        .union(trips.select(F.col("end_station_id").alias("station_id")))
        .filter(F.col("station_id").isNotNull())
        .distinct()
    )
    return stations.join(used, "station_id", "left_anti").select("station_id", "name")


def station_name_clashes(stations: DataFrame) -> DataFrame:
    """Names, trimmed and case-folded, that more than one station id uses."""
    from ridemart.functions import normalized_key

    keyed = stations.filter(F.col("name").isNotNull()).select(
        normalized_key("name").alias("name_key"), "station_id"
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("station_id")).alias("station_ids"))
        .select("name_key", F.size("station_ids").cast("bigint").alias("stations"), "station_ids")
        .filter(F.col("stations") >= 2)
    )


# --------------------------------------------------------------- rider checks


def rider_account_anomalies(raw_riders: DataFrame) -> DataFrame:
    """One row per rider and issue with its dates or membership flag."""
    birthday = parse_date(F.col("birthday"))
    start = parse_date(F.col("account_start_date"))
    end = parse_date(F.col("account_end_date"))
    member = parse_boolean(F.col("is_member"))
    checks = [
        ("bad_birthday", birthday.isNull(), F.col("birthday")),
        ("bad_start", start.isNull(), F.col("account_start_date")),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start), F.col("account_end_date")),
        ("born_after_start", start.isNotNull() & birthday.isNotNull() & (birthday > start), F.col("birthday")),
        ("bad_member_flag", member.isNull(), F.col("is_member")),
    ]
    issues = F.array(
        *[
            F.struct(F.lit(name).alias("issue"), cond.alias("hit"), raw.cast("string").alias("raw_value"))
            for name, cond, raw in checks
        ]
    )
    found = raw_riders.select(
        _as_bigint(raw_riders, "rider_id").alias("rider_id"),
        F.explode(F.filter(issues, lambda x: x["hit"])).alias("i"),
    )
    return found.select("rider_id", "i.issue", "i.raw_value")


def trips_outside_account(trips_enriched: DataFrame) -> DataFrame:
    """Trips starting before the account opened or after it closed."""
    d = F.col("start_at_date")
    side = F.when(
        F.col("account_start_date").isNotNull() & (d < F.col("account_start_date")), "before_start"
    ).when(F.col("account_end_date").isNotNull() & (d > F.col("account_end_date")), "after_end")
    return (
        trips_enriched.filter(d.isNotNull())
        .select("trip_id", "rider_id", "start_at_date", "account_start_date", "account_end_date", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


# ------------------------------------------------------------------- profiles

# Parsed columns of each export and the parser each job applies to them.
PARSED_COLUMNS = {
    "payments": {"date": parse_date, "amount": parse_decimal},
    "riders": {
        "birthday": parse_date,
        "account_start_date": parse_date,
        "account_end_date": parse_date,
        "is_member": parse_boolean,
    },
    "stations": {"latitude": parse_float, "longitude": parse_float},
    "trips": {"start_at": parse_local_timestamp, "ended_at": parse_local_timestamp},
}


def parse_failure_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per parsed raw column: rows, NULLs, unparseable values and the smallest one.

    Each table is read once: one aggregate gives every column's counts, then
    the single result row is unpivoted to one row per column.
    """
    parts = []
    for table, columns in PARSED_COLUMNS.items():
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for name, parse in columns.items():
            v = df[name].cast("string")
            bad = v.isNotNull() & parse(v).isNull()
            aggs += [
                F.count_if(v.isNull()).alias(f"{name}__null"),
                F.count_if(bad).alias(f"{name}__bad"),
                F.min(F.when(bad, v)).alias(f"{name}__example"),
            ]
        row = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__null").alias("null_values"),
                    F.col(f"{name}__bad").alias("bad_values"),
                    F.col(f"{name}__example").alias("example"),
                )
                for name in columns
            ]
        )
        parts.append(
            row.select(F.lit(table).alias("table_name"), "_rows", F.explode(entries).alias("e")).select(
                "table_name",
                "e.column_name",
                F.col("_rows").alias("rows"),
                "e.null_values",
                "e.bad_values",
                "e.example",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_amount_audit(raw_payments: DataFrame) -> DataFrame:
    """How raw amounts change when rounded to whole units, per raw text form."""
    cents = parse_decimal(F.col("amount"), "decimal(18,2)")
    whole = parse_decimal(F.col("amount"), "decimal(18,0)")
    form = (
        F.when(F.col("amount").isNull(), "null")
        .when(cents.isNull(), "unparsed")
        .when(cents < 0, "negative")
        .otherwise("positive")
    )
    return (
        raw_payments.select(form.alias("form"), cents.alias("_cents"), whole.alias("_whole"))
        .groupBy("form")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("_cents").cast("decimal(20,2)").alias("raw_total"),
            F.sum("_whole").cast("decimal(20,0)").alias("rounded_total"),
        )
    )


def trip_merge_history(deliveries: DataFrame) -> DataFrame:
    """What merging all deliveries in order does to each trip: records replaced, and which of them changed it.

    A delivery counts once for a trip, with its newest record.
    """
    content = F.struct(*[c for c in deliveries.columns if c not in ("record_id", "delivered_on")])
    merged = deliveries.groupBy("trip_id", "delivered_on").agg(F.max_by(content, "record_id").alias("_now"))
    order = Window.partitionBy("trip_id").orderBy("delivered_on")
    before = F.lag("_now").over(order)
    changed = before.isNotNull() & ~before.eqNullSafe(F.col("_now"))
    return (
        merged.withColumn("_changed", changed)
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.count(F.lit(1)) - 1).alias("replaced"),
            F.sum(F.col("_changed").cast("long")).alias("corrections"),
            F.min("delivered_on").alias("first_delivered_on"),
            F.max("delivered_on").alias("last_delivered_on"),
            F.max(F.when(F.col("_changed"), F.col("delivered_on"))).alias("last_corrected_on"),
        )
    )
