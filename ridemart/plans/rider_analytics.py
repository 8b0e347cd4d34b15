"""Per-rider activity, lifetime profiles, cohorts and riding habits.

Trips and payments are reduced per rider (or rider-month) before they meet the
rider dimension, so a join moves one row per rider rather than one per trip.
Ordered per-rider work is chunked by day (see `ridemart.operators.sequences`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.sequences import chunked_consecutive_pairs


def _month_index(date_col: str):
    return F.year(date_col) * 12 + F.month(date_col) - 1


def rider_monthly_activity(fact: DataFrame) -> DataFrame:
    """Trips, seconds ridden, start stations and first start per rider and start month."""
    t = fact.filter(F.col("start_at_date").isNotNull())
    return t.groupBy(
        "rider_id", F.year("start_at_date").alias("year"), F.month("start_at_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("time_spent").alias("sum_time_spent"),
        F.count_distinct("start_station_id").alias("start_stations"),
        F.min("start_at").alias("first_start"),
    )


def rider_lifetime_summary(riders: DataFrame, fact_trips: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """One profile row per rider, riders without trips or payments included."""
    trips = fact_trips.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("time_spent").alias("sum_time_spent"),
        F.min("start_at").alias("first_start"),
        F.max("start_at").alias("last_start"),
    )
    pays = fact_payments.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_spend")
    )
    out = riders.select("rider_id", "is_member").join(trips, "rider_id", "left").join(pays, "rider_id", "left")
    return out.select(
        "rider_id",
        "is_member",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        "sum_time_spent",
        "first_start",
        "last_start",
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.col("total_spend").cast("decimal(20,0)").alias("total_spend"),
    )


def active_accounts_by_month(riders: DataFrame, calendar: DataFrame, begin: str, end: str) -> DataFrame:
    """Open accounts and open member accounts in every month of the calendar.

    Each account adds one at its first open month and removes one after its
    last, so only these changes are aggregated (per month, a bounded number)
    and a running sum over the months gives the open count; accounts are never
    paired with months. `begin` and `end` are the calendar's bounds.
    """
    lo = int(begin[:4]) * 12 + int(begin[5:7]) - 1
    hi = int(end[:4]) * 12 + int(end[5:7]) - 1
    months = calendar.select("year", "month").distinct().withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1
    )
    acc = riders.filter(F.col("account_start_date").isNotNull()).filter(
        F.col("account_end_date").isNull() | (F.col("account_end_date") >= F.col("account_start_date"))
    )
    acc = acc.select(
        F.greatest(_month_index("account_start_date"), F.lit(lo)).alias("_open"),
        F.least(F.coalesce(_month_index("account_end_date"), F.lit(hi)), F.lit(hi)).alias("_close"),
        F.coalesce(F.col("is_member"), F.lit(False)).cast("int").alias("_member"),
    ).filter(F.col("_open") <= F.col("_close"))
    changes = acc.select(
        F.explode(
            F.array(
                F.struct(F.col("_open").alias("_m"), F.lit(1).alias("d"), "_member"),
                F.struct((F.col("_close") + 1).alias("_m"), F.lit(-1).alias("d"), "_member"),
            )
        ).alias("c")
    ).select("c._m", "c.d", (F.col("c.d") * F.col("c._member")).alias("dm"))
    per_month = changes.groupBy("_m").agg(F.sum("d").alias("d"), F.sum("dm").alias("dm"))
    timeline = months.join(per_month, "_m", "left").fillna(0, ["d", "dm"])
    # One row per calendar month: the running sum runs over a bounded table.
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return timeline.select(
        "year",
        "month",
        F.sum("d").over(running).cast("bigint").alias("accounts"),
        F.sum("dm").over(running).cast("bigint").alias("members"),
    )


def signup_cohort_retention(riders: DataFrame, fact: DataFrame) -> DataFrame:
    """Share of each signup-month cohort riding 0, 1, 2, ... months later."""
    cohorts = riders.filter(F.col("account_start_date").isNotNull()).select(
        "rider_id", _month_index("account_start_date").alias("_c")
    )
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        fact.filter(F.col("start_at_date").isNotNull())
        .select("rider_id", _month_index("start_at_date").alias("_t"))
        .distinct()
    )
    joined = active.join(cohorts, "rider_id", "inner").withColumn("months_since", F.col("_t") - F.col("_c"))
    counts = joined.filter(F.col("months_since") >= 0).groupBy("_c", "months_since").agg(
        F.count(F.lit(1)).alias("active_riders")
    )
    out = counts.join(sizes, "_c", "inner")
    return out.select(
        F.floor(F.col("_c") / 12).cast("int").alias("cohort_year"),
        (F.pmod(F.col("_c"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        "active_riders",
        (F.col("active_riders") / F.col("cohort_size")).alias("retention"),
    )


def trip_chains(fact: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Per rider, trips and links: a trip starting where and soon after the previous ended.

    Exact copies are removed first. Trips are ordered by start, trip id and
    end (NULL ends last); the ordering is split by start day and ten-minute
    block of the start, so that a rider with a huge number of trips is still
    processed by many tasks. Trips are dealt out by these blocks, which hold all
    copies of a trip, so that they are shuffled once.
    """
    block = F.floor(F.unix_seconds("start_at") / 600)
    t = fact.filter(F.col("start_at").isNotNull()).withColumn("_block", block)
    t = t.repartition("rider_id", "start_at_date", "_block").distinct()
    t = t.select(
        "rider_id",
        "start_at_date",
        "start_at",
        "trip_id",
        "ended_at",
        "start_station_id",
        "end_station_id",
        F.unix_seconds("start_at").alias("start_s"),
        F.unix_seconds("ended_at").alias("end_s"),
        "_block",
    )

    def is_link(prev, cur):
        gap = cur("start_s") - prev("end_s")
        return (
            prev("end_station_id").isNotNull()
            & cur("start_station_id").isNotNull()
            & (prev("end_station_id") == cur("start_station_id"))
            & prev("end_s").isNotNull()
            & (gap >= 0)
            & (gap <= max_gap_seconds)
        )

    pairs = chunked_consecutive_pairs(
        t,
        key="rider_id",
        chunk=["start_at_date", "_block"],
        order=[F.col("start_at"), F.col("trip_id"), F.col("ended_at").isNull(), F.col("ended_at")],
        carry=["start_station_id", "end_station_id", "start_s", "end_s"],
        is_link=is_link,
        of_previous=["end_station_id", "end_s"],
        of_next=["start_station_id", "start_s"],
    )
    return pairs.filter(F.col("links") > 0).select(
        "rider_id", F.col("rows").cast("bigint").alias("trips"), "links"
    )


def rider_ride_gaps(fact: DataFrame) -> DataFrame:
    """Mean and largest gap in days between a rider's consecutive riding days.

    Riding days are distinct (rider, date) pairs, at most one per calendar day,
    so each rider's ordered list is bounded by the days the data spans.
    """
    days = fact.filter(F.col("start_at_date").isNotNull()).select("rider_id", "start_at_date").distinct()
    w = Window.partitionBy("rider_id").orderBy("start_at_date")
    gaps = days.withColumn("_gap", F.datediff("start_at_date", F.lag("start_at_date").over(w)))
    out = gaps.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("riding_days"),
        F.min("start_at_date").alias("_first"),
        F.max("start_at_date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )
    return out.filter(F.col("riding_days") >= 2).select(
        "rider_id",
        "riding_days",
        (F.datediff("_last", "_first") / (F.col("riding_days") - 1)).alias("avg_gap_days"),
        "max_gap_days",
    )


def rider_churn_by_cohort(fact: DataFrame, riders: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Riders of each signup month and membership whose last ride is over `quiet_days` before the last of all."""
    last = fact.filter(F.col("start_at_date").isNotNull()).groupBy("rider_id").agg(F.max("start_at_date").alias("_last"))
    end = last.agg(F.max("_last")).first()[0]
    churned = F.coalesce(F.datediff(F.lit(end), F.col("_last")) > quiet_days, F.lit(False)).cast("long")
    start = F.col("account_start_date")
    out = (
        riders.filter(start.isNotNull())
        .join(last, "rider_id", "left")
        .groupBy(F.year(start).alias("cohort_year"), F.month(start).alias("cohort_month"), "is_member")
        .agg(
            F.count(F.lit(1)).alias("riders"),
            F.sum(F.col("_last").isNull().cast("long")).alias("never_rode"),
            F.sum(churned).alias("churned"),
        )
    )
    return out.withColumn("churn_share", F.col("churned") / F.col("riders"))
