"""Spending analytics over the payments fact, alone or beside ride time.

Payments and trips are each reduced to the rider-month before they are matched,
so neither side's sum is multiplied by the other's rows, and both reductions
hash-partition on the same keys so the match adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.operators.sequences import chunked_running_total
from ridemart.plans.reports import money

RIDER_MONTH = ["rider_id", "year", "month"]


def _dated(df: DataFrame, date_col: str, in_calendar) -> DataFrame:
    return df.filter(in_calendar(F.col(date_col))).withColumns(
        {"year": F.year(date_col), "month": F.month(date_col)}
    )


def spend_rollup_by_period(payments: DataFrame, in_calendar) -> DataFrame:
    """Spend per month with quarter, year and overall subtotals (level 0-3)."""
    p = payments.filter(in_calendar(F.col("date"))).select(
        F.year("date").alias("year"), F.quarter("date").alias("quarter_of_year"), F.month("date").alias("month"), "amount"
    )
    out = p.rollup("year", "quarter_of_year", "month").agg(
        (F.grouping("year") + F.grouping("quarter_of_year") + F.grouping("month")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("payments"),
        *money(),
    )
    return out.select("level", "year", "quarter_of_year", "month", "payments", "avg_amount", "sum_amount")


def member_spend_by_signup_age(payments_enriched: DataFrame) -> DataFrame:
    """Average total spend per member, by the member's age at account start."""
    per_member = (
        payments_enriched.filter(F.col("is_member"))
        .groupBy("rider_id", "rider_age_account_start")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_total"))
    )
    out = per_member.groupBy("rider_age_account_start").agg(
        F.count(F.lit(1)).alias("members"), F.sum("_total").cast("decimal(20,0)").alias("total_spend")
    )
    return out.withColumn(
        "avg_spend_per_member", F.col("total_spend").cast("double") / F.col("members")
    )


def spend_by_avg_rides_per_month(payments_enriched: DataFrame, trips_enriched: DataFrame, in_calendar) -> DataFrame:
    """Members' average monthly spend by how many rides they average per active month."""
    rides = (
        _dated(trips_enriched.filter(F.col("is_member")), "start_at_date", in_calendar)
        .groupBy(*RIDER_MONTH)
        .agg(F.count(F.lit(1)).alias("_trips"))
        .groupBy("rider_id")
        .agg(F.floor(F.sum("_trips") / F.count(F.lit(1))).cast("bigint").alias("rides_per_month"))
    )
    spend = (
        _dated(payments_enriched.filter(F.col("is_member")), "date", in_calendar)
        .groupBy(*RIDER_MONTH)
        .agg(F.sum("amount").alias("_spend"))
        .groupBy("rider_id")
        .agg((F.sum("_spend").cast("double") / F.count(F.lit(1))).alias("_monthly"))
    )
    return (
        rides.join(spend, "rider_id", "inner")
        .groupBy("rides_per_month")
        .agg(F.count(F.lit(1)).alias("members"), F.avg("_monthly").alias("avg_monthly_spend"))
    )


def _spend_per_rider_month(payments: DataFrame, in_calendar) -> DataFrame:
    return (
        _dated(payments, "date", in_calendar)
        .groupBy(*RIDER_MONTH)
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,0)").alias("sum_amount"))
    )


def _rides_per_rider_month(trips: DataFrame, in_calendar) -> DataFrame:
    return (
        _dated(trips, "start_at_date", in_calendar)
        .groupBy(*RIDER_MONTH)
        .agg(F.sum("time_spent").alias("_seconds"))
    )


def spend_by_minutes_per_month(payments: DataFrame, trips: DataFrame, in_calendar) -> DataFrame:
    """Spend per paying rider-month beside minutes ridden, 0.0 when none."""
    spend = _spend_per_rider_month(payments, in_calendar)
    rides = _rides_per_rider_month(trips, in_calendar)
    out = spend.join(rides, RIDER_MONTH, "left")
    return out.select(
        *RIDER_MONTH,
        "sum_amount",
        (F.coalesce(F.col("_seconds"), F.lit(0)) / 60.0).alias("minutes_ridden"),
    )


def payments_without_rides(payments: DataFrame, trips: DataFrame, in_calendar) -> DataFrame:
    """Rider-months that paid but took no trip starting in that month."""
    spend = _spend_per_rider_month(payments, in_calendar)
    rides = _rides_per_rider_month(trips, in_calendar).select(*RIDER_MONTH)
    return spend.join(rides, RIDER_MONTH, "left_anti").select(*RIDER_MONTH, "payments", "sum_amount")


def top_spenders_per_month(payments: DataFrame, in_calendar, top: int = 10) -> DataFrame:
    """The `top` riders by spend in each calendar month, ties to the lower id.

    Spend is summed per rider-month first; the ranking filter lets Spark keep
    only the leading rows of each month in every task before the shuffle.
    """
    spend = (
        _dated(payments.filter(F.col("amount").isNotNull()), "date", in_calendar)
        .groupBy(*RIDER_MONTH)
        .agg(F.sum("amount").cast("decimal(20,0)").alias("spend"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("spend").desc(), F.col("rider_id").asc())
    ranked = spend.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("year", "month", "rank", "rider_id", "spend")


def running_spend_per_rider(payments: DataFrame) -> DataFrame:
    """Each dated payment with its position and the rider's spend so far.

    Ordered by date then payment id; the running sum is chunked by day and,
    within a day, by blocks of 1,024 payment ids, so a rider (or a rider-day)
    with a huge number of payments is still spread over many tasks. Payments without
    an id come first in their day.
    """
    dated = payments.filter(F.col("date").isNotNull()).withColumn(
        "_block", F.coalesce(F.floor(F.col("payment_id") / 1024), F.lit(-(1 << 40)))
    )
    out = chunked_running_total(
        dated,
        key="rider_id",
        chunk=["date", "_block"],
        order=["payment_id"],
        value="amount",
        total_name="running_spend",
        position_name="payment_number",
    )
    return out.select(
        "payment_id",
        "rider_id",
        "date",
        "amount",
        "payment_number",
        F.col("running_spend").cast("decimal(20,0)").alias("running_spend"),
    )


def spend_month_over_month(payments: DataFrame, in_calendar) -> DataFrame:
    """Monthly spend beside the previous calendar month's and the change."""
    monthly = (
        _dated(payments, "date", in_calendar)
        .groupBy("year", "month")
        .agg(F.sum("amount").cast("decimal(20,0)").alias("spend"))
        .withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    )
    previous = monthly.select((F.col("_m") + 1).alias("_m"), F.col("spend").alias("previous_spend"))
    out = monthly.join(previous, "_m", "left")
    return out.select(
        "year",
        "month",
        "spend",
        "previous_spend",
        (F.col("spend") - F.col("previous_spend")).cast("decimal(21,0)").alias("change"),
    )
