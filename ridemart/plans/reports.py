"""The eight warehouse reports on ride time and spending.

Each report keeps the warehouse's long-standing semantics, including the ones
their names do not suggest: the weekday slot ignores the hour, the rider-month
spend counts payments, and spend beside ride time is in seconds and needs both
a payment and a trip in the rider-month.

Money means are `decimal(14,4)` rounded half up and sums `decimal(20,0)`,
which is what Spark's `avg` and `sum` give for whole-unit amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import minute_of_epoch, quarter_hour_slot
from ridemart.plans.model import join_calendar


def ride_time(col: str = "time_spent") -> list[Column]:
    """Mean and total seconds ridden; NULL durations are skipped."""
    return [F.avg(col).alias("avg_time_spent"), F.sum(col).alias("sum_time_spent")]


def money(col: str = "amount") -> list[Column]:
    """Mean and total amount; NULL amounts are skipped."""
    return [F.avg(col).alias("avg_amount"), F.sum(col).alias("sum_amount")]


def _sorted(df: DataFrame, keys: list[str], sort: bool) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]) if sort else df


def ride_time_by_age(fact_trips: DataFrame, sort: bool = True) -> DataFrame:
    """Ride time per rider age at the ride, sorted by age (NULL first)."""
    out = fact_trips.groupBy("rider_age_at_time").agg(*ride_time())
    return _sorted(out, ["rider_age_at_time"], sort)


def ride_time_by_membership(fact_trips: DataFrame, dim_riders: DataFrame | None = None) -> DataFrame:
    """Ride time by the rider's present membership flag.

    Trips are first reduced to one row per rider, so the join to riders moves
    one row per rider instead of one per trip, and a rider with a huge share of
    trips costs no more than any other.
    """
    if "is_member" in fact_trips.columns:
        return fact_trips.groupBy("is_member").agg(*ride_time())
    per_rider = fact_trips.groupBy("rider_id").agg(
        F.sum("time_spent").alias("_sum"), F.count("time_spent").alias("_n")
    )
    riders = dim_riders.select("rider_id", "is_member")
    joined = per_rider.join(riders, "rider_id", "inner")
    return joined.groupBy("is_member").agg(
        (F.sum("_sum") / F.sum("_n")).alias("avg_time_spent"),
        F.sum("_sum").alias("sum_time_spent"),
    )


def ride_time_by_station_pair(fact_trips: DataFrame) -> DataFrame:
    """Ride time by directed (start, end) station pair, exact text, NULL a value."""
    return fact_trips.groupBy("start_station_id", "end_station_id").agg(*ride_time())


def spend_by_month(
    fact_payments: DataFrame, calendar: DataFrame, sort: bool = True, days: int | None = None
) -> DataFrame:
    """Spend per calendar month keyed by year, quarter and month; no subtotals."""
    kw = {} if days is None else {"days": days}
    dated = join_calendar(fact_payments, calendar, "date", "year", "quarter_of_year", "month", **kw)
    out = dated.groupBy("year", "quarter_of_year", "month").agg(*money())
    return _sorted(out, ["year", "quarter_of_year", "month"], sort)


def spend_by_signup_age(fact_payments: DataFrame, sort: bool = True) -> DataFrame:
    """Spend per payment by the rider's age at account start; every date counts."""
    out = fact_payments.groupBy("rider_age_account_start").agg(*money())
    return _sorted(out, ["rider_age_account_start"], sort)


def _start_minute(fact_trips: DataFrame) -> Column:
    if "start_epoch" in fact_trips.columns:
        return minute_of_epoch(F.col("start_epoch"))
    return minute_of_epoch(F.unix_seconds("start_at"))


def ride_time_by_weekday_slot(
    fact_trips: DataFrame, calendar: DataFrame, sort: bool = True, days: int | None = None
) -> DataFrame:
    """Ride time by weekday of the start (Sunday = 1) and quarter of its hour.

    The slot comes from the minute alone, so 00:05 and 17:05 share slot 1.
    """
    kw = {} if days is None else {"days": days}
    t = fact_trips.withColumn("time_15_min", quarter_hour_slot(_start_minute(fact_trips)))
    dated = join_calendar(t, calendar, "start_at_date", "day_of_week", **kw)
    out = dated.groupBy("day_of_week", "time_15_min").agg(*ride_time())
    return _sorted(out, ["day_of_week", "time_15_min"], sort)


def spend_by_rider_month(
    fact_payments: DataFrame, calendar: DataFrame, sort: bool = True, days: int | None = None
) -> DataFrame:
    """Spend and number of payments per rider and month of the year, years merged."""
    kw = {} if days is None else {"days": days}
    dated = join_calendar(fact_payments, calendar, "date", "month", **kw)
    out = dated.groupBy("rider_id", "month").agg(
        F.count("rider_id").alias("count_rides"), *money()
    )
    out = out.select("rider_id", "month", "avg_amount", "sum_amount", "count_rides")
    return _sorted(out, ["rider_id", "month"], sort)


def spend_vs_ride_time(
    fact_payments: DataFrame, fact_trips: DataFrame, calendar: DataFrame, days: int | None = None
) -> DataFrame:
    """Spend beside seconds ridden per rider, month and year where both exist.

    Each fact is reduced to the rider-month before the join, so neither sum is
    multiplied by the other side's rows. Both reductions hash-partition on the
    join keys in the same order, so the join adds no shuffle.
    """
    kw = {} if days is None else {"days": days}
    keys = ["rider_id", "month", "year"]
    spend = (
        join_calendar(fact_payments, calendar, "date", "month", "year", **kw)
        .groupBy(*keys)
        .agg(F.sum("amount").alias("sum_amount"))
    )
    rides = (
        join_calendar(fact_trips, calendar, "start_at_date", "month", "year", **kw)
        .groupBy(*keys)
        .agg(F.sum("time_spent").alias("sum_time_spent"))
    )
    return spend.join(rides, keys, "inner").select(*keys, "sum_amount", "sum_time_spent")
