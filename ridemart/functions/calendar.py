"""Calendar attributes of a date column, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_series(spark: SparkSession, begin: str, end: str, name: str = "date") -> DataFrame:
    """One row per day from `begin` to `end` (ISO dates), both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(begin)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def weekday_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def weekday_from_sunday(d: Column) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d)


def weekday_from_monday(d: Column) -> Column:
    """Day of week, Monday = 1 to Sunday = 7."""
    return F.weekday(d) + 1


def weekday_flag(d: Column) -> Column:
    """'Y' Monday to Friday, else 'N'."""
    return F.when(F.weekday(d) < 5, "Y").otherwise("N")


def month_end(d: Column) -> Column:
    """The last day of the date's month."""
    return F.last_day(d)


def month_end_flag(d: Column) -> Column:
    """'Y' on the last day of a month, else 'N'."""
    return F.when(d == F.last_day(d), "Y").otherwise("N")


def iso_week(d: Column) -> Column:
    """ISO week number (2021-01-01 is in week 53)."""
    return F.weekofyear(d)
