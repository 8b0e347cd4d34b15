"""Landing tables, dimensions, the calendar and the two facts.

Each job is a pure function from DataFrames to a DataFrame; storing results is
left to `ridemart.plans.pipeline`. `Star` wires the jobs together over one
folder of raw exports so that every query can ask for the model it needs.

Joins are written without hints except for the calendar, whose size is fixed
by its two bounds. The rider dimension grows with the data, so Spark decides
at run time (adaptive execution) whether to broadcast it or to shuffle. Work per
rider starts from `typed_trips` and `typed_payments`, which are not joined to
riders, so that a rider holding a large share of trips is reduced before the join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridemart.functions import (
    age_years,
    age_years_between_dates,
    as_text,
    duration_seconds,
    epoch_seconds,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_float,
    parse_int,
    parse_local_timestamp,
    utc_instant,
)
from ridemart.functions.calendar import (
    date_key,
    date_series,
    iso_week,
    month_end_flag,
    month_name,
    weekday_flag,
    weekday_from_monday,
    weekday_from_sunday,
    weekday_name,
)
from ridemart.sources.exports import EXPORT_COLUMNS, Exports

CALENDAR_BEGIN = "2015-01-01"
CALENDAR_END = "2030-12-31"
# Broadcast the calendar only while it stays this small (about 270 years).
CALENDAR_BROADCAST_MAX_DAYS = 100_000

FACT_TRIPS_COLUMNS = (
    "trip_id",
    "rideable_type",
    "start_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "rider_id",
    "start_at_date",
    "ended_at_date",
    "time_spent",
    "rider_age_at_time",
)
FACT_PAYMENTS_COLUMNS = ("payment_id", "date", "amount", "rider_id", "rider_age_account_start")


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


# ---------------------------------------------------------------- landing jobs


def _land_as_text(raw: DataFrame, table: str) -> DataFrame:
    return raw.select(
        *[as_text(raw[n], _dtype(raw, n)).alias(n) for n in EXPORT_COLUMNS[table]]
    )


def ingest_payments(raw: DataFrame) -> DataFrame:
    """Landing payments: four text columns, values exactly as delivered."""
    return _land_as_text(raw, "payments")


def ingest_riders(raw: DataFrame) -> DataFrame:
    """Landing riders: eight text columns, values exactly as delivered."""
    return _land_as_text(raw, "riders")


def ingest_trips(raw: DataFrame) -> DataFrame:
    """Landing trips: seven text columns; repeated deliveries are kept."""
    return _land_as_text(raw, "trips")


def _coordinate(df: DataFrame, name: str) -> Column:
    if isinstance(_dtype(df, name), StringType):
        return parse_float(df[name])
    return df[name].cast("float")


def ingest_stations(raw: DataFrame) -> DataFrame:
    """Landing stations: id and name as text, coordinates as 32-bit floats."""
    return raw.select(
        as_text(raw["station_id"], _dtype(raw, "station_id")).alias("station_id"),
        as_text(raw["name"], _dtype(raw, "name")).alias("name"),
        _coordinate(raw, "latitude").alias("latitude"),
        _coordinate(raw, "longitude").alias("longitude"),
    )


# ------------------------------------------------------------------ dimensions


def dim_riders(landing: DataFrame) -> DataFrame:
    """Typed riders: integer id, three dates and the membership flag."""
    return landing.select(
        parse_int(landing["rider_id"], _dtype(landing, "rider_id")).alias("rider_id"),
        "first",
        "last",
        "address",
        parse_date(landing["birthday"]).alias("birthday"),
        parse_date(landing["account_start_date"]).alias("account_start_date"),
        parse_date(landing["account_end_date"]).alias("account_end_date"),
        parse_boolean(landing["is_member"]).alias("is_member"),
    )


def dim_stations(landing: DataFrame) -> DataFrame:
    """Stations with float coordinates; otherwise a copy, no row dropped."""
    return landing.select(
        "station_id",
        "name",
        _coordinate(landing, "latitude").alias("latitude"),
        _coordinate(landing, "longitude").alias("longitude"),
    )


def calendar_days(begin: str, end: str) -> int:
    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(begin)).days + 1


def dim_date(spark: SparkSession, begin: str = CALENDAR_BEGIN, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from `begin` to `end`, both included, with its attributes."""
    d = F.col("date")
    return date_series(spark, begin, end).select(
        date_key(d).alias("date_int"),
        d,
        F.year(d).alias("year"),
        month_name(d).alias("calendar_month"),
        F.month(d).alias("month"),
        weekday_name(d).alias("calendar_day"),
        weekday_from_sunday(d).alias("day_of_week"),
        weekday_from_monday(d).alias("day_of_week_start_monday"),
        weekday_flag(d).alias("is_week_day"),
        F.dayofmonth(d).alias("day_of_month"),
        month_end_flag(d).alias("is_last_day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        iso_week(d).alias("week_of_year_iso"),
        F.quarter(d).alias("quarter_of_year"),
    )


def join_calendar(
    fact: DataFrame,
    calendar: DataFrame,
    date_col: str,
    *attributes: str,
    days: int | None = calendar_days(CALENDAR_BEGIN, CALENDAR_END),
) -> DataFrame:
    """Inner-join a fact to calendar attributes on one of its date columns.

    Dates outside the calendar and NULL dates drop out. `days` is the
    calendar's row count, known from its bounds; while it is small the
    calendar is broadcast, so the fact is never shuffled for this join. With
    `days=None` Spark chooses from its own size estimate.
    """
    cal = calendar.select(F.col("date").alias("_cal_date"), *attributes)
    small = F.broadcast(cal) if days is not None and days <= CALENDAR_BROADCAST_MAX_DAYS else cal
    return fact.join(small, fact[date_col] == F.col("_cal_date"), "inner").drop("_cal_date")


# ----------------------------------------------------------------------- facts


def _parsed_trips(landing: DataFrame) -> DataFrame:
    start_local = parse_local_timestamp(landing["start_at"])
    end_local = parse_local_timestamp(landing["ended_at"])
    return landing.select(
        "trip_id",
        "rideable_type",
        start_local.alias("_start_local"),
        end_local.alias("_end_local"),
        "start_station_id",
        "end_station_id",
        parse_int(landing["rider_id"], _dtype(landing, "rider_id")).alias("rider_id"),
    )


def _with_epochs(parsed: DataFrame) -> DataFrame:
    """Parsed trips with both times in epoch seconds; added after joins, which then move fewer columns."""
    return parsed.select(
        "*",
        epoch_seconds(F.col("_start_local")).alias("_start_epoch"),
        epoch_seconds(F.col("_end_local")).alias("_end_epoch"),
    )


def _typed_trip_columns() -> list[str | Column]:
    return [
        "trip_id",
        "rideable_type",
        utc_instant(F.col("_start_epoch")).alias("start_at"),
        utc_instant(F.col("_end_epoch")).alias("ended_at"),
        "start_station_id",
        "end_station_id",
        "rider_id",
        F.to_date("_start_local").alias("start_at_date"),
        F.to_date("_end_local").alias("ended_at_date"),
        duration_seconds(F.col("_start_epoch"), F.col("_end_epoch")).alias("time_spent"),
    ]


def typed_trips(landing_trips: DataFrame) -> DataFrame:
    """The trips fact without the rider's age, and with trips of unknown riders."""
    return _with_epochs(_parsed_trips(landing_trips)).select(*_typed_trip_columns())


def fact_trips_enriched(landing_trips: DataFrame, riders: DataFrame) -> DataFrame:
    """The trips fact plus rider attributes used by several reports.

    Adds `is_member`, `account_start_date`, `account_end_date` and the start's
    epoch seconds (`start_epoch`, `end_epoch`) beside the fact's own columns.
    Unused extras are pruned by Catalyst, so asking for the plain fact costs
    nothing more.
    """
    trips = _parsed_trips(landing_trips)
    r = riders.select(
        F.col("rider_id").alias("_rider_id"),
        F.col("birthday").alias("_birthday"),
        "is_member",
        "account_start_date",
        "account_end_date",
    )
    joined = _with_epochs(trips.join(r, trips["rider_id"] == r["_rider_id"], "inner"))
    return joined.select(
        *_typed_trip_columns(),
        age_years(F.col("_start_local"), F.col("_birthday")).alias("rider_age_at_time"),
        "is_member",
        "account_start_date",
        "account_end_date",
        F.col("_start_epoch").alias("start_epoch"),
        F.col("_end_epoch").alias("end_epoch"),
    )


def fact_trips(landing_trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Typed trips of known riders with dates, duration and age at the start."""
    return fact_trips_enriched(landing_trips, riders).select(*FACT_TRIPS_COLUMNS)


def typed_payments(landing_payments: DataFrame, amount_type: str = "decimal(10,0)") -> DataFrame:
    """The payments fact without the rider's age, and with payments of unknown riders."""
    return landing_payments.select(
        parse_int(landing_payments["payment_id"], _dtype(landing_payments, "payment_id")).alias(
            "payment_id"
        ),
        parse_date(landing_payments["date"]).alias("date"),
        parse_decimal(landing_payments["amount"], amount_type).alias("amount"),
        parse_int(landing_payments["rider_id"], _dtype(landing_payments, "rider_id")).alias(
            "rider_id"
        ),
    )


def fact_payments_enriched(
    landing_payments: DataFrame, riders: DataFrame, amount_type: str = "decimal(10,0)"
) -> DataFrame:
    """The payments fact plus the rider's `is_member` flag."""
    p = typed_payments(landing_payments, amount_type)
    # The age is the same for all payments of a rider, so it is computed before the join.
    r = riders.select(
        F.col("rider_id").alias("_rider_id"),
        age_years_between_dates(F.col("account_start_date"), F.col("birthday")).alias("rider_age_account_start"),
        "is_member",
    )
    joined = p.join(r, p["rider_id"] == r["_rider_id"], "inner")
    return joined.select(*FACT_PAYMENTS_COLUMNS, "is_member")


def fact_payments(
    landing_payments: DataFrame, riders: DataFrame, amount_type: str = "decimal(10,0)"
) -> DataFrame:
    """Typed payments of known riders with the rider's age at account start."""
    return fact_payments_enriched(landing_payments, riders, amount_type).select(
        *FACT_PAYMENTS_COLUMNS
    )


# ------------------------------------------------------------- the star model


@dataclass
class Star:
    """The star schema over one folder of raw exports, built lazily.

    Every accessor returns a DataFrame plan; nothing runs until an action.
    """

    exports: Exports
    calendar_begin: str = CALENDAR_BEGIN
    calendar_end: str = CALENDAR_END
    amount_type: str = "decimal(10,0)"
    _memo: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(
        cls, spark: SparkSession, source_dir: str, fmt: str = "parquet", multi_line: bool = True, **kw
    ) -> "Star":
        return cls(Exports(spark, source_dir, fmt, multi_line), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.exports.spark

    def _get(self, key: str, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def landing(self, table: str) -> DataFrame:
        jobs = {
            "payments": ingest_payments,
            "riders": ingest_riders,
            "stations": ingest_stations,
            "trips": ingest_trips,
        }
        return self._get(f"landing_{table}", lambda: jobs[table](self.exports.read(table)))

    def dim_riders(self) -> DataFrame:
        # Parsing works on the raw export directly (ids keep their integer type).
        return self._get("dim_riders", lambda: dim_riders(self.exports.riders()))

    def dim_stations(self) -> DataFrame:
        return self._get("dim_stations", lambda: dim_stations(self.exports.stations()))

    def dim_date(self) -> DataFrame:
        return self._get(
            "dim_date", lambda: dim_date(self.spark, self.calendar_begin, self.calendar_end)
        )

    def trips_enriched(self) -> DataFrame:
        return self._get(
            "trips_enriched",
            lambda: fact_trips_enriched(self.exports.trips(), self.dim_riders()),
        )

    def fact_trips(self) -> DataFrame:
        return self.trips_enriched().select(*FACT_TRIPS_COLUMNS)

    def payments_enriched(self) -> DataFrame:
        return self._get(
            "payments_enriched",
            lambda: fact_payments_enriched(
                self.exports.payments(), self.dim_riders(), self.amount_type
            ),
        )

    def fact_payments(self) -> DataFrame:
        return self.payments_enriched().select(*FACT_PAYMENTS_COLUMNS)

    def typed_trips(self) -> DataFrame:
        return self._get("typed_trips", lambda: typed_trips(self.exports.trips()))

    def typed_payments(self) -> DataFrame:
        return self._get("typed_payments", lambda: typed_payments(self.exports.payments(), self.amount_type))

    def of_known_riders(self, rows: DataFrame) -> DataFrame:
        """Rows, usually already reduced per rider, whose rider_id is a known rider's."""
        return rows.join(self.dim_riders().select("rider_id"), "rider_id", "left_semi")

    @property
    def calendar_days(self) -> int:
        return calendar_days(self.calendar_begin, self.calendar_end)

    def with_calendar(self, fact: DataFrame, date_col: str, *attributes: str) -> DataFrame:
        """`join_calendar` against this model's calendar."""
        return join_calendar(fact, self.dim_date(), date_col, *attributes, days=self.calendar_days)

    def in_calendar(self, c: Column) -> Column:
        """True when a date lies within the calendar's bounds."""
        return c.between(F.to_date(F.lit(self.calendar_begin)), F.to_date(F.lit(self.calendar_end)))
