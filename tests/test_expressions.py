"""Lenient parsers and time arithmetic, with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridemart.functions import (
    age_years,
    age_years_between_dates,
    epoch_seconds,
    months_elapsed,
    normalized_key,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_float,
    parse_int,
    parse_local_timestamp,
)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark, ansi):
    got = one_col(spark, ["12", "12.9", "-1.5", ".5", "5.", " 7 ", "x", None, "99999999999"], parse_int)
    assert got == [12, 12, -1, 0, 5, 7, None, None, None]


def test_parse_decimal_rounds_half_away_from_zero(spark, ansi):
    got = one_col(spark, ["9.49", "9.50", "-2.50", "12", "n/a", "$9.00", None, "1e2"], parse_decimal)
    assert got == [Decimal(9), Decimal(10), Decimal(-3), Decimal(12), None, None, None, None]


def test_parse_date(spark, ansi):
    got = one_col(spark, ["2020-02-29", "2021-02-29", "unknown", "01/02/1990", "1990-1-1", None], parse_date)
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None]


def test_parse_boolean(spark, ansi):
    got = one_col(spark, ["True", " yes ", "Y", "1", "f", "NO", "0", "maybe", None], parse_boolean)
    assert got == [True, True, True, True, False, False, False, None, None]


def test_parse_float(spark, ansi):
    got = one_col(spark, [" 41.875", "0", "n/a", None, "1.5d"], parse_float)
    assert got == [41.875, 0.0, None, None, None]


def test_parse_timestamp_and_epoch(spark, ansi):
    got = one_col(
        spark,
        ["2021-03-14 01:50:00", "2021-03-14T03:10:00", "2021-02-30 10:00:00", "N/A", "junk", None],
        lambda c: epoch_seconds(parse_local_timestamp(c)),
    )
    # Trip times are read as UTC: no daylight-saving gap.
    assert got[1] - got[0] == 4800
    assert got[2:] == [None, None, None, None]


def test_epoch_is_zone_free(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = one_col(spark, ["2021-03-14 01:50:00", "2021-03-14 03:10:00"], lambda c: epoch_seconds(parse_local_timestamp(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[1] - got[0] == 4800


def test_age_rules(spark):
    rows = [
        ("2021-06-14 23:59:59", "1990-06-15", 30),
        ("2021-06-15 00:00:00", "1990-06-15", 31),
        ("2021-02-28 23:45:00", "2000-02-29", 21),
        ("2021-02-27 23:45:00", "2000-02-29", 20),
        ("1990-01-01 00:00:00", "1990-06-15", 0),
    ]
    df = spark.createDataFrame(rows, "at string, born string, want int")
    got = df.select(
        age_years(parse_local_timestamp(F.col("at")), F.col("born").cast("date")).alias("age"), "want"
    ).collect()
    assert [r["age"] for r in got] == [r["want"] for r in got]
    same = spark.createDataFrame([("2021-01-01", "2000-02-29")], "a string, b string").select(
        age_years_between_dates(F.col("a").cast("date"), F.col("b").cast("date"))
    ).first()[0]
    assert same == 20


def test_age_is_whole_years_of_elapsed_months(spark, capsys):
    births = spark.createDataFrame([(d,) for d in ("2000-02-28", "2000-02-29", "2001-01-31", "2002-04-30", None)], "born string")
    hours = spark.range(0, 1530 * 24, 23).selectExpr("timestamp_ntz'1999-12-27 00:00:00' + make_dt_interval(0, id, 0, 0) AS at")
    at, born = F.col("at"), F.col("born").cast("date")
    ages = hours.crossJoin(births).select(age_years(at, born).alias("age"), (months_elapsed(at, born) / 12).cast("int").alias("want"))
    assert ages.filter(~F.col("age").eqNullSafe(F.col("want"))).count() == 0
    assert {r.age for r in ages.distinct().collect()} == {None, -2, -1, 0, 1, 2, 3, 4}
    ages.select("age").explain()
    assert "round(" not in capsys.readouterr().out


def test_normalized_key(spark):
    got = one_col(spark, [" Classic_Bike", "classic_bike\t", None, "Électric "], normalized_key)
    assert got == ["classic_bike", "classic_bike", None, "électric"]
