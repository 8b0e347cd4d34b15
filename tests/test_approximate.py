"""Sketch-based and sampled queries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from ridemart.plans import model, trip_analytics
from ridemart.plans.model import Star
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def star(spark, request):
    return Star.from_dir(spark, data_dir(request.param))


def test_distinct_riders_within_five_percent(star):
    fact = star.fact_trips()
    approx = trip_analytics.approx_distinct_riders_by_station_month(fact)
    exact = (
        fact.filter(F.col("start_station_id").isNotNull() & F.col("start_at_date").isNotNull())
        .groupBy("start_station_id", F.year("start_at_date").alias("year"), F.month("start_at_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rider_id").alias("exact"))
    )
    j = approx.join(exact, ["start_station_id", "year", "month"], "full_outer")
    bad = j.filter(
        F.col("riders").isNull() | F.col("exact").isNull() | (F.col("trips") != F.col("n"))
        | (F.abs(F.col("riders") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("riders") < 1)
    )
    assert bad.count() == 0


def test_quantiles_within_one_percent_of_rank(star):
    q = trip_analytics.approx_ride_time_quantiles(star.trips_enriched()).collect()
    t = star.trips_enriched().filter(F.col("time_spent").isNotNull()).select(
        F.lower(F.regexp_replace("rideable_type", r"^\s+|\s+$", "")).alias("k"), "is_member", "time_spent"
    )
    groups = {}
    for r in t.collect():
        groups.setdefault((r["k"], r["is_member"]), []).append(r["time_spent"])
    assert len(q) == len(groups)
    for r in q:
        values = sorted(groups[(r["rideable_type"], r["is_member"])])
        n = len(values)
        assert r["trips"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = sum(1 for v in values if v < r[name])
            hi = sum(1 for v in values if v <= r[name])
            assert lo <= p * n + 0.01 * n + 1 and hi >= p * n - 0.01 * n - 1


def test_heavy_pairs_bounds(star):
    fact = star.fact_trips()
    pairs = fact.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    n = pairs.count()
    exact = {(r[0], r[1]): r[2] for r in pairs.groupBy("start_station_id", "end_station_id").count().collect()}
    got = {(r[0], r[1]): r[2] for r in trip_analytics.approx_heavy_station_pairs(fact).collect()}
    for key, c in exact.items():
        if c >= 0.001 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.0005 * n
        assert exact[key] <= est <= exact[key] + 0.0005 * n


def test_stratified_sample_bounds(star):
    sample = trip_analytics.stratified_trip_sample(star.fact_trips())
    fact = star.fact_trips().filter(F.col("start_station_id").isNotNull())
    per_station = {r[0]: r[1] for r in fact.groupBy("start_station_id").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("start_station_id").count().collect()}
    for station, n in per_station.items():
        k = kept.get(station, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    # Every sampled row is a fact row.
    assert sample.exceptAll(star.fact_trips()).count() == 0
    assert sample.columns == list(model.FACT_TRIPS_COLUMNS)


def test_stratified_sample_does_not_depend_on_how_stations_are_cut(star):
    fact = star.fact_trips()
    whole = trip_analytics.stratified_trip_sample(fact)
    cut = trip_analytics.stratified_trip_sample(fact, range_rows=20)
    assert whole.count() == cut.count() and whole.exceptAll(cut).count() == 0
