"""Rider scores with ties and cents, and reports that account for every source row."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridemart import queries
from ridemart.plans import rider_scores
from tests.conftest import data_dir


def test_equal_riders_have_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(rider_scores, "RANGE", 3)
    spend = [0.05, 0.05, -2.5, 90.0, 0.06, 7.0, 7.0, None, 100000.0, 7.01]
    rides = [(k, f"2022-01-{1 + k // 2:02}") for k in range(10) for _ in range(1 + k % 4)]
    trips = spark.createDataFrame([*rides, (3, None), (99, "2022-02-01")], "rider_id int, day string").select("rider_id", F.to_date("day").alias("start_at_date"))
    payments = spark.createDataFrame(list(enumerate(spend)), "rider_id int, amount double").select("rider_id", F.col("amount").cast("decimal(14,2)"))
    riders = spark.range(12).select(F.col("id").cast("int").alias("rider_id"))
    got = {r.rider_id: r for r in rider_scores.rider_value_scores(trips, payments, riders).collect()}
    values = {k: (-((9 // 2) - k // 2), 1 + k % 4, spend[k] or 0) for k in range(10)}
    for k, own in values.items():
        scores = tuple(1 + 5 * sum(other[m] < own[m] for other in values.values()) // 10 for m in range(3))
        r = got[k]
        assert (-r.recency_days, r.rides, float(r.spend)) == own
        assert (r.recency_score, r.rides_score, r.spend_score) == scores
    assert set(got) == set(values)


def test_no_riders_no_scores(spark):
    trips = spark.createDataFrame([], "rider_id int, start_at_date date")
    payments = spark.createDataFrame([], "rider_id int, amount decimal(10,0)")
    assert rider_scores.rider_value_scores(trips, payments, trips.select("rider_id")).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_source_row_has_one_outcome_per_report(spark, sf):
    rows = Counter()
    for r in queries.report_coverage(spark, data_dir(sf)).collect():
        rows[r.source, r.report] += r.rows
    for source, reports in (("trips", 5), ("payments", 4)):
        total = spark.read.parquet(f"{data_dir(sf)}/{source}.parquet").count()
        assert [n for (s, _), n in rows.items() if s == source] == [total] * reports
