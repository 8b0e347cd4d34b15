"""Physical plans: built-in expressions only, no pair-producing joins, pruned scans."""

import contextlib
import io
import re

import pytest

from ridemart import queries
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def unstored(monkeypatch):
    """Look at the plan that fills a table, not at the scan of the stored table."""
    monkeypatch.setattr(queries, "_stored", lambda spark, table, rows, *order: rows)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_calendar_is_broadcast(spark):
    text = plan_text(queries.spend_by_month(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(queries.ride_time_by_station_pair(spark, data_dir("sf0.001")))
    trips_scan = [line for line in text.splitlines() if "ReadSchema" in line and "start_station_id" in line]
    assert trips_scan and all("rideable_type" not in line for line in trips_scan)


def test_top_k_per_month_limits_before_the_shuffle(spark):
    text = plan_text(queries.top_spenders_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "name", ["trip_chains", "rider_monthly_activity", "rider_lifetime_summary", "spend_vs_ride_time"]
)
def test_trips_are_reduced_before_they_meet_riders(spark, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_rider = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(rider_id#\d+, \d+\)", text)
    assert by_rider
    for columns in by_rider:
        names = set(re.findall(r"(\w+)#", columns))
        assert not names & {"trip_id", "start_at", "ended_at", "_start_local", "start_station_id", "time_spent"}, columns
