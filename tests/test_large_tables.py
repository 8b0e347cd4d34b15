"""Jobs on large tables: few shuffles, bounded files and state, and nothing computed twice."""

import uuid

import pytest

from ridemart.plans import learning, open_data, pipeline, quality, rider_analytics, upgrade
from ridemart.plans.model import Star, fact_trips
from ridemart.plans.pipeline import start_month, store_merged_trips
from ridemart.sources import warehouse
from ridemart.sources.exports import read_export, write_csv_export
from ridemart.sources.warehouse import Warehouse
from ridemart.streaming import jobs
from tests.conftest import data_dir


@pytest.fixture
def star(spark):
    return Star.from_dir(spark, data_dir("sf0.001"))


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), f"large_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def plan(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


def test_large_csv_exports_have_many_files(spark, tmp_path):
    rows = spark.range(600_000).selectExpr("id AS station_id", "'x' AS name", "'1' AS latitude", "'2' AS longitude")
    path = str(tmp_path / "stations.csv")
    write_csv_export(rows.coalesce(1), path, "stations")
    stored = read_export(spark, path, "stations", "csv")
    assert len(stored.inputFiles()) == 3 and stored.distinct().count() == 600_000


def test_first_merge_writes_the_fact_once(star, wh):
    trips, riders = star.exports.trips(), star.dim_riders()
    wh.replace(fact_trips(trips, riders), "fact_trips")
    store_merged_trips(wh, trips.filter("ended_at >= '2022-07-01'"), riders)
    assert wh.parts("fact_trips") and wh.commits().filter("table_name = 'fact_trips'").count() == 2


def _no_comparison(*_):
    raise AssertionError("rows of a new table were compared")


def test_new_table_in_parts_is_written_without_comparing(star, wh, monkeypatch):
    monkeypatch.setattr(warehouse, "fingerprints", _no_comparison)
    fact = star.fact_trips()
    written = wh.replace_changed(fact, "fact_trips", start_month())
    assert sorted(written, key=str) == sorted((r[0] for r in fact.select(start_month()).distinct().collect()), key=str)


def test_table_with_new_columns_is_written_without_comparing(spark, wh, monkeypatch):
    wh.replace(spark.range(3), "t")
    monkeypatch.setattr(warehouse, "fingerprints", _no_comparison)
    assert wh.replace_changed(spark.range(3).selectExpr("id", "id AS other"), "t") == [0]
    assert wh.table("t").columns == ["id", "other"]


def test_facts_are_not_sorted_to_join_many_riders(spark, wh, plan, monkeypatch):
    pipeline.rebuild(spark, data_dir("odd"), wh)
    monkeypatch.setattr(pipeline, "MANY_RIDERS", 1)
    for name in upgrade.FACTS:
        text = plan(upgrade._upgraded(wh, name, "decimal(14,2)"))
        assert "ShuffledHashJoin" in text and "Sort" not in text


def test_age_at_account_start_is_computed_once_a_rider(star, plan):
    lines = plan(star.fact_payments()).splitlines()
    join = next(i for i, x in enumerate(lines) if "Join" in x)
    assert any("last_day" in x for x in lines[join:]) and not any("last_day" in x for x in lines[:join])


def test_choosing_rides_by_duration_parses_times_once(star, plan):
    lines = plan(learning._duration_examples(star.trips_enriched())).splitlines()
    chosen = next(x for x in lines if "Filter" in x and "ended_at" in x and "try_cast" in x)
    # One duration names the start's text eight times.
    assert chosen.count("start_at") <= 8


def test_state_partitions_follow_the_first_deliveries(spark, monkeypatch):
    source = f"{data_dir('sf0.001')}/trips.parquet"
    monkeypatch.setattr(jobs, "ROWS_PER_STATE_PARTITION", 100)
    assert jobs.default_state_partitions(spark, source) >= spark.read.parquet(source).count() / 100


def test_open_data_shuffles_whole_trips_once(star, plan):
    assert plan(open_data.trips_open_data(star.fact_trips())).count("Exchange hashpartitioning") == 2


def test_copies_are_looked_for_after_the_shuffle_only(star, plan):
    assert "Aggregate" not in plan(quality.trips_distinct(star.exports.trips()))


def test_trip_chains_shuffle_whole_trips_once(star, plan):
    shuffles = [x for x in plan(rider_analytics.trip_chains(star.typed_trips())).splitlines() if "Exchange hashpartitioning" in x]
    assert len(shuffles) == 3


def test_windows_are_dealt_out_before_departures_are_counted(star, plan):
    lines = plan(jobs._departure_windows(star.exports.trips(), "2 hours")).splitlines()
    shuffle = next(i for i, x in enumerate(lines) if "Exchange hashpartitioning" in x)
    assert not any("Aggregate" in x for x in lines[shuffle:])
