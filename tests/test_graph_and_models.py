"""Iterative graph jobs against direct computations, and the learned models on held-out data."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ridemart.operators.graph import connected_components, pagerank
from ridemart.plans import learning
from ridemart.plans.model import Star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return Star.from_dir(spark, data_dir("sf0.001"))


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_made_up_chain(spark):
    # A long chain and a separate pair: labels must travel the whole chain.
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("z1", "z2")]
    nodes = spark.createDataFrame([(n,) for e in chain for n in e], "id string").distinct()
    edges = spark.createDataFrame(chain, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert set(got.values()) == {"n000", "z1"}
    assert got["n060"] == "n000" and got["z2"] == "z1"


def test_pagerank_with_dangling_node(spark):
    # Made-up graph: c has no out-edges, so its mass is spread over all nodes.
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b", 2.0), ("a", "c", 1.0), ("b", "a", 1.0)], "src string, dst string, weight double")
    got = {r[0]: r[1] for r in pagerank(nodes, edges).collect()}
    p = np.array([[0, 2 / 3, 1 / 3], [1, 0, 0], [0, 0, 0]])
    r = np.full(3, 1 / 3)
    for _ in range(2000):
        r = 0.05 + 0.85 * (p.T @ r + r[2] / 3)
    for i, k in enumerate("abc"):
        assert abs(got[k] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_member_classifier_on_holdout(spark):
    star = Star.from_dir(spark, data_dir("sf0.01"))
    pred = learning.member_classifier(star.trips_enriched(), star.dim_riders())
    labels = star.dim_riders().filter("is_member is not null and rider_id % 5 = 0").select("rider_id", "is_member")
    ev = pred.join(labels, "rider_id").withColumn("label", F.col("is_member").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="member_probability", labelCol="label").evaluate(ev)
    acc = ev.agg(F.avg((F.col("predicted_member") == F.col("is_member")).cast("double"))).first()[0]
    assert auc >= 0.80 and acc >= 0.75
    riders_with_trips = star.fact_trips().select("rider_id").distinct().count()
    assert pred.count() == riders_with_trips
    assert pred.filter((F.col("member_probability") < 0) | (F.col("member_probability") > 1)).count() == 0


def test_duration_model_beats_mean(spark):
    star = Star.from_dir(spark, data_dir("sf0.01"))
    pred = learning.ride_duration_model(star.trips_enriched())
    ex = star.fact_trips().filter(F.col("time_spent").between(60, 86400))
    mean_log = ex.filter(F.year("start_at_date") != 2022).agg(F.avg(F.log("time_spent"))).first()[0]
    hold = ex.filter(F.year("start_at_date") == 2022)
    assert pred.count() == hold.count()
    assert pred.filter(F.col("predicted_seconds") <= 0).count() == 0
    # Align predictions to rides by trip id and start (copies share both).
    j = pred.dropDuplicates(["trip_id", "start_at"]).join(hold.select("trip_id", "start_at", "time_spent"), ["trip_id", "start_at"])
    m = j.agg(
        F.sqrt(F.avg(F.pow(F.log("predicted_seconds") - F.log("time_spent"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(mean_log) - F.log("time_spent"), 2))).alias("base"),
    ).first()
    assert m["model"] <= 0.95 * m["base"]
