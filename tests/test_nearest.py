"""Exact nearest neighbour on the sphere against a brute-force search."""

import math
import random

from ridemart.operators.nearest import nearest_neighbours


def haversine(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dphi, dlam = p2 - p1, math.radians(b[2]) - math.radians(a[2])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def test_matches_brute_force_with_crowds_clusters_and_poles(spark):
    rng = random.Random(3)
    # Made-up points: a crowd at one position, a tight cluster, scattered points.
    rows = [(f"c{i:03d}", 10.0, 20.0) for i in range(40)]
    rows += [(f"k{i:03d}", 41.0 + rng.random() * 1e-4, -87.0 + rng.random() * 1e-4) for i in range(60)]
    rows += [(f"s{i:03d}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(80)]
    rows += [("p1", 0.0, 0.0), ("p2", 0.0, 0.0), ("q1", 89.9, 10.0)]
    df = spark.createDataFrame(rows, "id string, lat double, lon double")
    got = {r[0]: (r[1], r[2]) for r in nearest_neighbours(df).collect()}
    assert len(got) == len(rows)
    for a in rows:
        dist, other = min((haversine(a, b), b[0]) for b in rows if b[0] != a[0])
        assert got[a[0]][0] == other
        assert abs(got[a[0]][1] - dist) < 1e-9


def test_single_point_has_no_neighbour(spark):
    df = spark.createDataFrame([("only", 1.0, 2.0)], "id string, lat double, lon double")
    assert nearest_neighbours(df).count() == 0
