"""Exact nearest neighbour on the sphere without pairing every point.

Points are placed on the unit sphere and bucketed into cubic cells of side h.
Each unresolved point is compared only with points in its own and the 26
neighbouring cells; points at exactly the same position are settled first by
grouping, so a crowded position never produces pairs. Any point outside that block is more than h away in
straight-line (chord) distance, so a neighbour found within h is exact. Points
whose best candidate is farther than h, or who have none, move on to cells of
a larger side; once h reaches the sphere's diameter every point is a
candidate. Great-circle distance grows with chord distance, so the nearest by
chord is the nearest by haversine.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import EARTH_RADIUS_KM, haversine_km, unit_vector
from ridemart.sources.storage import ensure_checkpoint_dir

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _shared_positions(points: DataFrame) -> DataFrame:
    """(id, nearest_id, 0.0) for points sharing their exact position with others.

    The nearest is the smallest other id at that position: the position's
    smallest id for every other point, and the second smallest for the
    smallest itself. Two grouped minimums, so a position held by a huge
    number of points is never paired up.
    """
    pos = ["lat", "lon"]
    first = points.groupBy(*pos).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    shared = points.join(first.filter(F.col("_n") > 1), pos)
    second = (
        shared.filter(F.col("id") != F.col("_first"))
        .groupBy(*pos)
        .agg(F.min("id").alias("_second"))
    )
    out = shared.join(second, pos)
    nearest = F.when(F.col("id") == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return out.select("id", nearest.alias("nearest_id"), F.lit(0.0).alias("distance_km"))


def nearest_neighbours(points: DataFrame, start_km: float = 0.25, growth: float = 4.0) -> DataFrame:
    """(id, nearest_id, distance_km) for every point with at least one other point.

    `points` has `id`, `lat`, `lon` in degrees, none NULL. Ties in distance go
    to the smaller id by code point. Points sharing a position are answered
    by `_shared_positions`; the cell search runs over one representative
    (the smallest id) per distinct position, starting from small cells so
    that points in dense areas are resolved among few candidates; cells grow
    by `growth` per level until every remaining point is resolved.
    """
    shared = _shared_positions(points)
    alone = points.groupBy("lat", "lon").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("_n"))
    x, y, z = unit_vector(F.col("lat"), F.col("lon"))
    pts = alone.select("id", "lat", "lon", "_n", x.alias("x"), y.alias("y"), z.alias("z"))
    ensure_checkpoint_dir(pts.sparkSession)
    pts = pts.checkpoint(eager=True)
    side = start_km / EARTH_RADIUS_KM
    pending = pts
    found: list[DataFrame] = []
    while True:
        cells = [F.floor(F.col(c) / side).cast("long") for c in ("x", "y", "z")]
        cand = pts.select(
            F.col("id").alias("cid"), F.col("lat").alias("clat"), F.col("lon").alias("clon"),
            F.col("x").alias("cx_"), F.col("y").alias("cy_"), F.col("z").alias("cz_"),
            cells[0].alias("kx"), cells[1].alias("ky"), cells[2].alias("kz"),
        )
        offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
        probe = pending.select(
            "id", "lat", "lon", "x", "y", "z",
            cells[0].alias("_bx"), cells[1].alias("_by"), cells[2].alias("_bz"),
            F.explode(offsets).alias("_o"),
        ).select(
            "id", "lat", "lon", "x", "y", "z",
            (F.col("_bx") + F.col("_o")[0]).alias("kx"),
            (F.col("_by") + F.col("_o")[1]).alias("ky"),
            (F.col("_bz") + F.col("_o")[2]).alias("kz"),
        )
        pairs = probe.join(cand, ["kx", "ky", "kz"]).filter(F.col("id") != F.col("cid"))
        chord = F.sqrt(
            F.pow(F.col("x") - F.col("cx_"), 2) + F.pow(F.col("y") - F.col("cy_"), 2) + F.pow(F.col("z") - F.col("cz_"), 2)
        )
        best = pairs.groupBy("id").agg(
            F.min(
                F.struct(
                    haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon")).alias("d"),
                    F.col("cid").alias("n"),
                    chord.alias("c"),
                )
            ).alias("b")
        )
        final = side >= 2.0
        resolved = best if final else best.filter(F.col("b.c") <= F.lit(side))
        resolved = resolved.select("id", F.col("b.n").alias("nearest_id"), F.col("b.d").alias("distance_km"))
        resolved = resolved.checkpoint(eager=True)
        found.append(resolved)
        if final:
            break
        pending = pending.join(resolved.select("id"), "id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        side *= growth
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    # Representatives of shared positions already have a partner at distance 0.
    singles = pts.filter(F.col("_n") == 1).select("id")
    return out.join(singles, "id", "left_semi").unionByName(shared)
