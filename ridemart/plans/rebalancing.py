"""Which stations send how many bikes where, to undo a day's drift over short ways.

Trips are first reduced to one row per station and day. A day's plan then needs
only its unbalanced stations, so the days are planned in parallel and a day
takes as much memory as the city has stations, however many trips it saw.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.functions import EARTH_RADIUS_KM, haversine_km
from ridemart.plans.station_analytics import station_daily_flow

#: A plan is left alone when no exchange of two destinations saves more than this.
TOLERANCE_KM = 0.001


def distances_km(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Great-circle distances between rows of (latitude, longitude) in degrees."""
    a, b = np.radians(origins)[:, None], np.radians(targets)[None]
    half = np.sin((b - a) / 2) ** 2
    chord = half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(1.0, chord)))


def nearest_first(spare: np.ndarray, wanted: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Bikes from each origin to each target, moved over the shortest ways that are still open."""
    spare, wanted, km = spare.copy(), wanted.copy(), km.copy()
    moved = np.zeros(km.shape, dtype=np.int64)
    for _ in range(sum(km.shape)):
        if not (spare.any() and wanted.any()):
            break
        origin, target = divmod(int(km.argmin()), km.shape[1])
        bikes = min(spare[origin], wanted[target])
        moved[origin, target] = bikes
        spare[origin] -= bikes
        wanted[target] -= bikes
        if spare[origin] == 0:
            km[origin] = np.inf
        if wanted[target] == 0:
            km[:, target] = np.inf
    return moved


def without_detours(moved: np.ndarray, km: np.ndarray, tolerance: float = TOLERANCE_KM / 2) -> np.ndarray:
    """The same bikes sent and received, until no two moves gain by exchanging their targets.

    Every exchange shortens the plan by more than `tolerance` km for each bike, so this ends.
    """
    moved = moved.copy()
    while True:
        origin, target = np.nonzero(moved)
        own, crossed = km[origin, target], km[np.ix_(origin, target)]
        saved = own[:, None] + own - crossed - crossed.T
        partner = saved.argmax(axis=1)
        best = saved[np.arange(len(own)), partner]
        if best.max() <= tolerance:
            return moved
        changed = np.zeros(len(own), dtype=bool)
        for one in np.argsort(-best):
            other = partner[one]
            if best[one] <= tolerance:
                break
            if changed[one] or changed[other]:
                continue
            changed[one] = changed[other] = True
            bikes = min(moved[origin[one], target[one]], moved[origin[other], target[other]])
            for a, b, change in ((one, one, -bikes), (other, other, -bikes), (one, other, bikes), (other, one, bikes)):
                moved[origin[a], target[b]] += change


def plan_day(day: pa.Table) -> pa.Table:
    """The moves of one day, given each unbalanced station's place and net change."""
    day = day.sort_by("station_id").combine_chunks()
    net = day.column("net").to_numpy()
    places = np.stack([day.column(c).to_numpy() for c in ("latitude", "longitude")], axis=1).astype(float)
    senders, receivers = np.flatnonzero(net > 0), np.flatnonzero(net < 0)
    km = distances_km(places[senders], places[receivers])
    moved = nearest_first(net[senders], -net[receivers], km)
    moved = without_detours(moved, km) if moved.any() else moved
    sender, receiver = np.nonzero(moved)
    ends = {"from": day.take(senders[sender]), "to": day.take(receivers[receiver])}
    columns = {f"{end}_{c}": rows.column(c) for end, rows in ends.items() for c in ("station_id", "latitude", "longitude")}
    return pa.table({"date": ends["from"].column("date"), **columns, "bikes": moved[sender, receiver]})


def rebalancing_plan(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Bikes to move between stations after each day.

    A station with more arrivals than departures can send the difference, one with
    fewer can receive it. Only stations with both coordinates take part. As many bikes
    move as the day's smaller side allows. Returns date, from_station_id, to_station_id,
    bikes and distance_km.
    """
    located = stations.filter("latitude IS NOT NULL AND longitude IS NOT NULL").select("station_id", "latitude", "longitude")
    unbalanced = station_daily_flow(fact).filter("net <> 0").select("station_id", "date", "net").join(located, "station_id")
    place = "{0}_station_id string, {0}_latitude float, {0}_longitude float"
    # Planning takes long for its few bytes, so the days stay spread over all partitions.
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moves = unbalanced.repartition(partitions, "date").groupBy("date").applyInArrow(
        plan_day, f"date date, {place.format('from')}, {place.format('to')}, bikes long"
    )
    way = haversine_km(*(F.col(c) for c in ("from_latitude", "from_longitude", "to_latitude", "to_longitude")))
    return moves.select("date", "from_station_id", "to_station_id", "bikes", way.alias("distance_km"))
