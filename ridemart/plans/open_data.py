"""Publish trips without showing where a single rider went.

A trip is published with its stations and date only if enough riders share them, and
with coarser values otherwise. Which values those are depends on the trip's stations and date
alone, so levels are found on distinct (place, rider) rows, where a place has both stations and
the date, and whole trips are joined once. As a struct, a place with nulls equals itself in joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import normalized_key
from ridemart.sources.storage import ensure_checkpoint_dir

#: What a trip shares with others at each level, from the finest on.
LEVELS = (
    ("place",),
    ("place.start_station_id", "place.end_station_id", "year", "month"),
    ("place.start_station_id", "year", "month"),
    ("place.start_station_id", "year"),
)


def trips_open_data(fact: DataFrame, riders: int = 5) -> DataFrame:
    """Each distinct trip at the finest level that trips of at least `riders` riders share; others are left out.

    A level counts only trips that no finer level published. Returns level, start_station_id,
    end_station_id, year, month, date, rideable_type and minutes; what a level doesn't share is null.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    place = F.struct("start_station_id", "end_station_id", F.col("start_at_date").alias("date"))
    # Dealt out by place, copies of a trip meet, and so do trips and their level.
    trips = fact.withColumn("place", place).repartition("place").distinct().select(
        "place",
        "rider_id",
        normalized_key("rideable_type").alias("rideable_type"),
        F.floor(F.col("time_spent") / 60).alias("minutes"),
    )
    left = trips.select("place", "rider_id").distinct()
    parts, levels = {"year": F.year("place.date"), "month": F.month("place.date")}, None
    for level, keys in enumerate(LEVELS, 1):
        group = Window.partitionBy(*(parts.get(k, k) for k in keys))
        judged = left.withColumn("nth_rider", F.dense_rank().over(group.orderBy("rider_id")))
        judged = judged.select("place", "rider_id", (F.max("nth_rider").over(group) >= riders).alias("shared")).checkpoint()
        found = judged.filter("shared").select("place", F.lit(level).alias("level"))
        levels = found if levels is None else levels.unionByName(found)
        left = judged.filter("NOT shared").drop("shared")
    published = trips.join(levels.groupBy("place").agg(F.min("level").alias("level")), "place")
    shown = lambda value, coarsest: F.when(F.col("level") <= coarsest, value)
    return published.select(
        "level",
        "place.start_station_id",
        shown(F.col("place.end_station_id"), 2).alias("end_station_id"),
        parts["year"].alias("year"),
        shown(parts["month"], 3).alias("month"),
        shown(F.col("place.date"), 1).alias("date"),
        "rideable_type",
        "minutes",
    )
