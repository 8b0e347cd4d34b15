"""Riders who were on several bikes at once, a sign of shared or stolen accounts.

Rides are cut at midnight, and each rider's day is looked at on its own, so that an
account with a huge number of rides is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def rider_overlapping_rides(typed_trips: DataFrame, riders: DataFrame) -> DataFrame:
    """Rides that overlap, the most at one moment, and the seconds with two or more, of each rider who has any.

    A ride lasts from the earliest start to the latest end of all rows with its rider and
    trip id that end after they start. It is over at its end, so another may start then.
    """
    seconds = {"start": F.unix_seconds("start_at"), "end": F.unix_seconds("ended_at")}
    rides = typed_trips.filter("ended_at > start_at AND rider_id IS NOT NULL").groupBy("rider_id", "trip_id").agg(
        F.min(seconds["start"]).alias("start"), F.max(seconds["end"]).alias("end")
    )
    rides = rides.join(riders.select("rider_id"), "rider_id", "left_semi")
    last_day = F.floor((F.col("end") - 1) / DAY)
    pieces = rides.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY), last_day))).select(
        "rider_id",
        "day",
        "trip_id",
        F.greatest("start", F.col("day") * DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * DAY).alias("end"),
    )
    by_start = Window.partitionBy("rider_id", "day").orderBy("start", "end", "trip_id")
    earlier = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start")
    later = F.lead("start").over(by_start) < F.col("end")
    met = pieces.withColumn("met", F.coalesce(earlier, F.lit(False)) | F.coalesce(later, F.lit(False)))
    each = met.groupBy("rider_id", "trip_id").agg(F.bool_or("met").alias("met"))
    counts = each.groupBy("rider_id").agg(F.count("*").alias("rides"), F.count_if("met").alias("overlapping_rides"))

    moment = F.inline(F.array(*(F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("start", 1), ("end", -1)))))
    changes = pieces.select("rider_id", "day", moment).groupBy("rider_id", "day", "at").agg(F.sum("change").alias("change"))
    in_time = Window.partitionBy("rider_id", "day").orderBy("at")
    at_once = changes.select(
        "rider_id", F.sum("change").over(in_time).alias("n"), (F.lead("at").over(in_time) - F.col("at")).alias("seconds")
    )
    busy = at_once.filter("n > 1").groupBy("rider_id").agg(
        F.max("n").alias("most_at_once"), F.sum("seconds").alias("overlap_seconds")
    )
    return counts.join(busy, "rider_id").select("rider_id", "rides", "overlapping_rides", "most_at_once", "overlap_seconds")
