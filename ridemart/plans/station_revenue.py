"""Which stations earn the money: riders' spend shared out over the stations where they started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.plans.model import Star


def spend_by_start_station(star: Star) -> DataFrame:
    """Rides and spend per year and start station, and the spend of riders without a ride.

    A rider's spend of a year is shared out in proportion to the seconds ridden
    from each station. Both sources are reduced per rider and year before they meet.
    Returns year, shared, start_station_id, rides and spend; per year, spend adds up to
    all payments of known riders.
    """
    key = ["rider_id", "year"]
    trips = star.typed_trips().filter(star.in_calendar(F.col("start_at_date")) & (F.col("time_spent") > 0))
    rides = star.of_known_riders(
        trips.groupBy("rider_id", F.year("start_at_date").alias("year"), "start_station_id").agg(
            F.count("*").alias("rides"), F.sum("time_spent").cast("double").alias("seconds")
        )
    )
    payments = star.typed_payments().filter(star.in_calendar(F.col("date")))
    paid = payments.groupBy("rider_id", F.year("date").alias("year")).agg(F.sum("amount").cast("double").alias("spend"))
    spend = star.of_known_riders(paid)
    ridden = rides.groupBy(*key).agg(F.sum("seconds").alias("all_seconds"))
    both = spend.join(ridden, key, "full_outer")
    shares = rides.join(both.filter("all_seconds IS NOT NULL"), key)
    shared = shares.groupBy("year", F.lit(True).alias("shared"), "start_station_id").agg(
        F.sum("rides").alias("rides"),
        F.coalesce(F.sum(F.col("spend") * F.col("seconds") / F.col("all_seconds")), F.lit(0.0)).alias("spend"),
    )
    rest = both.filter("all_seconds IS NULL").groupBy("year").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    nowhere = F.lit(None).cast("string").alias("start_station_id")
    return shared.unionByName(rest.select("year", F.lit(False).alias("shared"), nowhere, F.lit(0).cast("long").alias("rides"), "spend"))
