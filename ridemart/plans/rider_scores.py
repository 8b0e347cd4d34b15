"""Score riders by how recently and how often they rode and how much they spent.

A score depends on how many riders are worse. Those are counted from the number of
riders at each value, in ranges of values that are added up in parallel, so no
task ever orders all riders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.operators.sequences import chunked_running_total
from ridemart.sources.storage import ensure_checkpoint_dir

#: Values are counted in ranges of this many, and these again in ranges as wide.
RANGE = 1000
SCORES = 5


def score_limits(values: DataFrame, measures: dict[str, Column]) -> dict[str, list[tuple[int, int]]]:
    """For each measure the (score, least value) pairs that occur; a greater value is better.

    A value's score is 1 + floor(5 * worse / all), with the number of riders who have a
    smaller value and of all riders. It rises with the value, so its least value is all
    that a rider has to be compared with.
    """
    riders = values.count()
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), c.cast("long").alias("value")) for m, c in measures.items())))
    counts = values.select(pairs.alias("p")).groupBy("p.measure", "p.value").agg(F.count("*").alias("riders"))
    ranges = {"far": F.floor(F.col("value") / RANGE**2), "near": F.floor(F.col("value") / RANGE)}
    summed = chunked_running_total(counts.withColumns(ranges), "measure", list(ranges), ["value"], "riders", "up_to")
    worse = F.col("up_to") - F.col("riders")
    scored = summed.withColumn("score", F.floor(SCORES * worse / F.lit(riders)) + 1)
    limits: dict[str, list[tuple[int, int]]] = {m: [] for m in measures}
    for r in scored.groupBy("measure", "score").agg(F.min("value").alias("least")).collect():
        limits[r["measure"]].append((r["score"], r["least"]))
    return limits


def rider_value_scores(typed_trips: DataFrame, typed_payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Days since the last ride, rides and spend of every rider who rode, each with a score from 1 to 5.

    Riders with equal values have equal scores; 5 is best. Trips and payments are
    reduced to one row per rider before they meet riders and each other. Rides
    without a date don't count.
    """
    ensure_checkpoint_dir(riders.sparkSession)
    rides = typed_trips.filter("start_at_date IS NOT NULL").groupBy("rider_id").agg(
        F.max("start_at_date").alias("last_ride"), F.count("*").alias("rides")
    )
    spend = typed_payments.groupBy("rider_id").agg(F.sum("amount").alias("spend"))
    known = rides.join(riders.select("rider_id"), "rider_id", "left_semi").join(spend, "rider_id", "left")
    values = known.withColumn("spend", F.coalesce("spend", F.lit(0)).cast(spend.schema["spend"].dataType)).checkpoint()
    newest = values.agg(F.max("last_ride")).first()[0]
    recency = F.datediff(F.lit(newest), "last_ride")
    # Cents keep their order as whole numbers.
    digits = spend.schema["spend"].dataType.scale
    measures = {"recency": -recency, "rides": F.col("rides"), "spend": F.col("spend") * 10**digits}
    limits = score_limits(values, measures)

    def score(measure: str) -> Column:
        value = measures[measure].cast("long")
        reached = F.array(F.lit(1), *(F.when(value >= least, F.lit(score).cast("int")) for score, least in limits[measure]))
        return F.array_max(reached).alias(f"{measure}_score")

    return values.select("rider_id", recency.alias("recency_days"), "rides", "spend", *map(score, measures))
