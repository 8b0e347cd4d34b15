"""Learned jobs with Spark ML: membership from riding behaviour, ride duration.

Features are built with grouped aggregates (per rider, per station) and joined
back on small keyed tables, so the training set is assembled without moving
trips more than once. Models are Spark ML estimators, trained over all
training rows on the cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.functions import hour_of_epoch, normalized_key
from ridemart.sources.storage import ensure_checkpoint_dir

# Hours of the weekday commute peaks, in the stations' local time.
COMMUTE_HOURS = (6, 7, 8, 9, 16, 17, 18, 19)


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def _start_epoch(fact: DataFrame) -> Column:
    return F.col("start_epoch") if "start_epoch" in fact.columns else F.unix_seconds("start_at")


def rider_features(fact: DataFrame) -> DataFrame:
    """One row of riding-behaviour features per rider with at least one trip.

    Stations and days are counted as sets, which stay small for any rider and,
    unlike distinct counts, don't multiply the trips before the shuffle.
    """
    hour = hour_of_epoch(_start_epoch(fact))
    weekday = F.weekday("start_at_date") < 5
    t = fact.select(
        "rider_id",
        "time_spent",
        "start_station_id",
        "end_station_id",
        "start_at_date",
        "rider_age_at_time",
        normalized_key("rideable_type").alias("_type"),
        hour.alias("_hour"),
        weekday.alias("_weekday"),
    )
    positive = F.when(F.col("time_spent") > 0, F.col("time_spent"))
    feats = t.groupBy("rider_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_trips"),
        F.coalesce(F.avg(F.log(positive)), F.lit(0.0)).alias("mean_log_duration"),
        F.coalesce(F.expr("percentile_approx(time_spent, 0.5, 1000)").cast("double"), F.lit(0.0)).alias("median_duration"),
        _share(F.col("time_spent") < 900).alias("short_share"),
        _share(F.col("time_spent") > 2700).alias("long_share"),
        _share(F.coalesce(F.col("_weekday"), F.lit(False)) & F.col("_hour").isin(*COMMUTE_HOURS)).alias("commute_share"),
        _share(~F.coalesce(F.col("_weekday"), F.lit(True))).alias("weekend_share"),
        _share(F.col("_type") == "classic_bike").alias("classic_share"),
        _share(F.col("_type") == "electric_bike").alias("electric_share"),
        _share(F.col("_type") == "docked_bike").alias("docked_share"),
        _share(F.col("start_station_id") == F.col("end_station_id")).alias("round_trip_share"),
        (F.size(F.collect_set("start_station_id")) / F.count(F.lit(1))).alias("station_variety"),
        F.log1p(F.size(F.collect_set("start_at_date"))).alias("log_riding_days"),
        F.coalesce(F.avg("rider_age_at_time"), F.lit(-1.0)).alias("mean_age"),
    )
    return feats


MEMBER_FEATURES = (
    "log_trips",
    "mean_log_duration",
    "median_duration",
    "short_share",
    "long_share",
    "commute_share",
    "weekend_share",
    "classic_share",
    "electric_share",
    "docked_share",
    "round_trip_share",
    "station_variety",
    "log_riding_days",
    "mean_age",
)


def member_classifier(fact: DataFrame, riders: DataFrame, holdout: Column | None = None, seed: int = 5) -> DataFrame:
    """Membership probability for every rider with trips, learned from riding alone.

    Labels are the riders' parsed membership flags; riders with no flag are
    scored but not trained on, and neither are riders selected by `holdout`
    (by default those whose id is a multiple of five), which stay unseen for
    evaluation.
    """
    holdout = holdout if holdout is not None else (F.col("rider_id") % 5 == 0)
    ensure_checkpoint_dir(fact.sparkSession)
    feats = rider_features(fact).join(riders.select("rider_id", "is_member"), "rider_id", "left")
    # One row per rider: materialised once so the boosting passes reread it.
    assembled = VectorAssembler(inputCols=list(MEMBER_FEATURES), outputCol="features").transform(feats)
    assembled = assembled.checkpoint(eager=True)
    train = assembled.filter(F.col("is_member").isNotNull() & ~holdout).withColumn(
        "label", F.col("is_member").cast("double")
    )
    model = GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, seed=seed, featuresCol="features").fit(train)
    scored = model.transform(assembled)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        F.col("rider_id").cast("int").alias("rider_id"),
        p.alias("member_probability"),
        (p >= 0.5).alias("predicted_member"),
    )


# Bike types with their own category code; anything else shares the last code.
DURATION_BIKES = ("classic_bike", "electric_bike", "docked_bike")


def _duration_examples(trips_enriched: DataFrame) -> DataFrame:
    bike = normalized_key("rideable_type")
    bike_code = F.lit(len(DURATION_BIKES))
    for i, b in reversed(list(enumerate(DURATION_BIKES))):
        bike_code = F.when(bike == b, F.lit(i)).otherwise(bike_code)
    member_code = F.when(F.col("is_member"), 1).when(~F.col("is_member"), 0).otherwise(2)
    age = F.col("rider_age_at_time")
    age_code = F.when(age.isNull() | (age < 0), 0).otherwise(F.least(F.floor(age / 5) + 1, F.lit(21)))
    # From 60 to 86,400 seconds, in a test that names the duration once: it runs where trips are
    # read, and each mention parses both times from text again.
    usable = F.coalesce(F.abs(F.col("time_spent") - 43230) <= 43170, F.lit(False))
    return trips_enriched.filter(usable).select(
        "trip_id",
        "start_at",
        "start_at_date",
        "start_station_id",
        bike_code.cast("double").alias("bike"),
        member_code.cast("double").alias("member"),
        age_code.cast("double").alias("age_band"),
        hour_of_epoch(_start_epoch(trips_enriched)).cast("double").alias("hour"),
        (F.dayofweek("start_at_date") - 1).cast("double").alias("weekday"),
        (F.month("start_at_date") - 1).cast("double").alias("month"),
        F.log("time_spent").alias("label"),
    )


def ride_duration_model(trips_enriched: DataFrame, holdout: Column | None = None, smoothing: float = 20.0) -> DataFrame:
    """Predicted seconds for every holdout ride, from what is known at its start.

    Features: hour, weekday and month of the start, bike type, membership and
    age band (one-hot), and the start station's mean log duration over the
    training rides, shrunk toward the overall mean by `smoothing` rides. The
    model is a linear regression on log seconds, solved in one distributed
    pass. Holdout rides (by default those starting in 2022) are never trained on.
    """
    holdout = holdout if holdout is not None else (F.year("start_at_date") == 2022)
    ensure_checkpoint_dir(trips_enriched.sparkSession)
    ex = _duration_examples(trips_enriched).withColumn("_holdout", holdout).checkpoint(eager=True)
    train = ex.filter(~F.col("_holdout"))
    overall = train.agg(F.avg("label")).first()[0]
    stations = train.groupBy("start_station_id").agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
    stations = stations.select(
        "start_station_id",
        ((F.col("_s") + F.lit(smoothing * overall)) / (F.col("_n") + F.lit(smoothing))).alias("station_mean"),
    )
    # One row per station, so every task can have them all and the rides stay where they are.
    ex = ex.join(F.broadcast(stations), "start_station_id", "left").withColumn(
        "station_mean", F.coalesce("station_mean", F.lit(overall))
    )
    cats = ["hour", "weekday", "month", "bike", "member", "age_band"]
    stages = [OneHotEncoder(inputCols=cats, outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")]
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["station_mean"], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.001, solver="normal"))
    model = Pipeline(stages=stages).fit(ex.filter(~F.col("_holdout")))
    scored = model.transform(ex.filter(F.col("_holdout")))
    return scored.select("trip_id", "start_at", F.exp("prediction").alias("predicted_seconds"))
