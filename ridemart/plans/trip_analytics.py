"""Ride-time analytics over the trips fact.

All of these are single grouped aggregations (with grouping sets, cubes or
sketches where the question needs them), so Spark combines partial results on
the map side and a hot station or rider never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.functions import hour_of_epoch, minute_of_epoch, normalized_key, quarter_hour_slot
from ridemart.plans.reports import ride_time


def _epoch(fact: DataFrame, which: str = "start") -> Column:
    name = f"{which}_epoch"
    if name in fact.columns:
        return F.col(name)
    return F.unix_seconds("start_at" if which == "start" else "ended_at")


def _count() -> Column:
    return F.count(F.lit(1)).alias("trips")


def ride_duration_histogram(fact: DataFrame) -> DataFrame:
    """Trips per whole minute of duration, floored; NULL durations form one row."""
    return fact.groupBy(F.floor(F.col("time_spent") / 60).cast("bigint").alias("minute")).agg(_count())


def ride_time_by_hour_slot(fact: DataFrame, in_calendar) -> DataFrame:
    """Ride time by weekday (Sunday = 1), hour and quarter-hour of the start."""
    epoch = _epoch(fact)
    t = fact.filter(in_calendar(F.col("start_at_date"))).select(
        F.dayofweek("start_at_date").alias("day_of_week"),
        hour_of_epoch(epoch).alias("hour"),
        quarter_hour_slot(minute_of_epoch(epoch)).alias("time_15_min"),
        "time_spent",
    )
    return t.groupBy("day_of_week", "hour", "time_15_min").agg(_count(), *ride_time())


def ride_time_by_station_sets(fact: DataFrame) -> DataFrame:
    """Ride time by pair, start alone, end alone and overall, in one pass.

    `grouping_level` tells a rolled-up station (a total) from a NULL station id.
    """
    s, e = F.col("start_station_id"), F.col("end_station_id")
    out = fact.groupingSets([[s, e], [s], [e], []], s, e).agg(
        F.grouping_id().cast("int").alias("grouping_level"), _count(), *ride_time()
    )
    return out.select(
        "grouping_level", "start_station_id", "end_station_id", "trips", "avg_time_spent", "sum_time_spent"
    )


def ride_time_weekday_vs_weekend(trips_enriched: DataFrame, in_calendar) -> DataFrame:
    """Ride time on weekdays ('Y') and weekends ('N') by membership."""
    t = trips_enriched.filter(in_calendar(F.col("start_at_date"))).withColumn(
        "is_week_day", F.when(F.weekday("start_at_date") < 5, "Y").otherwise("N")
    )
    return t.groupBy("is_week_day", "is_member").agg(_count(), *ride_time())


def ride_time_by_rideable_type(fact: DataFrame) -> DataFrame:
    """Ride time per bike type, the type trimmed and lower-cased."""
    return fact.groupBy(normalized_key("rideable_type").alias("rideable_type")).agg(
        _count(), F.count_if(F.col("time_spent") < 0).alias("negative_trips"), *ride_time()
    )


def ride_time_cube(trips_enriched: DataFrame) -> DataFrame:
    """Trips and ride time over every subset of age band, membership and bike type."""
    t = trips_enriched.select(
        (F.floor(F.col("rider_age_at_time") / 10) * 10).cast("int").alias("age_band"),
        "is_member",
        normalized_key("rideable_type").alias("rideable_type"),
        "time_spent",
    )
    out = t.cube("age_band", "is_member", "rideable_type").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        _count(),
        F.sum("time_spent").alias("sum_time_spent"),
    )
    return out.select("grouping_id", "age_band", "is_member", "rideable_type", "trips", "sum_time_spent")


# The bike types that get their own column; any other type counts as other.
BIKE_TYPES = ("classic_bike", "electric_bike", "docked_bike")


def rideable_type_by_month(fact: DataFrame, in_calendar) -> DataFrame:
    """Trips per start month with one column per bike type."""
    t = fact.filter(in_calendar(F.col("start_at_date"))).select(
        F.year("start_at_date").alias("year"),
        F.month("start_at_date").alias("month"),
        normalized_key("rideable_type").alias("_type"),
    )
    known = F.col("_type").isin(*BIKE_TYPES)
    return t.groupBy("year", "month").agg(
        *[F.count_if(F.col("_type") == b).alias(b) for b in BIKE_TYPES],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
    )


def round_trip_share(fact: DataFrame) -> DataFrame:
    """Share of trips returning to their start station, per bike type."""
    s, e = F.col("start_station_id"), F.col("end_station_id")
    out = fact.groupBy(normalized_key("rideable_type").alias("rideable_type")).agg(
        _count(), F.count_if(s.isNotNull() & e.isNotNull() & (s == e)).alias("round_trips")
    )
    return out.withColumn("share", F.col("round_trips") / F.col("trips"))


def busiest_days(fact: DataFrame, top: int = 10) -> DataFrame:
    """The `top` start dates with the most trips, ranked without ties."""
    per_day = fact.filter(F.col("start_at_date").isNotNull()).groupBy(F.col("start_at_date").alias("date")).agg(
        _count(),
        F.count_distinct("rider_id").alias("riders"),
        F.sum("time_spent").alias("sum_time_spent"),
    )
    order = [F.col("trips").desc(), F.col("date").asc()]
    best = per_day.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "date", "trips", "riders", "sum_time_spent")


# ------------------------------------------------------------ approximations


def approx_ride_time_quantiles(trips_enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 ride time per bike type and membership.

    `percentile_approx` keeps a bounded summary per group, so memory does not
    grow with the trips; rank error is at most n / accuracy.
    """
    t = trips_enriched.filter(F.col("time_spent").isNotNull())
    q = F.percentile_approx("time_spent", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy(normalized_key("rideable_type").alias("rideable_type"), "is_member").agg(
        _count(), q.alias("_q")
    )
    return out.select(
        "rideable_type",
        "is_member",
        "trips",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_riders_by_station_month(fact: DataFrame, log2_slots: int = 14) -> DataFrame:
    """Exact trips and approximate distinct riders per start station and month.

    Each group keeps a HyperLogLog sketch, merged across tasks, so rider ids are
    never shuffled. A sketch lists its first riders, so small groups take little
    room and are exact; larger ones have a relative standard error of about
    1 / sqrt(2**log2_slots), under one percent.
    """
    t = fact.filter(F.col("start_station_id").isNotNull() & F.col("start_at_date").isNotNull())
    riders = F.hll_sketch_estimate(F.hll_sketch_agg("rider_id", F.lit(log2_slots)))
    return t.groupBy(
        "start_station_id", F.year("start_at_date").alias("year"), F.month("start_at_date").alias("month")
    ).agg(_count(), F.greatest(riders, F.lit(1)).alias("riders"))


def approx_heavy_station_pairs(fact: DataFrame, share: float = 0.001) -> DataFrame:
    """Directed routes carrying at least `share` of all trips with both stations.

    Route counts are combined on the map side, so only one row per route and
    task is shuffled; the total is one scalar read back to set the threshold.
    """
    t = fact.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    pairs = t.groupBy("start_station_id", "end_station_id").agg(_count())
    total = t.select(F.count(F.lit(1)).alias("n")).first()["n"]
    return pairs.filter(F.col("trips") >= F.lit(share * total))


def _uniform(*cols: Column, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the row's values."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_trip_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 7, range_rows: int = 10_000) -> DataFrame:
    """About `fraction` of the trips of every start station.

    Rows get a repeatable uniform number from their values. Within a station
    of n rows, rows ordered by it are kept at evenly spaced ranks starting
    from a random offset (systematic sampling): every row is kept with
    probability `fraction` and the station keeps floor or ceil of
    n * fraction rows. A station's numbers are cut into ranges of about
    `range_rows` rows; ranks count the ranges before, so only rows of one range
    are ever ordered together.
    """
    cols = list(fact.columns)
    t = fact.filter(F.col("start_station_id").isNotNull()).withColumn("_u", _uniform(*[F.col(c) for c in cols], seed=seed))
    sizes = t.groupBy("start_station_id").agg(F.ceil(F.count(F.lit(1)) / range_rows).alias("_ranges"))
    t = t.join(sizes, "start_station_id").withColumn("_range", F.floor(F.col("_u") * F.col("_ranges")))
    key = ["start_station_id", "_range"]
    earlier = Window.partitionBy("start_station_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = t.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    before = before.select(*key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.row_number().over(Window.partitionBy(*key).orderBy("_u", *cols))
    offset = _uniform(F.col("start_station_id"), seed=seed + 1)
    ranked = t.join(before, key).withColumn("_r", rank)
    return ranked.filter(
        F.floor(F.col("_r") * fraction + offset) > F.floor((F.col("_r") - 1) * fraction + offset)
    ).select(*cols)


def route_duration_outliers(fact: DataFrame, spread: float = 3.0) -> DataFrame:
    """Trips longer than their route's upper quartile by over `spread` times the distance between its quartiles.

    Exact quartiles come from counts of each distinct duration, which combine before the shuffle.
    """
    route = ["start_station_id", "end_station_id"]
    t = fact.select("trip_id", *route, "time_spent").dropna(subset=route).filter(F.col("time_spent") > 0)
    limits = t.groupBy(*route).agg(F.percentile("time_spent", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    low, high = F.col("_q")[0], F.col("_q")[1]
    limits = limits.select(*route, (high + spread * (high - low)).alias("limit_seconds"))
    return t.join(limits, route).filter(F.col("time_spent") > F.col("limit_seconds")).select(
        "trip_id", *route, "time_spent", "limit_seconds"
    )


# ---------------------------------------------------------------- concurrency


def concurrent_rides_peak(fact: DataFrame) -> DataFrame:
    """Per day, the most rides in progress at one instant.

    A ride is in progress over [start, end). Each ride emits +1 at its start
    second, -1 at its end second, and a zero change at every midnight strictly
    inside it, so a day covered only by rides begun earlier still has an
    instant. Changes are summed per second (at most 86,400 rows a day); a
    running sum within each day gives the change since midnight, and the
    running total of whole earlier days (one row per day) gives the rides
    already in progress at midnight.
    """
    s, e = _epoch(fact, "start"), _epoch(fact, "end")
    rides = fact.filter(
        F.col("start_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("start_at"))
    ).select(s.alias("s"), e.alias("e"))
    first_midnight = F.floor(F.col("s") / 86400) + 1
    last_midnight = F.ceil(F.col("e") / 86400) - 1
    midnights = F.when(
        first_midnight <= last_midnight,
        F.transform(
            F.sequence(first_midnight, last_midnight),
            lambda day: F.struct((day * 86400).alias("t"), F.lit(0).alias("d")),
        ),
    ).otherwise(F.array().cast("array<struct<t:bigint,d:int>>"))
    changes = F.concat(
        F.array(
            F.struct(F.col("s").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("e").alias("t"), F.lit(-1).alias("d")),
        ),
        midnights,
    )
    per_second = (
        rides.select(F.explode(changes).alias("x"))
        .groupBy(F.col("x.t").alias("t"))
        .agg(F.sum("x.d").cast("long").alias("d"))
        .withColumn("day", F.floor(F.col("t") / 86400).cast("long"))
    )
    since_midnight = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_day = (
        per_second.withColumn("running", F.sum("d").over(since_midnight))
        .groupBy("day")
        .agg(F.max("running").alias("peak_within"), F.sum("d").alias("day_change"))
    )
    # One row per day of the span: the running total runs over a bounded table.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    out = per_day.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        (F.coalesce(F.sum("day_change").over(earlier_days), F.lit(0)) + F.col("peak_within")).cast("bigint").alias("peak"),
    )
    return out.filter(F.col("peak") > 0)
