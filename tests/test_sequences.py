"""Chunked ordered operators equal a plain per-key window, however rows cluster."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridemart.operators.sequences import chunked_consecutive_pairs, chunked_running_total
from tests.conftest import as_bag


def _payments(spark):
    rng = random.Random(11)
    rows = []
    # Made-up payments: rider 1 pays thousands of times on one day, across many
    # id blocks; others pay now and then; some amounts are missing.
    for i in range(3000):
        rows.append((i, 1, dt.date(2021, 5, 1), None if i % 97 == 0 else rng.randint(-5, 50)))
    for i in range(3000, 3400):
        rows.append((i, rng.randint(2, 6), dt.date(2021, 5, rng.randint(1, 28)), rng.randint(1, 20)))
    rows.append((5000, 7, dt.date(2021, 6, 1), None))
    rows.append((5001, 7, dt.date(2021, 6, 2), None))
    return spark.createDataFrame(rows, "payment_id int, rider_id int, date date, amount int")


def test_running_total_equals_plain_window(spark):
    p = _payments(spark).withColumn("_block", F.floor(F.col("payment_id") / 64))
    got = chunked_running_total(p, "rider_id", ["date", "_block"], ["payment_id"], "amount", "run", "pos")
    w = Window.partitionBy("rider_id").orderBy("date", "payment_id")
    want = p.select(
        "payment_id",
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.row_number().over(w).alias("pos"),
    )
    assert as_bag(got.select("payment_id", "run", "pos").collect()) == as_bag(want.collect())


def test_consecutive_pairs_equal_plain_lag(spark):
    rng = random.Random(5)
    rows = []
    t0 = 1_600_000_000
    # Made-up rides: rider 1 chains rides all day long; rider 2 rides rarely.
    t = t0
    for i in range(2000):
        start = t + rng.randint(0, 900)
        end = start + rng.randint(60, 1200)
        rows.append((1, f"t{i:05d}", start, end, rng.choice("ab"), rng.choice("ab")))
        t = end
    for i in range(50):
        start = t0 + rng.randint(0, 10**7)
        rows.append((2, f"u{i:03d}", start, start + 600, "a", "b"))
    df = spark.createDataFrame(rows, "rider_id int, trip_id string, start_s long, end_s long, s string, e string")
    df = df.withColumn("day", F.floor(F.col("start_s") / 86400)).withColumn("blk", F.floor(F.col("start_s") / 600))

    def is_link(prev, cur):
        gap = cur("start_s") - prev("end_s")
        return (prev("e") == cur("s")) & (gap >= 0) & (gap <= 1800)

    got = chunked_consecutive_pairs(
        df, "rider_id", ["day", "blk"], [F.col("start_s"), F.col("trip_id")], ["s", "e", "start_s", "end_s"], is_link
    )
    w = Window.partitionBy("rider_id").orderBy("start_s", "trip_id")
    prev = df.select(
        "rider_id",
        F.lag("e").over(w).alias("pe"),
        F.lag("end_s").over(w).alias("pend"),
        "s",
        "start_s",
    )
    link = (F.col("pe") == F.col("s")) & (F.col("start_s") - F.col("pend")).between(0, 1800)
    want = prev.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(link, F.lit(False))).cast("bigint").alias("links")
    )
    assert as_bag(got.collect()) == as_bag(want.collect())
