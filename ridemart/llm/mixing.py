"""Mix sources by temperature.

A source's weight is its share of all tokens to the power of an exponent: one
keeps the shares, zero makes all sources equal. The largest source is read once;
the others are repeated as their weights ask. The exponent is found by
bisection. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.imatch import WORD_BREAKS
from ridemart.sources.storage import ensure_checkpoint_dir

BRANCHES = 16
ROUNDS = 5
#: A source's row is small; beyond so many sources Spark joins them by a shuffle.
BROADCAST_SOURCES = 100_000


def _boundary(sources: DataFrame, measure: Column, limit: float) -> float:
    """The exponent in 0..1 at which `measure`, which falls as `exponent` rises, crosses `limit`.

    Each round measures several exponents in one job and goes on between the two around the limit.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / BRANCHES for k in range(BRANCHES + 1)]
        rows = sources.select("size", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
        above = [r.exponent for r in rows.groupBy("exponent").agg(measure.alias("m")).filter(F.col("m") > limit).collect()]
        if not above:
            return low
        step = (high - low) / BRANCHES
        low = max(above)
        high = min(high, low + step)
    return high


def source_repeats(totals: DataFrame, most_repeats: float, least_entropy: float | None = None) -> DataFrame:
    """`totals` (source, tokens, documents) with `repeats`, how often each source is read.

    The exponent is as small as `most_repeats` allows; with `least_entropy` (in
    nats) it is the largest that reaches that entropy, if the limit allows it.
    Sources without tokens don't count and are read once.
    """
    top = totals.agg(F.max("tokens")).first()[0] or 1
    sources = totals.withColumn("size", F.log(F.greatest("tokens", F.lit(1)) / F.lit(float(top))))
    weight = F.exp(F.col("exponent") * F.col("size"))
    filled = sources.filter("tokens > 0")
    exponent = _boundary(filled, F.max(F.exp((F.col("exponent") - 1) * F.col("size"))), most_repeats)
    if least_entropy is not None:
        entropy = F.log(F.sum(weight)) - F.sum(weight * F.col("exponent") * F.col("size")) / F.sum(weight)
        exponent = max(exponent, _boundary(filled, entropy, least_entropy))
    return sources.withColumn("repeats", F.when(F.col("tokens") > 0, F.exp(F.lit(exponent - 1) * F.col("size"))).otherwise(1.0)).drop("size")


def mix_sources(
    docs: DataFrame, most_repeats: float = 4.0, least_entropy: float | None = None, block: int = 1000, seed: int = 1
) -> DataFrame:
    """Repeat the documents of small sources so that sources meet their weights.

    `docs` has doc_id, text and source. Returns its columns with tokens (words),
    pass (0 for the first reading) and place, a random order of each pass. Every
    document is read at least once. The last pass of a source covers only a part
    of it: random blocks of documents in turn, until its budget of tokens is
    spent. Documents without a source form one of their own; a null text has no
    tokens. Columns of `docs` called tokens, pass or place are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("tokens", "pass", "place")]
    words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), WORD_BREAKS), "")).cast("long")
    rows = docs.select(
        F.struct(*kept).alias("document"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mixed"),
        words.alias("tokens"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    totals = rows.groupBy("mixed").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")).checkpoint()
    repeats = source_repeats(totals, most_repeats, least_entropy).select(
        "mixed",
        F.floor("repeats").alias("whole"),
        ((F.col("repeats") - F.floor("repeats")) * F.col("tokens")).alias("budget"),
        F.ceil(F.col("documents") / block).alias("blocks"),
    )
    if totals.count() <= BROADCAST_SOURCES:
        repeats = F.broadcast(repeats)
    rows = rows.join(repeats, "mixed").withColumn("block", F.pmod("draw", "blocks")).repartition("mixed", "block")
    before = Window.partitionBy("mixed").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("mixed", "block").agg(F.sum("tokens").alias("spent"))
    blocks = blocks.select("mixed", "block", F.coalesce(F.sum("spent").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("mixed", "block").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    passes = F.col("whole") + F.when(spent < F.col("budget"), 1).otherwise(0)
    return (
        rows.join(blocks, ["mixed", "block"])
        .withColumn("passes", passes)
        .select("document", "tokens", "draw", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int") - 1)).alias("pass"))
        .select("document.*", "tokens", "pass", F.xxhash64("draw", "pass").alias("place"))
    )
