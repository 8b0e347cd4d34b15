"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join and a grouped aggregate; the Spark driver only loops and
reads back one scalar now and then to test convergence. Lineage is cut with
reliable checkpoints in the session's checkpoint folder, so a lost executor
recomputes at most a few iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.sources.storage import ensure_checkpoint_dir


def _cut(df: DataFrame, step: int, every: int) -> DataFrame:
    if step % every == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _parts(spark: SparkSession) -> int:
    """Partitions for a per-node table: one per core of the cluster.

    Such tables are bounded by the graph, not by the data behind it, so
    keeping one partition per core avoids scheduling many empty tasks in
    every iteration when the session's shuffle partition count is large.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def connected_components(
    nodes: DataFrame, edges: DataFrame, checkpoint_every: int = 4
) -> DataFrame:
    """(id, component) where component is the smallest id connected to `id`.

    `nodes` has `id`; `edges` has `src`, `dst` and is read as undirected. Each
    round takes the smallest label among a node and its neighbours, then jumps
    to the label's own label, which shortens long chains quickly.
    """
    spark: SparkSession = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    und = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    und = und.checkpoint(eager=True)
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    for step in count(1):
        offered = und.join(labels, und["src"] == labels["id"]).groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_offer")
        )
        stepped = labels.join(offered, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label")
        )
        hop = stepped.select(F.col("id").alias("_lid"), F.col("label").alias("_llabel"))
        jumped = stepped.join(hop, stepped["label"] == hop["_lid"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_llabel"), F.col("label"))).alias("label")
        )
        jumped = _cut(jumped.coalesce(_parts(spark)), step, checkpoint_every)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "id")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    final = labels.checkpoint(eager=True)
    labels.unpersist()
    return final.withColumnRenamed("label", "component")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    check_every: int = 8,
) -> DataFrame:
    """(id, rank) of damped PageRank with weighted edges and dangling nodes.

    `edges` has `src`, `dst`, `weight` (between `nodes`, no self loops). Rank mass of nodes
    without out-edges is spread evenly over all nodes, like the teleport
    share. With that choice the ranks are proportional to the fixed point of
    x = (1 - d) / N + d * P'x, where P' moves each node's value along its
    out-edges and simply loses a dangling node's value; so every step is one
    join and one grouped sum with no global term, steps chain lazily, and one
    sum at the end normalises x to ranks. Every `check_every` steps x is
    checkpointed and the largest relative change of any value in the last step
    read back; iteration stops once it is below `tolerance`. Every rank is then
    within about tolerance * damping / (1 - damping) of the fixed point.
    """
    spark: SparkSession = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    ids = nodes.select("id").distinct().checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    # An edge of no weight from each node to itself keeps nodes that nothing leads to.
    share = share.unionByName(ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("_p")))
    share = share.coalesce(_parts(spark)).checkpoint(eager=True)
    teleport = (1.0 - damping) / n

    # Shuffle joins: a broadcast inside a chain of lazy steps would run one
    # extra job per step to collect the small side.
    def step(x: DataFrame) -> DataFrame:
        moved = share.join(x.select(F.col("id").alias("src"), "x").hint("shuffle_hash"), "src")
        inflow = F.sum(F.col("x") * F.col("_p"))
        return moved.groupBy(F.col("dst").alias("id")).agg((F.lit(teleport) + damping * inflow).alias("x"))

    x = ids.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    while True:
        current = x
        for _ in range(check_every - 1):
            current = step(current)
        last = current.checkpoint(eager=True)
        x = step(last).checkpoint(eager=True)
        delta = (
            x.join(last.select("id", F.col("x").alias("_old")), "id")
            .agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")))
            .first()[0]
        )
        if delta < tolerance:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))
