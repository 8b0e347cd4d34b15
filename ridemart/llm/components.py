"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.sources.storage import ensure_checkpoint_dir


def component_labels(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id; component_id is the smallest id reachable.

    `links` has two ids, a and b. Each round merges every node into its smallest
    neighbour and keeps the links between what is left, so that a star of any
    size is gone after one round. The smallest id of a component never merges.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.filter("a <> b").distinct().checkpoint()
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        merged = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")).checkpoint()
        moved = links.join(merged, "a").select(F.col("to").alias("a"), "b")
        moved = moved.join(merged.toDF("b", "to"), "b").select("a", F.col("to").alias("b"))
        links = moved.filter("a <> b").distinct().checkpoint()
        if labels is None:
            labels = merged.toDF("id", "component_id")
        else:
            step = merged.toDF("component_id", "to")
            labels = labels.join(step, "component_id", "left").select(
                "id", F.coalesce("to", "component_id").alias("component_id")
            )
    return links.toDF("id", "component_id") if labels is None else labels
