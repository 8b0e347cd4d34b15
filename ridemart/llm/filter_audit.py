"""How the filters of a corpus interact: what each removes, alone and after others.

For every filter the ids of the documents that fail it form a sorted posting
list. What a filter removes after others is its list less the union of theirs.
Lists are kept for ranges of ids within a part of the corpus, each small enough
for a task, and the sizes found in the ranges add up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.sources.storage import ensure_checkpoint_dir

#: Blanks, tabs and line ends, which separate words.
SEPARATORS = " \t\n\x0b\f\r"


def outside(ids: np.ndarray, held: np.ndarray) -> np.ndarray:
    """The ids that `held` lacks; both ascend, and the shorter list gallops through the longer."""
    short, long = (ids, held) if len(ids) <= len(held) else (held, ids)
    at = np.searchsorted(long, short)
    common = at < len(long)
    common[common] = long[at[common]] == short[common]
    if short is ids:
        return ids[~common]
    return np.delete(ids, at[common])


def removed_in_range(failing: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> np.ndarray:
    """Ids that each filter removes after each set of others, and how many of them each list of `marked` holds.

    The result is indexed by the set of earlier filters as bits, the filter, and the count.
    """
    filters = len(failing)
    counts = np.zeros((1 << filters, filters, 1 + len(marked)), dtype=np.int64)
    union = {0: np.zeros(0, dtype=np.int64)}
    for before in range(1 << filters):
        for f in range(filters):
            if before >> f & 1:
                continue
            new = outside(failing[f], union[before])
            counts[before, f] = len(new), *(len(new) - len(outside(new, m)) for m in marked)
            if before | 1 << f not in union:
                union[before | 1 << f] = np.insert(union[before], np.searchsorted(union[before], new), new)
    return counts


def audit_filters(judged: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What every filter removes at its place in every order of the filters, for each part of the corpus.

    `judged` has doc_id, part and a boolean column for each name in `filters` (true:
    fails) and in `marks` (documents whose loss is counted); other columns are
    ignored and nulls count as false. Returns per part, filter_order (the names
    joined) and step: kept, removed, redundant (fails, but was removed before),
    unique_fails (fails no other filter), for each mark its documents removed here as
    <mark>_lost, and shapley, what the filter removes summed over all orders.
    Repeated rows of a doc_id count once and fail what any of them fails. Rows
    without a doc_id are left out; a null part is a part of its own.
    """
    spark, kinds = judged.sparkSession, [*filters, *marks]
    held = judged.filter("doc_id IS NOT NULL").groupBy("part", "doc_id").agg(
        *(F.coalesce(F.bool_or(c), F.lit(False)).alias(f"is{k}") for k, c in enumerate(kinds))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str | None, tuple[int, np.ndarray]] = {}
        for batch in batches:
            part, ids = batch.column("part").to_pylist(), batch.column("doc_id").to_numpy()
            is_ = [batch.column(f"is{k}").to_numpy(zero_copy_only=False) for k in range(len(kinds))]
            edges = [0, *(k for k in range(1, len(part)) if part[k] != part[k - 1]), len(part)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a < b:
                    lists = [ids[a:b][flag[a:b]] for flag in is_]
                    documents, counts = parts.get(part[a], (0, 0))
                    found = removed_in_range(lists[: len(filters)], lists[len(filters) :])
                    parts[part[a]] = documents + b - a, counts + found
        for name, (documents, counts) in parts.items():
            before, f = np.divmod(np.arange(counts.shape[0] * counts.shape[1]), counts.shape[1])
            flat = counts.reshape(len(f), -1)
            columns = [pa.array([name] * len(f), pa.string()), pa.array(before), pa.array(f), pa.array(np.full(len(f), documents))]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c) for c in flat.T)], ["part", "before", "filter", "documents", *sizes]
            )

    sizes = ["removed", *(f"{m}_lost" for m in marks)]
    kind = "part string, before long, filter long, documents long, " + ", ".join(f"`{s}` long" for s in sizes)
    ranges = held.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id").mapInArrow(count, kind)
    totals = ranges.groupBy("part", "before", "filter").agg(*(F.sum(s).alias(s) for s in ("documents", *sizes)))
    steps = [
        ("".join(filters[f] for f in order), step + 1, order[step], sum(1 << f for f in order[:step]))
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter long, before long")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    anywhere = Window.partitionBy("part", "filter")
    # A filter removes most where it comes first and least where it comes last.
    return totals.join(F.broadcast(orders), ["before", "filter"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.max("removed").over(anywhere) - F.col("removed")).alias("redundant"),
        F.min("removed").over(anywhere).alias("unique_fails"),
        *sizes[1:],
        F.sum("removed").over(anywhere).alias("shapley"),
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, A to E): which of five plain filters each document fails.

    A: under 100 words. B: fewer than 80% of the words differ. C: over 10% of the
    characters are A-Z. D: holds one of # $ % & * |. E: a smaller doc_id has the same
    text. A null text is empty. Texts are compared by their SHA-256.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    words = F.filter(F.split(trimmed, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    read = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"))
    judged = read.select(
        "doc_id",
        "lang",
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * capitals > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ).checkpoint()
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    copied = copied.filter("first < last").select("digest", "first")
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return judged.join(copied, "digest", "left").select("doc_id", "lang", "A", "B", "C", "D", later.alias("E"))
