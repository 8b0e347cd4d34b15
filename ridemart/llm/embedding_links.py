"""Link embeddings that point the same way.

Vectors are turned by random signs and fast Hadamard transforms, which spread
any vector evenly; the nearest vertex of the cross-polytope, an axis with a sign,
is its hash. A table's bucket joins several hashes. A vector also goes to the
bucket of its next best vertex where it was least certain. Vectors of a bucket
are compared exactly, and a pair counts in the first bucket that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.components import component_labels
from ridemart.llm.recurrence import key_batches
from ridemart.sources.storage import ensure_checkpoint_dir

TABLES = 8
HASHES = 2
#: Vectors of a large bucket that are compared with as many others in one go; its vectors are copied once for each so many.
CELL = 4000
#: Rows of a cell's matrix that are worked out at once.
STRIP = 500


def rotated(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random rotation of unit vectors: for each row of `signs`, flip and apply a Hadamard transform."""
    width = signs.shape[1]
    out = np.zeros((len(rows), width))
    out[:, : rows.shape[1]] = rows
    for flip in signs:
        out, step = out * flip, 1
        while step < width:
            halves = out.reshape(len(out), -1, 2, step)
            out = np.stack((halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]), axis=2).reshape(len(out), width)
            step *= 2
        out /= np.sqrt(width)
    return out


def buckets(rows: np.ndarray, tables: int = TABLES, hashes: int = HASHES, seed: int = 5) -> np.ndarray:
    """For each vector and table its bucket and one probe."""
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    draws = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, width))
    out = np.zeros((len(rows), tables, 2), dtype=np.int64)
    each = np.arange(len(rows))
    for t in range(tables):
        best, second, gap = [], [], []
        for h in range(hashes):
            turned = rotated(rows, draws[t, h])
            size = np.abs(turned)
            two = np.argpartition(-size, 1, axis=1)[:, :2]
            two = np.take_along_axis(two, np.argsort(-np.take_along_axis(size, two, 1), axis=1), 1)
            vertex = 2 * two + (np.take_along_axis(turned, two, 1) < 0)
            best.append(vertex[:, 0])
            second.append(vertex[:, 1])
            gap.append(size[each, two[:, 0]] - size[each, two[:, 1]])
        unsure = np.argmin(gap, axis=0)
        for h in range(hashes):
            out[:, t, 0] = out[:, t, 0] * 2 * width + best[h]
            out[:, t, 1] = out[:, t, 1] * 2 * width + np.where(unsure == h, second[h], best[h])
        out[:, t] += t << 48
    return out.reshape(len(rows), -1)


def links_in_cell(
    unit: np.ndarray, codes: np.ndarray, bucket: int, part: np.ndarray, across: bool, limit: float
) -> np.ndarray:
    """Matrix of pairs with a cosine of at least `limit` whose first common bucket is this one.

    A cell of a large bucket holds one of its parts, or two and compares one `across` to the other.
    """
    linked = np.zeros((len(unit), len(unit)), dtype=bool)
    for at in range(0, len(unit), STRIP):
        near = np.triu(unit[at : at + STRIP] @ unit[at:].T >= limit, 1)
        if across:
            near &= part[at : at + STRIP, None] != part[at:]
        a, b = np.nonzero(near)
        earlier = np.zeros(len(a), dtype=bool)
        for k in range(codes.shape[1]):
            own = codes[a + at, k]
            # A table's bucket and probe are neighbours, and tables have no bucket in common.
            for other in {k, min(k ^ 1, codes.shape[1] - 1)}:
                earlier |= (own < bucket) & (own == codes[b + at, other])
        near[a[earlier], b[earlier]] = False
        linked[at : at + STRIP, at:] = near
    return linked | linked.T


def links_and_groups(linked: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each one is linked to, `copies` counted, and the first one that its links lead to."""
    strips = [linked[at : at + STRIP] for at in range(0, len(linked), STRIP)]
    group = np.arange(len(linked))
    while True:
        near = np.concatenate([np.where(strip, group, len(linked)).min(axis=1) for strip in strips])
        if (near >= group).all():
            return np.concatenate([strip @ copies for strip in strips]), group
        group = np.minimum(group, near)


def link_embeddings(vectors: DataFrame, limit: float = 0.98) -> DataFrame:
    """Links between vectors of one label with a cosine of at least `limit`, and their components.

    `vectors` has vec_id (unique), embedding and label; other columns are
    ignored. Returns vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (vec_id = component_id). A
    vector without a label, or one that is null, zero or has a null or
    non-finite component, is linked with nothing. Equal vectors are compared
    once. Vectors of different lengths are never linked.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = F.expr(
        "label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    rows = vectors.select("vec_id", "embedding", "label", F.coalesce(sound, F.lit(False)).alias("sound"))
    distinct = rows.filter("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = lists.value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = part.column("embedding").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = buckets(unit) if size > 1 else np.where(unit > 0, 1, 0).astype(np.int64)
                columns = [pa.array([x.tobytes() for x in m]) for m in (unit, codes)]
                lists_of = pa.array([np.unique(c) for c in codes], pa.list_(pa.int64()))
                out = [*(part.column(c) for c in ("label", "id", "n")), *columns, lists_of]
                yield pa.RecordBatch.from_arrays(out, ["label", "id", "n", "unit", "codes", "buckets"])

    label = vectors.schema["label"].dataType.simpleString()
    kind = f"label {label}, id long, n long, unit binary, codes binary, buckets array<long>"
    placed = distinct.mapInArrow(hashed, kind).withColumn("size", F.length("unit")).checkpoint()
    spread = placed.select("label", "size", "id", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("label", "size", "bucket").agg(F.count("*").alias("held")).filter("held > 1")
    parts = shared.withColumn("parts", F.ceil(F.col("held") / CELL)).drop("held")
    own = F.pmod(F.xxhash64("id"), F.col("parts"))
    cells = (
        placed.withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
        .join(parts, ["label", "size", "bucket"])
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.xxhash64("label", "size", "bucket", F.least("part", "other"), F.greatest("part", "other")))
        .select("cell", "bucket", "part", "other", "id", "n", "unit", "codes")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_batches(batches, "cell", 1):
            cell, bucket, part, other, ids, n = (
                table.column(c).to_numpy() for c in ("cell", "bucket", "part", "other", "id", "n")
            )
            edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if b - a < 2:
                    continue
                unit, codes = (
                    np.frombuffer(b"".join(table.column(c)[a:b].to_pylist()), t).reshape(b - a, -1)
                    for c, t in (("unit", np.float64), ("codes", np.int64))
                )
                linked = links_in_cell(unit, codes, bucket[a], part[a:b], part[a] != other[a], limit)
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                own = ids[a:b][some]
                links, group = links_and_groups(linked[np.ix_(some, some)], n[a:b][some])
                out = own, links, own[group]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], ["id", "links", "to"])

    found = (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare, "id long, links long, to long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = component_labels(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    groups = distinct.join(links, "id", "left").join(components, "id", "left")
    groups = groups.select(
        "label",
        "embedding",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.lit(True).alias("sound"),
    )
    return rows.join(groups, ["label", "embedding", "sound"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
