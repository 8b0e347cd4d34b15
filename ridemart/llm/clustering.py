"""Group vectors around centroids, with distances looked at again only where an assignment may change.

Components become whole numbers first, so that sums, means and distances are
exact and don't depend on how the vectors are dealt over tasks. The centroids
of every round are kept. A vector remembers the round in which it was last
compared with all centroids, and its distances then. Since then a distance has
changed by no more than the way from the old centroid to the present one, however
the centroid went there. While the vector's own centroid is nearest even so, it
stays; otherwise it is compared with all centroids again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.sources.storage import checkpoint_root

#: Components of this size and more could make a squared distance overflow.
LARGEST = 1 << 27
STATE = "vec_id long, vector array<long>, cluster int, seen int, squares array<long>"


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) with floor(scale * x) for each component x.

    Vectors that are null, have another length or a null or non-finite component are left out.
    """
    sound = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter((F.size("embedding") == dimensions) & sound).select("vec_id", scaled.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of the hashes."""
    drawn: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.filter("vec_id IS NOT NULL").orderBy(drawn, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], dtype=np.int64)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row to each centroid."""
    if len(rows) and max(np.abs(rows).max(), np.abs(centroids).max()) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} once they are scaled")
    return np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def may_change(squares: np.ndarray, cluster: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Whether another centroid can be as near as the vector's own.

    `squares` are the squared distances when the vector was last compared, and
    `moved` is how far each centroid is now from where it was then.
    """
    distance, each = np.sqrt(squares), np.arange(len(cluster))
    own = distance[each, cluster] + moved[each, cluster]
    least = distance - moved
    least[each, cluster] = np.inf
    rounding = 1e-9 * (distance + moved).max(axis=1)
    return own + rounding >= least.min(axis=1)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Every vector with its nearest present centroid, the smaller number on a tie."""
    now = len(history) - 1
    moved = np.stack([np.sqrt(((history[-1] - c).astype(float) ** 2).sum(axis=1)) for c in history])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _rows(batch.column("vector"))
            if now:
                squares = _rows(batch.column("squares")).copy()
                cluster, seen = (batch.column(c).to_numpy().copy() for c in ("cluster", "seen"))
                again = np.flatnonzero(may_change(squares, cluster, moved[seen]))
            else:
                squares = np.zeros((len(rows), len(history[0])), dtype=np.int64)
                cluster, seen = np.zeros((2, len(rows)), dtype=np.int32)
                again = np.arange(len(rows))
            squares[again] = squared_distances(rows[again], history[-1])
            cluster[again] = squares[again].argmin(axis=1)
            seen[again] = now
            columns = [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(seen), _lists(squares)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "cluster", "seen", "squares"])

    return state.mapInArrow(assign, STATE)


def _moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; a centroid without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            rows, cluster = _rows(batch.column("vector")), batch.column("cluster").to_numpy()
            for c in np.unique(cluster):
                sums[c, :-1] += rows[cluster == c].sum(axis=0)
                sums[c, -1] += (cluster == c).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), _lists(sums)], ["cluster", "sums"])

    parts = state.select("vector", "cluster").mapInArrow(add_up, "cluster long, sums array<long>")
    totals = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for r in totals.collect():
        sums[r["cluster"], r["pos"]] = r["total"]
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of vectors after `rounds` rounds of exact k-means, and their centroids.

    `vectors` has vec_id and embedding; other columns are ignored. Only vectors of
    `dimensions` finite components take part, each turned into floor(scale * x).
    Returns (vec_id, cluster, distance) with the squared distance to the
    centroid, and the centroids by number. On a tie the smaller number wins. Repeated
    rows count as often as they occur. Rows without a vec_id take part, but never
    as a first centroid. Without any usable vector both results are empty.
    A scaled component of 2**27 or more is an error. The driver holds the
    centroids of all rounds, never vectors.
    """
    folder = f"{checkpoint_root(vectors.sparkSession)}/clusters-{uuid.uuid4()}"
    state = whole_vectors(vectors, dimensions, scale)
    history = [first_centroids(state, clusters, seed)]
    if not len(history[0]):
        return state.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), history[0]
    for number in range(rounds):
        _assigned(state, history).write.parquet(f"{folder}/{number}")
        state = vectors.sparkSession.read.parquet(f"{folder}/{number}")
        history.append(_moved_centroids(state, history[-1]))
    last = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster")
            gap = _rows(batch.column("vector")) - last[cluster.to_numpy()]
            columns = [batch.column("vec_id"), cluster, pa.array((gap**2).sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return _assigned(state, history).mapInArrow(measure, "vec_id long, cluster int, distance long"), last
