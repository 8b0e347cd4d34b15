"""Group documents whose sets of word shingles have a high Jaccard similarity.

Jaccard distance is a metric, but unrelated texts are all at a distance of
nearly one, so pivots drawn at random would leave every document at the border
of every region. Pivots are therefore elected where documents meet: a document
signs runs of consecutive shingles among the smallest hashes of its set, and the
smallest document with a signature is a pivot of the others. A region holds the
documents that elected its pivot; one that lies between pivots is copied to each.
Inside a region, documents that share none of their rarest shingles can't be linked,
so that texts with nothing but a common phrase part at once. Among those that are
left together, distances to the pivot and the triangle inequality rule out most
pairs, documents not linked to the pivot become pivots in turn, and every pair
that is left is compared on whole sets.

A task holds a bounded number of shingles. A larger region is dealt into slices
that all hold its pivot. Once their links are known, only documents outside the
pivot's component can add any; they are joined again with the slices, among sets
of sizes that allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.components import component_labels
from ridemart.llm.recurrence import key_batches
from ridemart.llm.rolling import Block, Rolling, blocks, mix
from ridemart.sources.storage import ensure_checkpoint_dir

SIGNED_HASHES = 64
RUN = 3
SMALL_SET = 20
#: Shingles of a slice of a region; a slice takes some hundred bytes of memory for each.
SLICE_SHINGLES = 2_000_000


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's set begins.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    block = block.lower()
    found = block.words()
    rolling = Rolling(found.symbols(block))
    sizes = np.diff(found.bounds)
    count = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(sizes)), count)
    first = found.bounds[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    hashes = rolling.of(first, np.minimum(first + words, found.bounds[text + 1]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def signatures(
    hashes: np.ndarray, bounds: np.ndarray, percent: int = 80, signed_hashes: int | None = SIGNED_HASHES
) -> tuple[np.ndarray, np.ndarray]:
    """(text, signature): single hashes of small sets, runs of hashes of all but the smallest.

    Runs lie among the `signed_hashes` smallest hashes of a set. Without that limit there
    are enough of them that sets of the given similarity always share one: of n hashes,
    at most d = n * (100 - percent) / percent are in one set only. They part the common ones
    into at most d + 1 groups, so one of the first 2 * d + 3 common hashes begins a
    run, and those lie among the smallest 3 * d + 3 hashes of either set.
    """
    sizes = np.diff(bounds)
    first = 3 * sizes * (100 - percent) // percent + RUN + 3 if signed_hashes is None else signed_hashes
    first = np.minimum(sizes, first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.arange(len(text)) - bounds[text]
    single = np.flatnonzero(sizes[text] <= SMALL_SET)
    run = np.flatnonzero((sizes[text] >= SMALL_SET * 3 // 4) & (rank < first[text] - RUN + 1))
    signed = hashes[run]
    for k in range(1, RUN):
        signed = mix(signed) + hashes[run + k]
    return np.concatenate((text[single], text[run])), np.concatenate((hashes[single], signed))


def neighbourhoods(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """A number for each document of a region; linked documents have the same.

    Two sets that are similar enough share one of their rarest shingles: of n, all but
    `percent` hundredths and one more, by the number of documents that have them.
    """
    codes = np.unique(hashes, return_inverse=True)[1]
    often, sizes = np.bincount(codes), np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((codes, often[codes], text))
    rare = np.arange(len(text)) - bounds[text] <= (sizes * (100 - percent) // 100)[text]
    text, codes = text[rare], codes[order][rare]
    number = np.arange(len(sizes))
    while True:
        least = np.full(len(often), len(sizes))
        np.minimum.at(least, codes, number[text])
        lower = number.copy()
        np.minimum.at(lower, text, least[codes])
        lower = lower[lower]
        if (lower == number).all():
            return number
        number = lower


def linked_in_region(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each document the smallest one it is connected to by links within the region; ids ascend."""
    smallest, number, sizes = ids.copy(), neighbourhoods(hashes, bounds, percent), np.diff(bounds)
    order = np.argsort(number, kind="stable")
    edges = np.flatnonzero(np.diff(number[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a > 1:
            near = order[a:b]
            ends = np.concatenate(([0], np.cumsum(sizes[near])))
            at = np.repeat(bounds[near] - ends[:-1], sizes[near]) + np.arange(ends[-1])
            smallest[near] = linked_to_pivots(ids[near], hashes[at], ends, percent)
    return smallest


def linked_to_pivots(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each document the smallest one it is connected to, by comparing pivots with all others.

    Documents come in ascending order of id; the first is the first pivot.
    """
    sizes = np.diff(bounds)
    terms, codes = np.unique(hashes, return_inverse=True)
    label = np.arange(len(ids))
    open_ = np.ones(len(ids), dtype=bool)
    reach, near = (100 - percent) / 100 + 1e-9, None
    pivot = 0
    while True:
        others = np.flatnonzero(label != label[pivot])
        if near is not None:
            others = others[np.abs(near[others] - near[pivot]) <= reach]
        others = others[(100 * sizes[others] >= percent * sizes[pivot]) & (100 * sizes[pivot] >= percent * sizes[others])] if near is not None else others
        if len(others):
            held = np.zeros(len(terms), dtype=bool)
            held[codes[bounds[pivot] : bounds[pivot + 1]]] = True
            at = np.repeat(bounds[others] - np.cumsum(sizes[others]) + sizes[others], sizes[others]) + np.arange(sizes[others].sum())
            common = np.add.reduceat(held[codes[at]].astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            union = sizes[others] + sizes[pivot] - common
            linked = others[100 * common >= percent * union]
            if near is None:
                near = np.zeros(len(ids))
                near[others] = 1 - common / union
                open_[linked] = False
            joined = np.unique(label[np.append(linked, pivot)])
            label[np.isin(label, joined)] = joined[0]
        open_[pivot] = False
        rest = np.flatnonzero(open_)
        if not len(rest):
            return ids[label]
        pivot = rest[0]


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    slice_shingles: int = SLICE_SHINGLES,
    signed_hashes: int | None = SIGNED_HASHES,
) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least `percent` hundredths.

    `docs` has doc_id (unique) and text; further columns are ignored. Words are
    runs of anything but blanks, tabs and line ends, with A-Z in lower case; a
    document's set holds its distinct shingles of `words` words. Returns doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links. A null
    text, or one without words, has an empty set and is linked with nothing. The
    chance to miss a pair that is just similar enough is below one in 10**9, and
    zero for sets of up to 64 shingles. With `signed_hashes=None` it is zero for all, and
    long documents have signatures in proportion to their length. `percent` must be
    75 or more. `slice_shingles` bounds what a task compares at once and has no
    influence on the result.
    """
    if percent < 75:
        raise ValueError("signatures find only sets with a similarity of 75 hundredths or more")
    ensure_checkpoint_dir(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, bounds = shingle_sets(block, words)
                text, signed = signatures(hashes, bounds, percent, signed_hashes)
                order = np.argsort(text, kind="stable")
                offsets = np.searchsorted(text[order], np.arange(len(block) + 1)).astype(np.int32)
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt))))) for salt in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.row, len(block)),
                        pa.array(np.diff(bounds)),
                        *(pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed[order].view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "signed"],
                )

    kind = "doc_id long, n_shingles long, low long, high long, signed array<long>"
    signed = docs.select("doc_id", "text").mapInArrow(sign, kind)
    same = ["n_shingles", "low", "high"]
    sets = signed.groupBy(*same).agg(F.min(F.struct("doc_id", "signed")).alias("one")).filter("n_shingles > 0")
    found = sets.select("one.doc_id", "n_shingles", F.explode("one.signed").alias("signature"))
    pivots = found.groupBy("signature").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    regions = found.join(pivots, "signature").select("pivot", "doc_id", "n_shingles").distinct().checkpoint()

    links = _joined(regions, docs, words, percent, slice_shingles)
    copies = signed.select("doc_id", *same)
    first = copies.groupBy(*same).agg(F.min("doc_id").alias("id"))
    own = copies.join(first, same).join(links, "id", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("doc_id"))
    return own.select("doc_id", "n_shingles", component.alias("component_id"))


def _joined(regions: DataFrame, docs: DataFrame, words: int, percent: int, slice_shingles: int) -> DataFrame:
    """(id, component_id) of the documents linked within `regions` (pivot, doc_id, n_shingles)."""
    slices = F.ceil(F.sum("n_shingles") / slice_shingles)
    large = regions.groupBy("pivot").agg(slices.alias("slices")).filter("slices > 1").checkpoint()
    own = F.pmod(F.xxhash64("doc_id"), F.coalesce("slices", F.lit(1)))
    dealt = regions.join(large, "pivot", "left").withColumn("slice", own)
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)
    held = F.when(F.expr("doc_id = pivot AND slices > 1"), everywhere).otherwise(F.array("slice"))
    groups = dealt.withColumn("slice", F.explode(held)).select(F.xxhash64("pivot", "slice").alias("cell"), "doc_id")
    links = _links(groups, docs, words, percent).checkpoint()
    labels = component_labels(links)
    if large.isEmpty():
        return labels

    # Sets whose sizes allow a link lie in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / percent)) + 1e-9).cast("long")
    members = dealt.filter("slices > 1").withColumn("band", band)
    centre = labels.toDF("pivot", "centre")
    apart = F.coalesce("component_id", "doc_id") != F.coalesce("centre", "pivot")
    outside = members.join(labels.toDF("doc_id", "component_id"), "doc_id", "left").join(centre, "pivot", "left").filter(apart)
    outside = outside.select("pivot", "doc_id", "n_shingles", "slices", "band").checkpoint()
    parts = outside.groupBy("pivot", "band").agg(F.ceil(F.sum("n_shingles") / slice_shingles).alias("parts"))
    key = F.xxhash64("pivot", "band", "part", "slice").alias("cell")
    theirs = (
        outside.join(parts, ["pivot", "band"])
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .withColumn("slice", F.explode(everywhere))
        .select(key, "doc_id")
    )
    others = (
        members.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
        .join(parts, ["pivot", "band"])
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(key, "doc_id")
    )
    return component_labels(links.union(_links(theirs.union(others).distinct(), docs, words, percent)))


def _links(cells: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each cell (cell, doc_id) as all its links do."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("cells")
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            for at in range(0, len(row), 1000):
                part = pa.array(row[at : at + 1000])
                columns = [lists.flatten().slice(at, 1000), batch.column("doc_id").take(part), batch.column("text").take(part)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "doc_id", "text"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in key_batches(batches, "cell", 200):
            cell, doc_id = (table.column(c).to_numpy() for c in ("cell", "doc_id"))
            hashes, bounds = [], [np.zeros(1, dtype=np.int64)]
            for block in blocks(table.column("text")):
                own, ends = shingle_sets(block, words)
                hashes.append(own)
                bounds.append(ends[1:] + bounds[-1][-1])
            hashes, bounds = np.concatenate(hashes), np.concatenate(bounds)
            edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
            smallest = np.empty_like(doc_id)
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                own = hashes[bounds[a] : bounds[b]]
                smallest[a:b] = linked_in_region(doc_id[a:b], own, bounds[a : b + 1] - bounds[a], percent)
            linked = smallest != doc_id
            yield pa.RecordBatch.from_arrays([pa.array(smallest[linked]), pa.array(doc_id[linked])], ["a", "b"])

    held = cells.groupBy("doc_id").agg(F.collect_list("cell").alias("cells"))
    return (
        docs.select("doc_id", "text")
        .join(held, "doc_id")
        .mapInArrow(spread, "cell long, doc_id long, text string")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(join, "a long, b long")
    )
