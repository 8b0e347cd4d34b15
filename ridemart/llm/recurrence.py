"""Stretches of text that may occur more than once, found without comparing texts.

A window is a fixed number of consecutive symbols (words or bytes). Each window
names one of its short grams, the one with the smallest hash, as its anchor.
Equal windows have equal anchors at equal places, so a window can only recur if
its anchor does. Neighbouring windows mostly share an anchor, which leaves one
row for several windows; rows whose anchor is unique in the corpus go away, and
only the rest is looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.rolling import Block, Rolling, blocks, mix

#: Stretches around one anchor that are compared within one task; more are cut into windows.
CROWD = 5000
STRETCHES = "anchor long, content long, doc_id long, first int, last int, place int, copies int"


def window_runs(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with a common anchor.

    Gives arrays of text index, hashes of anchor and content, first and last
    window start, and place of the anchor, all counted from the text's start.
    """
    sizes = np.diff(bounds)
    whole = np.flatnonzero(sizes >= window)
    if not len(whole):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none, none, none
    rolling = Rolling(symbols)
    hashes = rolling.grams(gram)
    place = np.uint64((1 << len(symbols).bit_length()) - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width, span = window - gram + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchors = (least & place).astype(np.int64)

    change = np.zeros(len(symbols) + 1, dtype=np.int32)
    change[bounds[whole]] += 1
    change[bounds[whole + 1] - window + 1] -= 1
    valid = np.cumsum(change)[: len(anchors)] > 0
    starts = np.zeros(len(anchors), dtype=bool)
    starts[0] = True
    starts[1:] = anchors[1:] != anchors[:-1]
    starts[bounds[whole]] = True
    starts &= valid
    first = np.flatnonzero(starts)
    text = np.searchsorted(bounds, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(symbols)) - 1, bounds[text + 1] - window)
    anchor, content = hashes[anchors[first]], rolling.of(first, last + window)

    # Of equal runs in a row, as in "and and and", the first stays and the rest become one.
    again = np.zeros(len(first), dtype=bool)
    again[1:] = (text[1:] == text[:-1]) & (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
    kept = np.flatnonzero(~(again & np.concatenate((again[:1], again[:-1]))))
    last = last[np.append(kept[1:], len(first)) - 1]
    text, first, place = text[kept], first[kept], anchors[first[kept]]
    return (
        text,
        anchor[kept].view(np.int64),
        content[kept].view(np.int64),
        *((at - bounds[text]).astype(np.int32) for at in (first, last, place)),
    )


def word_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = block.words()
    return words.symbols(block), words.bounds


def byte_symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.byte_symbols(), block.bounds


def _combined(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Stretches with the number of equal ones in the batch; all but the first of those get 0 and a random anchor."""
    anchor, content, doc_id, first, last, place = columns
    order = np.lexsort((first, doc_id, content, anchor))
    anchor, content = anchor[order].copy(), content[order]
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    at = np.flatnonzero(opens)
    copies = np.zeros(len(order), dtype=np.int32)
    copies[at] = np.diff(np.append(at, len(order)))
    later = np.flatnonzero(~opens)
    anchor[later] = mix((doc_id[order[later]] ^ (first[order[later]].astype(np.int64) << 40)).view(np.uint64)).view(np.int64)
    return [anchor, content, *(c[order] for c in (doc_id, first, last, place)), copies]


def recurring_stretches(
    docs: DataFrame,
    symbols: Callable[[Block], tuple[np.ndarray, np.ndarray]],
    window: int,
    gram: int,
    crowd: int = CROWD,
) -> DataFrame:
    """Stretches of `docs` (doc_id, text) whose anchor occurs at least twice.

    Columns: anchor (hash), doc_id, first, last (window starts within the text),
    place (of the anchor), earlier: whether an equal stretch comes before,
    copied: whether there is an equal stretch at all, varied: whether the
    anchor also occurs within other stretches, for the first of equal ones, and
    crowded: whether there are more than `crowd` such stretches.

    Equal stretches are combined in each batch before the shuffle, so a passage
    that many documents share sends a row for each batch and not for each copy.
    """
    names = ["anchor", "content", "doc_id", "first", "last", "place", "copies"]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            found = []
            for block in blocks(batch.column("text")):
                text, anchor, content, *places = window_runs(*symbols(block), window, gram)
                found.append([anchor, content, ids[block.row + text], *places])
            if found and sum(len(x[0]) for x in found):
                columns = _combined([np.concatenate(c) for c in zip(*found, strict=True)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    anchor, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    return (
        docs.select("doc_id", "text")
        .mapInArrow(stretches, STRETCHES)
        .repartition("anchor")
        .withColumn("rank", F.row_number().over(equal.orderBy("doc_id", "first")))
        .withColumn("equal", F.sum("copies").over(equal))
        .withColumn("low", F.min("content").over(anchor))
        .withColumn("high", F.max("content").over(anchor))
        .withColumn("earlier", F.expr("copies = 0 OR rank > 1"))
        .withColumn("copied", F.expr("copies = 0 OR equal > 1"))
        .withColumn("varied", F.expr("copies > 0 AND rank = 1 AND low <> high"))
        .withColumn("stretches", F.sum(F.expr("int(copies > 0 AND rank = 1)")).over(anchor))
        .withColumn("crowded", F.expr(f"varied AND stretches > {crowd}"))
        .filter("copied OR varied")
        .select("anchor", "doc_id", "first", "last", "place", "earlier", "copied", "varied", "crowded")
    )


def equal_windows(windows: list[np.ndarray], every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first of each set of equal windows, and of the repeats; with `every` the first of several is one too.

    `windows` are two hashes, doc_id and first. The first window has the smallest doc_id and start.
    """
    order = np.lexsort(windows[::-1])
    one, two = (h[order] for h in windows[:2])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    alone = opens & np.append(opens[1:], True)[: len(opens)]
    return order[opens], order[~alone if every else ~opens]


def crowded_windows(
    batch: pa.RecordBatch, symbols: Callable[[Block], tuple[np.ndarray, np.ndarray]], window: int, every: bool
) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """The windows of the crowded stretches of `batch` (doc_id, text, spans), by block.

    Gives one of each set of equal windows as two hashes, doc_id and first, to be
    compared with other blocks, and doc_id and first of those that are repeats
    already. Windows spread over all tasks by hash, and one that is very common
    sends a row for each block and not for each copy.
    """
    spans = batch.column("spans")
    flat = spans.flatten()
    crowded = np.flatnonzero(flat.field("crowded").to_numpy(zero_copy_only=False))
    if not len(crowded):
        return
    sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    text = np.repeat(np.arange(len(batch)), sizes)[crowded]
    first, last = (flat.field(c).to_numpy(zero_copy_only=False)[crowded].astype(np.int64) for c in ("first", "last"))
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
    for block in blocks(batch.column("text")):
        own = np.flatnonzero((text >= block.row) & (text < block.row + len(block)))
        if not len(own):
            continue
        content, bounds = symbols(block)
        count = last[own] - first[own] + 1
        row = np.repeat(text[own], count)
        start = np.arange(len(row)) + np.repeat(first[own] - np.cumsum(count) + count, count)
        at = bounds[row - block.row] + start
        hashes = [Rolling(s).grams(window)[at].view(np.int64) for s in (content, mix(content))]
        windows = [*hashes, ids[row], start.astype(np.int32)]
        one, repeats = equal_windows(windows, every)
        yield [c[one] for c in windows], [c[repeats] for c in windows[2:]]


def key_batches(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Tables of about `size` rows from batches sorted by `key`; the rows of a key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) < size:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key)
        ends = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy()) + 1
        start = 0
        while len(later := ends[ends >= start + size]):
            yield table.slice(start, later[0] - start)
            start = int(later[0])
        held = table.slice(start).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
