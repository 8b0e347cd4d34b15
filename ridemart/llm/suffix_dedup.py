"""Remove every copy of long byte strings that occur more than once.

Only suffixes that start at anchors are kept from the texts (see
`recurrence`): a string can recur only if its anchor does, so unique anchors go
away first, and equal stretches are settled by counting. The suffixes left are
range-partitioned by their leading bytes, with splitters that Spark samples.
Each bucket sorts the windows around its anchors by multikey quicksort; windows
that are equal over their whole length end up side by side. Suffixes with the
same leading bytes never span a boundary, as the splitters are whole leads.
Anchors with too many surroundings for one bucket are compared by hashes of
their windows instead, which spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridemart.llm.recurrence import CROWD, byte_symbols, crowded_windows, equal_windows, key_batches, recurring_stretches
from ridemart.llm.rolling import blocks
from ridemart.llm.spans import in_batches, marked_documents, rewrite_documents, starts_of, union_of, with_spans

LEAD_BYTES = 50
BUCKET_SUFFIXES = 5000
SUFFIX = {
    "lead": pa.binary(),
    "place": pa.int32(),
    "doc_id": pa.int64(),
    "first": pa.int32(),
    "last": pa.int32(),
    "context": pa.binary(),
    "check": pa.int64(),
}


def _tokens(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16 - len(data) % 8, dtype=np.uint8)])
    tokens = np.empty(len(padded) - 8, dtype=np.uint64)
    for k in range(8):
        tokens[k::8] = padded[k : k + len(tokens)].view(">u8")
    return tokens


def _opens(ranges: np.ndarray) -> np.ndarray:
    """Where a new range begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(ranges)), dtype=bool), ranges[1:] != ranges[:-1])))


def recurring_suffixes(data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of `starts` begin a string of `length` bytes that another start of the same group begins too.

    Multikey quicksort over tokens of eight bytes: each round splits every open
    range of suffixes three ways around its first suffix's token. The equal part
    goes on to the next token; a range of one suffix is done.
    """
    tokens = _tokens(data)
    found = np.zeros(len(starts), dtype=bool)
    order = np.argsort(groups, kind="stable")
    ranges, depth = groups[order], np.zeros(len(starts), dtype=np.int64)
    while len(order):
        opens = _opens(ranges)
        sizes = np.diff(np.append(opens, len(order)))
        open_ = np.repeat(sizes > 1, sizes)
        found[order[open_ & (depth >= length)]] = True
        open_ &= depth < length
        order, ranges, depth = order[open_], ranges[open_], depth[open_]
        opens = _opens(ranges)
        token = tokens[starts[order] + depth]
        token >>= (np.maximum(depth + 8 - length, 0) * 8).astype(np.uint64)
        pivot = np.repeat(token[opens], np.diff(np.append(opens, len(order))))
        part = 1 + (token > pivot).astype(np.int64) - (token < pivot)
        number = np.zeros(len(order), dtype=np.int64)
        number[opens[1:]] = 1
        ranges = np.cumsum(number) * 3 + part
        depth += 8 * (part == 1)
        if (part != 1).any():
            by = np.argsort(ranges, kind="stable")
            order, ranges, depth = order[by], ranges[by], depth[by]
    return found


def recurring_windows(docs: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(doc_id, first, last): runs of starts of `length`-byte strings that start elsewhere in `docs` too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text, marked in marked_documents(batches):
            settled = marked.filter(marked.field("copied"))
            for first, end in zip(*union_of(*starts_of(settled), 1), strict=True):
                yield b"%d" % doc_id, None, doc_id, first, end - 1, None, None
            for s in marked.filter(marked.field("varied")).to_pylist():
                if not s["crowded"]:
                    lead = text[s["place"] : s["place"] + LEAD_BYTES]
                    yield lead, s["place"], doc_id, s["first"], s["last"], text[s["first"] : s["last"] + length], None

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_batches(cut, SUFFIX)(iter([batch]))
            for (key, check, doc_id, first), (again, at) in crowded_windows(batch, byte_symbols, length, every=True):
                for lead, *columns in ((key, None, doc_id, first, first, None, check), (again, None, again, at, at, None, None)):
                    lead = pa.Array.from_buffers(pa.binary(8), len(lead), [None, pa.py_buffer(lead)]).cast(pa.binary())
                    kinds = list(SUFFIX.values())[1:]
                    parts = [pa.nulls(len(lead), t) if c is None else pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays([lead, *parts], list(SUFFIX))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in key_batches(batches, "lead", BUCKET_SUFFIXES):
            single = bucket.filter(pc.is_valid(bucket.column("check"))).combine_chunks()
            if len(single):
                key = pc.dictionary_encode(single.column("lead")).combine_chunks().indices.to_numpy()
                windows = [key, *(single.column(c).to_numpy() for c in ("check", "doc_id", "first"))]
                again = single.take(pa.array(equal_windows(windows, every=True)[1]))
                yield from again.select(["doc_id", "first", "last"]).to_batches()
            bucket = bucket.filter(pc.is_null(bucket.column("check")))
            settled = pc.is_null(bucket.column("context"))
            yield from bucket.filter(settled).select(["doc_id", "first", "last"]).to_batches()
            bucket = bucket.filter(pc.invert(settled)).combine_chunks()
            if not len(bucket):
                continue
            [text] = blocks(bucket.column("context"), size=1 << 62)
            lead = pc.dictionary_encode(bucket.column("lead")).combine_chunks().indices.to_numpy().astype(np.int64)
            place, doc_id, first = (bucket.column(c).to_numpy() for c in ("place", "doc_id", "first"))
            windows = np.diff(text.bounds) - length + 1
            row = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            ahead = place[row] - first[row] - start
            found = recurring_suffixes(text.data, text.bounds[row] + start, lead[row] * length + ahead, length)
            hits = np.flatnonzero(found)
            if not len(hits):
                continue
            opens = _opens(hits - np.arange(len(hits)) + row[hits] * len(row))
            a, b = hits[opens], hits[np.append(opens[1:], len(hits)) - 1]
            runs = doc_id[row[a]], (first[row[a]] + start[a]).astype(np.int32), (first[row[a]] + start[b]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in runs], ["doc_id", "first", "last"])

    found = recurring_stretches(docs, byte_symbols, length, min(LEAD_BYTES, length), crowd)
    return (
        with_spans(docs, found, "place", "first", "last", "copied", "varied", "crowded")
        .mapInArrow(cut_all, "lead binary, place int, doc_id long, first int, last int, context binary, check long")
        .repartitionByRange("lead")
        .sortWithinPartitions("lead")
        .mapInArrow(compare, "doc_id long, first int, last int")
    )


def remove_repeated_strings(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that starts anywhere else too.

    `docs` has doc_id and text; further columns are ignored. Repeated rows count
    as one and give one row; different texts with one doc_id are an error. Rows
    without a doc_id stay whole and are not compared with others. Texts are compared as UTF-8, never across documents, and judged as given: every copy
    goes, the first one too, and overlapping strings of one text count. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed ranges) and kept, the
    bytes left; with `as_text` kept is a string without cut characters. A null
    text is empty; it and texts shorter than `length` stay whole.
    """

    def rewrite(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes | str]:
        edges = [0, *np.column_stack((starts, ends)).ravel().tolist(), len(raw)]
        kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return len(raw), len(raw) - len(kept), len(starts), kept.decode(errors="ignore") if as_text else kept

    return rewrite_documents(
        docs,
        recurring_windows,
        length,
        rewrite,
        {
            "n_bytes": pa.int64(),
            "n_removed": pa.int64(),
            "n_spans": pa.int64(),
            "kept": pa.string() if as_text else pa.binary(),
        },
        f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}",
    )
