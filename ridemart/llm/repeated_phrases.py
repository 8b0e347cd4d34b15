"""Remove phrases that already occurred earlier in the corpus.

A phrase is a window of consecutive words. Recurring passages are confirmed in
two steps. Hashes first find the stretches of text that can recur at all; whole
stretches that are equal are settled at once, so thousands of copies cost one
row each. Stretches that share an anchor within different surroundings go to the
shard of that anchor, or are compared window by window if they are too many. A shard counts its phrases word by word, compiles the
recurring ones into an Aho-Corasick automaton and streams its stretches through
it, which locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridemart.llm.recurrence import CROWD, crowded_windows, equal_windows, key_batches, recurring_stretches, word_symbols
from ridemart.llm.spans import in_batches, marked_documents, rewrite_documents, starts_of, union_of, with_spans

ANCHOR_WORDS = 7
SHARD_STRETCHES = 2000
RUN = {"doc_id": pa.int64(), "first": pa.int32(), "last": pa.int32()}
STRETCH = {"anchor": pa.int64(), **RUN, "words": pa.binary(), "check": pa.int64()}


def later_occurrences(stretches: list[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """Runs (doc_id, first, last) of windows whose words start earlier in one of `stretches`.

    `stretches` are (doc_id, index of the first word, words joined by blanks).
    """
    ids: dict[bytes, int] = {}
    stretches = sorted(stretches)
    coded = [tuple([ids.setdefault(w, len(ids)) for w in words.split()]) for _, _, words in stretches]
    seen: dict[tuple[int, ...], int] = {}
    origins: list[tuple[int, int]] = []
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for (doc_id, first, _), words in zip(stretches, coded, strict=True):
        for at in range(len(words) - window + 1):
            phrase = words[at : at + window]
            known = seen.setdefault(phrase, len(origins))
            if known == len(origins):
                origins.append((doc_id, first + at))
            else:
                automaton.add_word(phrase, known)
    if not len(automaton):
        return
    automaton.make_automaton()
    for (doc_id, first, _), words in zip(stretches, coded, strict=True):
        run = None
        for end, phrase in automaton.iter(words):
            start = first + end - window + 1
            if origins[phrase] == (doc_id, start):
                continue
            if run and run[1] == start - 1:
                run[1] = start
            else:
                if run:
                    yield doc_id, *run
                run = [start, start]
        if run:
            yield doc_id, *run


def repeated_windows(docs: DataFrame, window: int, crowd: int = CROWD) -> DataFrame:
    """(doc_id, first, last): runs of windows whose words also start earlier in `docs`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text, marked in marked_documents(batches):
            words = text.split()
            settled = marked.filter(marked.field("earlier"))
            for first, end in zip(*union_of(*starts_of(settled), 1), strict=True):
                yield doc_id, doc_id, first, end - 1, None, None
            for s in marked.filter(marked.field("varied")).to_pylist():
                if not s["crowded"]:
                    yield s["anchor"], doc_id, s["first"], s["last"], b" ".join(words[s["first"] : s["last"] + window]), None

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from in_batches(cut, STRETCH)(iter([batch]))
            for (key, check, doc_id, first), (again, at) in crowded_windows(batch, word_symbols, window, every=False):
                for columns in ((key, doc_id, first, first, None, check), (again, again, at, at, None, None)):
                    parts = [pa.nulls(len(columns[0]), t) if c is None else pa.array(c, t) for c, t in zip(columns, STRETCH.values(), strict=True)]
                    yield pa.RecordBatch.from_arrays(parts, list(STRETCH))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in key_batches(batches, "anchor", SHARD_STRETCHES):
            single = shard.filter(pc.is_valid(shard.column("check")))
            windows = [single.column(c).to_numpy() for c in ("anchor", "check", "doc_id", "first")]
            for k in equal_windows(windows, every=False)[1].tolist():
                yield int(windows[2][k]), int(windows[3][k]), int(windows[3][k])
            shard = shard.filter(pc.is_null(shard.column("check")))
            rows = zip(*(shard.column(c).to_pylist() for c in ("doc_id", "first", "last", "words")), strict=True)
            open_ = []
            for doc_id, first, last, words in rows:
                if words is None:
                    yield doc_id, first, last
                else:
                    open_.append((doc_id, first, words))
            yield from later_occurrences(open_, window)

    found = recurring_stretches(docs, word_symbols, window, min(ANCHOR_WORDS, window), crowd)
    return (
        with_spans(docs, found, "anchor", "first", "last", "earlier", "varied", "crowded")
        .mapInArrow(cut_all, "anchor long, doc_id long, first int, last int, words binary, check long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(in_batches(locate, RUN), "doc_id long, first int, last int")
    )


def remove_repeated_phrases(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word covered by a window of `window` words that occurred before.

    `docs` has doc_id and text; further columns are ignored. Repeated rows count
    as one and give one row; different texts with one doc_id are an error. Rows
    without a doc_id lose nothing and are not compared with others. "Before"
    means in a document with a smaller doc_id, or earlier in the same one, and
    is judged on the texts as given. Words are runs of anything but blanks, tabs
    and line ends, compared unchanged. Returns doc_id, n_words, n_removed and
    kept, the words left joined by one blank. A null or empty text, or one with
    fewer words than a window, loses nothing; an empty table gives no rows.
    """

    def rewrite(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
        words = raw.split()
        kept, at = [], 0
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            kept += words[at:start]
            at = end
        kept += words[at:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode()

    return rewrite_documents(
        docs,
        repeated_windows,
        window,
        rewrite,
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()},
        "n_words long, n_removed long, kept string",
    )
