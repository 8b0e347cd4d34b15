"""Removing marked windows from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_per_id(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that have a doc_id, each id once.

    Repeated rows become one. Two different texts with one id can't be told
    apart later, so they are an error and not a silent loss.
    """
    order = Window.partitionBy("doc_id").orderBy("text_hash")
    # doc_id stays a column of its own, so that later joins on it need no new shuffle.
    rest = F.struct(*(c for c in docs.columns if c != "doc_id")).alias("rest")
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", rest, F.xxhash64("text").alias("text_hash"))
    rows = rows.withColumn("hash_before", F.lag("text_hash").over(order))
    clash = F.raise_error(F.concat(F.lit("different texts have the doc_id "), F.col("doc_id").cast("string")))
    first = F.when(F.col("hash_before").isNull(), True).when(F.col("hash_before") == F.col("text_hash"), False)
    return rows.filter(first.otherwise(clash.cast("boolean"))).select(
        *(F.col(c if c == "doc_id" else f"rest.`{c}`") for c in docs.columns)
    )


def with_spans(docs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Every document with its `rows` as a list, null without any; the length of its text bounds the list.

    All documents stay, so that Spark shuffles the texts once for all such joins of a query.
    """
    spans = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left")


def union_of(first: np.ndarray, last: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal ranges [start, end) covered by the windows that start in first..last."""
    if not len(first):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.argsort(first, kind="stable")
    start, end = first[order].astype(np.int64), last[order].astype(np.int64) + window
    reach = np.maximum.accumulate(end)
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = start[1:] > reach[:-1]
    at = np.flatnonzero(opens)
    return start[at], reach[np.append(at[1:], len(start)) - 1]


def starts_of(spans: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(spans.field(c).to_numpy(zero_copy_only=False) for c in ("first", "last"))


def marked_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, pa.StructArray]]:
    """Id, text and spans of the documents that have any."""
    for batch in batches:
        spans = batch.column("spans")
        for i in np.flatnonzero(spans.is_valid()):
            yield batch.column("doc_id")[i].as_py(), batch.column("text")[i].as_py().encode(), spans[i].values


def in_batches(
    rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], kinds: dict[str, pa.DataType], size: int = 5000
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn a generator of rows into one of Arrow batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = rows_of(batches)
        while part := list(islice(rows, size)):
            columns = [pa.array(c, t) for c, t in zip(zip(*part, strict=True), kinds.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, list(kinds))

    return run


def rewrite_documents(
    docs: DataFrame,
    windows_of: Callable[[DataFrame, int], DataFrame],
    window: int,
    rewrite: Callable[[bytes, np.ndarray, np.ndarray], tuple],
    fields: dict[str, pa.DataType],
    schema: str,
) -> DataFrame:
    """Apply `rewrite(text, starts, ends)` to every document; nothing is marked where the ranges are empty.

    `windows_of(documents, window)` gives doc_id, first and last: runs of window
    starts to remove. It sees each doc_id once and no row without one; those
    rows have no marks.
    """
    nothing = np.zeros(0, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            flat = spans.flatten()
            first = flat.field("first").to_numpy(zero_copy_only=False)
            last = flat.field("last").to_numpy(zero_copy_only=False)
            sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            ends = np.cumsum(sizes)
            out = []
            for i, text in enumerate(batch.column("text")):
                raw = (text.as_py() or "").encode()
                marked = nothing, nothing
                if sizes[i]:
                    own = slice(ends[i] - sizes[i], ends[i])
                    marked = union_of(first[own], last[own], window)
                out.append(rewrite(raw, *marked))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), fields.values(), strict=True)]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *fields])

    unique = one_per_id(docs.select("doc_id", "text"))
    rows = with_spans(unique, windows_of(unique, window), "first", "last")
    unnamed = docs.filter("doc_id IS NULL").select("doc_id", "text")
    return rows.unionByName(unnamed, allowMissingColumns=True).mapInArrow(run, f"doc_id long, {schema}")
