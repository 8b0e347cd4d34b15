"""Pack tokenised documents into sequences of a fixed length.

Best fit in bulk: pieces and gaps are sorted by length, and all pieces of one
length, the longest first, are matched at once to the smallest gaps that hold
them. Pieces of a length are alike, so their rank decides which gets which gap;
then gaps shrink and the next length follows. Lengths are bounded by the
sequence, so the whole matching is a short table however many documents there
are; ranks are counted and looked up in parallel.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.spans import in_batches
from ridemart.sources.storage import ensure_checkpoint_dir

#: How the vocabulary splits texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 2
PIECE = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
}
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): runs of pieces in runs of sequences."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened, placed = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            if gap == capacity:
                fresh = -(-left // (capacity // length))
                gaps[gap].append((opened, fresh))
                opened += fresh
            first, many = gaps[gap].pop()
            taken = min(many, left)
            if many > taken:
                gaps[gap].append((first + taken, many - taken))
            placed.append((length, rank, first, capacity - gap))
            if gap > length:
                gaps[gap - length].append((first, taken))
            rank, left = rank + taken, left - taken
    return np.array(placed, dtype=np.int64).reshape(-1, 4)


def tokenised_pieces(docs: DataFrame, capacity: int, ranks_file: str) -> DataFrame:
    """Each document's tokens and an end mark, cut into pieces of `capacity`; the first may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = tokenizer(ranks_file)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                piece = 0
                while start < len(ids):
                    yield doc_id.as_py(), piece, start, end - start, zlib.crc32(ids[start:end].tobytes())
                    piece, start, end = piece + 1, end, end + capacity

    return docs.select("doc_id", "text").mapInArrow(in_batches(cut, PIECE), PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame, capacity: int = 1024, ranks_file: str | None = None, pieces_per_block: int = 20_000
) -> DataFrame:
    """Assign every piece of every document to a sequence of at most `capacity` tokens.

    `docs` has doc_id and text; repeated rows are packed as often as they occur,
    and a null text is empty, which leaves its end mark. `ranks_file` is a
    byte-level vocabulary with its ranks, by default byte_bpe_50k.tiktoken in
    the folder TOKENIZER_DIR. Returns doc_id, piece, start (tokens of the
    document before it), length, ids_crc32, sequence_id and offset.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenised_pieces(docs, capacity, ranks_file).checkpoint()
    blocks = pieces.count() // pieces_per_block + 1
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    sizes = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    rows = max(counts.values(), default=0) + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(plan[:, 0] * rows + plan[:, 1], length * rows + rank, side="right") - 1
            sequence = plan[at, 2] + rank - plan[at, 1]
            columns = [*(batch.column(c) for c in PIECE), pa.array(sequence), pa.array(plan[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*PIECE, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = pieces.join(starts, ["length", "block"]).withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    return ranked.select(*PIECE, "rank").mapInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
