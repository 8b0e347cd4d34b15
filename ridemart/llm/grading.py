"""Grade documents with an ordinal regression on hashed words.

Grades are ordered. One set of weights, shared by all grades, gives a text a
value; ascending thresholds cut the values into grades. The chance that a grade
is above threshold k is the logistic function of value minus threshold k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.rolling import Block, blocks, mix

SLOTS = 1 << 18
PLAIN = np.array([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)], dtype=np.uint8)


def hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text's distinct words, and where each text's slots begin.

    Two more slots tell how large a share of the words is distinct and a share
    of the characters is neither letter, digit nor space, in tenths and fortieths.
    """
    lowered = block.lower()
    words = lowered.words()
    hashes = words.symbols(lowered)
    each = np.arange(len(block))
    text = np.repeat(each, np.diff(words.bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[new], text[new]
    distinct = np.bincount(text, minlength=len(block)) * 10 // np.maximum(1, np.diff(words.bounds))
    odd = np.append(0, np.cumsum((lowered.data > 32) & ~np.isin(lowered.data, PLAIN)))
    odd = np.diff(odd[block.bounds]) * 40 // np.maximum(1, np.diff(block.bounds))
    extra = mix(np.concatenate((distinct + 1, odd + 100)).astype(np.uint64))
    text = np.concatenate((text, each, each))
    slots = np.concatenate((hashes, extra)) & np.uint64(SLOTS - 1)
    order = np.argsort(text, kind="stable")
    return slots[order].astype(np.int64), np.searchsorted(text[order], np.arange(len(block) + 1))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text the chances that its grade is above each threshold."""
        value = np.add.reduceat(self.weights[slots], bounds[:-1])
        return 1 / (1 + np.exp(np.clip(self.thresholds - value[:, None], -30, 30)))


def fit_grades(graded: DataFrame, most: int = 10_000, steps: int = 400) -> GradeModel | None:
    """Learn from `graded` (doc_id, text, grade from 0 up): at most about `most` texts, drawn by hash."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                slots, bounds = hashed_words(block)
                own = [slots[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(block.row, len(block)), pa.array(own)], ["grade", "slots"])

    graded = graded.filter("grade IS NOT NULL")
    share = most / max(1, graded.count())
    drawn = graded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    sample = drawn.select("text", F.col("grade").cast("int")).mapInArrow(features, "grade int, slots binary").collect()
    if not sample:
        return None
    grade = np.array([r.grade for r in sample])
    sizes = np.array([len(r.slots) // 4 for r in sample])
    slots = np.frombuffer(b"".join(r.slots for r in sample), dtype=np.int32)
    return learned(grade, slots, np.append(0, np.cumsum(sizes)), steps)


def learned(grade: np.ndarray, slots: np.ndarray, bounds: np.ndarray, steps: int = 400, spare: float = 3e-4) -> GradeModel:
    """Adaptive gradient descent on the likelihood; `spare` keeps the weights of words that tell little at zero."""
    sizes, levels = np.diff(bounds), int(grade.max())
    higher = grade[:, None] > np.arange(levels)
    balance = 1 / np.sqrt(np.maximum(1, np.bincount(grade, minlength=levels + 1)))[grade]
    balance /= balance.sum()
    model = GradeModel(np.zeros(SLOTS), np.arange(levels) - (levels - 1) / 2)
    seen, seen_cuts = np.full(SLOTS, 1e-8), np.full(levels, 1e-8)
    for _ in range(steps):
        error = (model.above(slots, bounds) - higher) * balance[:, None]
        slope = np.bincount(slots, np.repeat(error.sum(axis=1), sizes), minlength=SLOTS)
        seen += slope**2
        rate = 0.1 / np.sqrt(seen)
        moved = model.weights - rate * slope
        model.weights = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * spare)
        cuts = -error.sum(axis=0)
        seen_cuts += cuts**2
        model.thresholds = np.sort(model.thresholds - 0.1 * cuts / np.sqrt(seen_cuts))
    return model


def grade_documents(docs: DataFrame, model: GradeModel | None, least_chance: float = 0.5) -> DataFrame:
    """(doc_id, expected_grade, top_chance, kept) of every document.

    top_chance is the chance of the highest grade; documents that reach
    `least_chance` are kept. A null text is graded like an empty one; without a
    model, as when nothing is graded, grades are null and all is kept.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                above = model.above(*hashed_words(block))
                top = above[:, -1] if above.shape[1] else np.ones(len(block))
                out = [batch.column("doc_id").slice(block.row, len(block)), pa.array(above.sum(axis=1)), pa.array(top)]
                yield pa.RecordBatch.from_arrays(out, ["doc_id", "expected_grade", "top_chance"])

    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.select("doc_id", nothing.alias("expected_grade"), nothing.alias("top_chance"), F.lit(True).alias("kept"))
    rows = docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, expected_grade double, top_chance double")
    return rows.withColumn("kept", F.col("top_chance") >= least_chance)
