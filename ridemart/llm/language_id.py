"""Identify the language of texts in two steps, family first.

Texts become frequencies of hashed byte trigrams. Linear support vector machines
of one class against one other tell language families apart, and then the
languages of the chosen family, which are the ones easily confused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.llm.rolling import Block, Rolling, blocks

#: Families of languages by code; a language that isn't listed is a family of its own.
FAMILIES = {
    "en": "germanic",
    "de": "germanic",
    "nl": "germanic",
    "sv": "germanic",
    "fr": "romance",
    "es": "romance",
    "it": "romance",
    "pt": "romance",
}
UNKNOWN = "und"
FEATURES = 4096
#: Texts whose frequencies are held at once.
TEXTS = 500
GRAM = 3


def trigram_frequencies(block: Block) -> np.ndarray:
    """A row for each text: roots of its counts of hashed trigrams, scaled to length one."""
    symbols, sizes = block.byte_symbols(), np.diff(block.bounds)
    counts = np.zeros(len(block) * FEATURES)
    if len(symbols) >= GRAM:
        slots = (Rolling(symbols).grams(GRAM) & np.uint64(FEATURES - 1)).astype(np.int64)
        text = np.repeat(np.arange(len(block)), sizes)
        whole = text[: len(slots)] == text[GRAM - 1 :]
        counts = np.bincount((text[: len(slots)] * FEATURES + slots)[whole], minlength=len(counts)).astype(float)
    rows = np.sqrt(counts.reshape(-1, FEATURES)).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def support_vector_machine(rows: np.ndarray, side: np.ndarray, cost: float = 30.0, steps: int = 200) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss; `side` is 1 or -1, both sides count alike."""
    share = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    rate = 1 / (1 + 2 * cost)
    for step in range(steps):
        slack = np.maximum(0, 1 - side * (rows @ ahead)) * side * share
        new = ahead - rate * (ahead - 2 * cost * (slack @ rows))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


@dataclass
class Machines:
    """One-versus-one machines between classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Machines:
        classes = sorted(set(labels.tolist()))
        weights = []
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            weights.append(support_vector_machine(rows[own], np.where(labels[own] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(weights, dtype=np.float32).reshape(-1, rows.shape[1]))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most votes, and its mean certainty over its machines."""
        votes = np.zeros((len(rows), len(self.classes)))
        for (a, b), weights in zip(combinations(range(len(self.classes)), 2), self.weights, strict=True):
            certain = 1 / (1 + np.exp(-4 * np.clip(rows @ weights, -10, 10)))
            votes[:, a] += certain
            votes[:, b] += 1 - certain
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(rows)), best] / (len(self.classes) - 1) if len(self.classes) > 1 else np.ones(len(rows))


@dataclass
class LanguageModel:
    families: Machines
    languages: dict[str, Machines]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(rows)
        language = np.full(len(rows), UNKNOWN, dtype=object)
        for k, name in enumerate(self.families.classes):
            if (own := np.flatnonzero(family == k)).size:
                best, certain = self.languages[name].predict(rows[own])
                language[own] = np.array(self.languages[name].classes, dtype=object)[best]
                score[own] *= certain
        return language, score


def fit_languages(labelled: DataFrame, families: dict[str, str] = FAMILIES, per_language: int = 1000) -> LanguageModel | None:
    """Learn from `labelled` (doc_id, text, lang): at most `per_language` texts of each language, drawn by hash.

    A language's texts are first thinned to about twice as many as are drawn, where
    they are read, so that only these move and are put in order.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), most=TEXTS):
                rows = [row.astype(np.float16).tobytes() for row in trigram_frequencies(block)]
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(block.row, len(block)), pa.array(rows)], ["lang", "row"])

    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    shares = [(lang, min(1.0, (2.0 * per_language + 100) / n)) for lang, n in counts.items()]
    if not shares:
        return None
    shares = labelled.sparkSession.createDataFrame(shares, "lang string, share double")
    place = F.xxhash64("doc_id")
    near = known.join(F.broadcast(shares), "lang").filter(F.pmod(place, F.lit(1 << 30)) < F.col("share") * (1 << 30))
    draw = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    drawn = near.withColumn("draw", draw).filter(F.col("draw") <= per_language)
    sample = drawn.select("text", "lang").mapInArrow(features, "lang string, row binary").collect()
    rows = np.frombuffer(b"".join(r.row for r in sample), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    labels = np.array([r.lang for r in sample], dtype=object)
    family = np.array([families.get(x, x) for x in labels], dtype=object)
    return LanguageModel(
        Machines.fit(rows, family), {f: Machines.fit(rows[family == f], labels[family == f]) for f in set(family)}
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), from the column text alone.

    A text that is null or has no letter is `und` with score 0, and so is every
    text if nothing could be learned. Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), most=TEXTS):
                part = batch.slice(block.row, len(block))
                language, score = np.full(len(part), UNKNOWN, dtype=object), np.zeros(len(part))
                known = np.flatnonzero(part.column("letters").to_numpy(zero_copy_only=False))
                if model and len(known):
                    language[known], score[known] = (x[known] for x in model.predict(trigram_frequencies(block)))
                out = [part.column("document"), pa.array(language, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(out, ["document", "lang_pred", "score"])

    rows = docs.select(
        F.struct(*kept).alias("document"), "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters")
    )
    kind = f"document {rows.schema['document'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, kind).select("document.*", "lang_pred", "score")
