"""Turn a table of documents into packed training sequences.

Stages run in order. Each takes what the one before kept, written as Parquet:
texts of unknown language go, one document of each group of near duplicates
stays, long strings that occur more than once are cut out, small sources are
repeated, and the rest is packed into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.jaccard_join import similar_documents
from ridemart.llm.language_id import UNKNOWN, fit_languages, identify_languages
from ridemart.llm.mixing import mix_sources
from ridemart.llm.packing import pack_documents
from ridemart.llm.spans import one_per_id
from ridemart.llm.suffix_dedup import remove_repeated_strings
from ridemart.sources.storage import checkpoint_root


def _apart(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """`docs` with all but the needed columns in one, where columns that an operator adds can't replace them.

    Also returns what selects the columns of `docs` again.
    """
    rest = [c for c in docs.columns if c not in needed]
    together = F.struct(*rest) if rest else F.lit(0)
    return docs.select(*needed, together.alias("rest")), [F.col(c if c in needed else f"rest.`{c}`") for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; those without any letter go.

    Texts labelled as unknown teach nothing. Without any other label there is
    nothing to learn from, and every text with a letter stays.
    """
    model = fit_languages(docs.filter(F.col("lang") != UNKNOWN))
    if model is None:
        return docs.filter(F.col("text").rlike("\\p{L}"))
    rows, columns = _apart(docs, "text")
    return identify_languages(rows, model).filter(F.col("lang_pred") != UNKNOWN).select(*columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Repeated rows become one, so each doc_id is unique from here on. Rows without a doc_id stay.
    """
    named = docs.filter("doc_id IS NOT NULL")
    first = similar_documents(named).filter("doc_id = component_id").select("doc_id")
    kept = one_per_id(docs).join(first, "doc_id", "left_semi").select(*docs.columns)
    return kept.unionByName(docs.filter("doc_id IS NULL"))


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, less the strings of 200 bytes that occur more than once; rows without a doc_id stay whole."""
    kept = remove_repeated_strings(docs.filter("doc_id IS NOT NULL"), length=200, as_text=True).select("doc_id", F.col("kept").alias("text"))
    rest = docs.drop("text").join(kept, "doc_id")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    rows, columns = _apart(docs, "doc_id", "text", "source")
    return mix_sources(rows, most_repeats=2.0).select(*columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of text in sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_repeated_strings),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each stage's table stays in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
