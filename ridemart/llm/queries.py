"""The corpus operators applied to a folder of corpus tables.

Each function takes a session and the folder that holds documents.parquet,
embeddings.parquet and labels.parquet, and covers whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.clustering import cluster_vectors
from ridemart.llm.embedding_links import link_embeddings
from ridemart.llm.filter_audit import audit_filters, judge_documents
from ridemart.llm.grading import fit_grades, grade_documents
from ridemart.llm.imatch import compare_with_edits
from ridemart.llm.jaccard_join import similar_documents
from ridemart.llm.language_id import fit_languages, identify_languages
from ridemart.llm.licenses import license_notices
from ridemart.llm.mixing import mix_sources
from ridemart.llm.packing import pack_documents
from ridemart.llm.repeated_phrases import remove_repeated_phrases
from ridemart.llm.suffix_dedup import remove_repeated_strings


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words kept of each document once phrases of 20 words seen earlier are gone."""
    out = remove_repeated_phrases(_table(spark, folder, "documents"), window=20)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes kept of each document once strings of 200 bytes found elsewhere are gone."""
    out = remove_repeated_strings(_table(spark, folder, "documents"), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document: five-word shingles, Jaccard similarity 0.8."""
    return similar_documents(_table(spark, folder, "documents"), words=5, percent=80)


def imatch_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of each document and of a copy whose second half was replaced."""
    return compare_with_edits(_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of every document once small sources are repeated up to four times."""
    out = mix_sources(_table(spark, folder, "documents"), most_repeats=4.0)
    return out.select("doc_id", "source", "tokens", "pass", "place")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1024."""
    return pack_documents(_table(spark, folder, "documents"), capacity=1024)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(_table(spark, folder, "documents"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a known one."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of at least 0.98."""
    return link_embeddings(_table(spark, folder, "embeddings"), limit=0.98)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document: 0 for toxic, 1 for poor, 2 for good text, learned from the labels."""
    docs = _table(spark, folder, "documents")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    labels = _table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return grade_documents(docs, fit_grades(docs.select("doc_id", "text").join(labels, "doc_id")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes in every order of them, per language, and what it costs in good and toxic texts."""
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(*(F.bool_or(c).alias(m) for m, c in marks.items()))
    judged = judge_documents(_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return audit_filters(judged.withColumn("part", F.coalesce("lang", F.lit(""))), "ABCDE", list(marks))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding after three rounds of k-means with 16 centroids, and how tight the clusters are."""
    found, centroids = cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3, dimensions=64, scale=64)
    found = found.checkpoint()
    rows = [(k, ",".join(map(str, c))) for k, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(rows, "cluster int, components string")
    tight = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = tight.agg(F.sum("cluster_inertia")).first()[0]
    each = tight.join(names, "cluster").withColumn("inertia", F.lit(total).cast("long"))
    return found.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
