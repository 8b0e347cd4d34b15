"""I-Match fingerprints of documents.

A lexicon keeps the terms within a band of inverse document frequency: frequent
terms say little and rare ones are often noise. It is dealt at random into
subsets, and the distinct terms that a text has of each subset are hashed
together. An exclusive-or of term hashes gives the same value for any order, so
terms need no sorting. Texts that differ in a few terms still agree on the other
subsets. A long text has many terms of a large subset, and any edit changes one of
them, so there are subsets of several sizes: the small ones have few terms of long
texts, the large ones some terms of short texts. All of it is built-in Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAKS = "[\\x20\\x09-\\x0D]+"
#: Subsets of each size, and the parts into which the lexicon is dealt for each size: a subset is one part.
SUBSETS = 32
PARTS = (32, 256, 2048, 16384)
FEW = 5
#: Most ranges of ids, which bounds what the driver holds of them.
RANGES = 10_000


def _terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), WORD_BREAKS)), "")


def lexicon(docs: DataFrame, rarest: float, commonest: float) -> DataFrame:
    """(term, part0.., code) of the terms that a share of rarest..commonest of all documents has.

    The upper bound is a share and FEW documents more, since a share of a small
    table can be less than one document. A term has a part for each size of subset;
    only the first SUBSETS parts are used.
    A document has few distinct terms on average, m say, so the lexicon has at
    most m / rarest of them however many documents there are.
    """
    total = docs.count()
    counts = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    part = [F.pmod(F.xxhash64("term", F.lit(parts)), F.lit(parts)).cast("int") for parts in PARTS]
    return counts.filter(F.col("n").between(rarest * total, commonest * total + FEW)).select(
        "term", *(p.alias(f"part{k}") for k, p in enumerate(part)), F.hash("term").alias("code")
    )


def fingerprints(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, version, codes): a hash for each subset; 0 where a text has no term of it.

    `texts` has doc_id, version and text. Texts without any term of the lexicon have no row.
    """
    found = texts.select("doc_id", "version", F.explode(_terms(F.col("text"))).alias("term"))
    codes = [
        F.expr(f"coalesce(bit_xor(code) FILTER (WHERE part{size} = {k}), 0)") for size in range(len(PARTS)) for k in range(SUBSETS)
    ]
    return found.join(F.broadcast(terms), "term").groupBy("doc_id", "version").agg(F.array(*codes).alias("codes"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets of which either text has a term; 1 if neither has any."""
    some = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x != 0) | (y != 0)), lambda z: z))
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: (x == y) & (x != 0)), lambda z: z))
    return F.when(some > 0, same / some).otherwise(F.lit(1.0))


def as_text(codes: Column) -> Column:
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(F.pmod(c.cast("long"), F.lit(1 << 32))), 8, "0")), "")


def id_range(docs: DataFrame, block: int) -> Column:
    """The number of the range of about `block` documents that a doc_id falls in, however ids are spread.

    Ranges end at quantiles of the ids. Each id is looked up among a few of the ends first, then between two of them.
    """
    many = min(RANGES, docs.count() // block)
    if many < 2:
        return F.lit(0)
    cuts = docs.approxQuantile("doc_id", [k / many for k in range(1, many)], 0.25 / many)
    cuts = sorted({int(cut) for cut in cuts})
    step = math.isqrt(len(cuts)) + 1

    def reached(ends: Column) -> Column:
        return F.size(F.filter(ends, lambda end: end <= F.col("doc_id")))

    def listed(ends: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, ends))), ",").cast("array<long>")

    first = reached(listed(cuts[::step])) * step
    return F.when(first > 0, first - step + reached(F.slice(listed(cuts), first - step + 1, step))).otherwise(0)


def with_next(docs: DataFrame, block: int = 1000) -> DataFrame:
    """`docs` (doc_id, text) with next_id and next_text of the next larger doc_id; the largest gets the smallest.

    Ids are cut into ranges of about `block` documents, or more where that would
    make over RANGES ranges. Each range is sorted on
    its own and ends with a copy of the document that opens the next one. Of rows with
    one doc_id the first text in order stays.
    """
    docs = docs.select(id_range(docs, block).alias("range"), "doc_id", "text")
    opening = docs.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("opening"))
    ranges, along = docs.select("range").distinct(), Window.orderBy("range")
    following = ranges.select("range", F.coalesce(F.lead("range").over(along), F.min("range").over(Window.partitionBy())).alias("then"))
    tails = following.join(opening.withColumnRenamed("range", "then"), "then")
    tails = tails.select("range", "opening.*", F.lit(1).alias("tail"))
    order = Window.partitionBy("range").orderBy("tail", "doc_id", "text")
    rows = docs.withColumn("tail", F.lit(0)).unionByName(tails)
    repeated = (F.lag("tail").over(order) == F.col("tail")) & (F.lag("doc_id").over(order) == F.col("doc_id"))
    rows = rows.withColumn("repeated", F.coalesce(repeated, F.lit(False))).filter("NOT repeated")
    rows = rows.withColumn("next_id", F.lead("doc_id").over(order)).withColumn("next_text", F.lead("text").over(order))
    return rows.filter("tail = 0").select("doc_id", "text", "next_id", "next_text")


def compare_with_edits(docs: DataFrame, rarest: float = 0.002, commonest: float = 0.01) -> DataFrame:
    """Fingerprint every document and an edited copy, and say how like they are.

    `docs` has doc_id and text. Repeated rows count once, and rows without a doc_id
    are left out. The edit replaces the last half of the
    characters, rounded down, with the first as many of the next document.
    Returns doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited and near_next. A null text is empty. A text without a term of
    the lexicon gets a hash of the whole text for every subset.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))")
    edited = F.concat(kept, F.substring("next_text", F.lit(1), half))
    texts = with_next(docs).select("doc_id", "next_id", "text", edited.alias("edited"))
    versions = F.array(
        F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text"))
    )
    terms = lexicon(docs, rarest, commonest)
    codes = fingerprints(texts.select("doc_id", F.inline(versions)), terms).groupBy("doc_id")
    codes = codes.agg(*(F.max(F.when(F.col("version") == v, F.col("codes"))).alias(f"codes{v}") for v in (0, 1)))
    whole = {c: F.array_repeat(F.hash(c), SUBSETS * len(PARTS)) for c in ("text", "edited")}
    plain = texts.select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(v.alias(f"whole_{c}") for c, v in whole.items()),
    )
    own = plain.join(codes, "doc_id", "left").select(
        "doc_id",
        "next_id",
        "n_chars",
        "edited_sha256",
        F.coalesce("codes0", "whole_text").alias("codes"),
        F.coalesce("codes1", "whole_edited").alias("edited_codes"),
    )
    following = own.select(F.col("doc_id").alias("next_id"), F.col("codes").alias("next_codes"))
    return own.join(following, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("codes")).alias("fingerprint"),
        as_text(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
