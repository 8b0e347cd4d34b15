"""Fingerprints, mixing, packing, licences, languages, grades and embedding links."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemart.llm import embedding_links, queries
from ridemart.llm.embedding_links import link_embeddings
from ridemart.llm.grading import fit_grades, grade_documents
from ridemart.llm.imatch import compare_with_edits, id_range, with_next
from ridemart.llm.language_id import identify_languages
from ridemart.llm.licenses import TEMPLATES, license_notices
from ridemart.llm.mixing import mix_sources
from ridemart.llm.packing import best_fit, pack_documents
from tests.conftest import data_dir

ODD = "doc_id long, text string, source string, tokens string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, f"text {k} " * (k % 9), "large" if k % 3 else "small", "") for k in range(300)]
    return spark.createDataFrame([*rows, (300, None, None, None), (301, "", "large", "x")], ODD)


def test_fingerprints_follow_the_text(docs):
    texts = [(r.doc_id, r.text or "") for r in docs.orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in compare_with_edits(docs, 0.001, 0.9).collect()}
    assert len(got) == len(texts)
    known = {}
    for doc_id, text in texts:
        assert got[doc_id].n_chars == len(text)
        assert known.setdefault(text, got[doc_id].fingerprint) == got[doc_id].fingerprint
        assert 0 <= got[doc_id].near_edited <= 1 and 0 <= got[doc_id].near_next <= 1


def test_edits_of_repeated_and_unnamed_rows(spark):
    texts = {1: "one two three", 2: "Straße", 5: None, 9: "nine"}
    rows = [*texts.items(), (1, texts[1]), (1, texts[1]), (9, "nine"), (None, "lost")]
    got = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(texts)
    ids = sorted(texts)
    for k, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(k + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id].n_chars == len(text)
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_ranges_of_ids_are_even_however_ids_are_spread(spark):
    ids = [*range(3000), *range(10**6, 10**9, 10**6), 2**60, 2**60 + 1, -7]
    docs = spark.createDataFrame([(k, str(k)) for k in ids], "doc_id long, text string")
    ranges = docs.select("doc_id", id_range(docs, 50).alias("range")).orderBy("doc_id").collect()
    assert [r.range for r in ranges] == sorted(r.range for r in ranges)
    assert max(Counter(r.range for r in ranges).values()) <= 100
    ids.sort()
    got = {r.doc_id: (r.next_id, r.next_text) for r in with_next(docs, 50).collect()}
    assert got == {k: (n, str(n)) for k, n in zip(ids, [*ids[1:], ids[0]], strict=True)}


@pytest.mark.parametrize(("documents", "words"), [(60, 40), (400, 6000)])
def test_edited_texts_stay_near_whatever_their_length(spark, documents, words):
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{n}" for n in draw.integers(0, words * documents // 3, words)) for _ in range(documents)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = compare_with_edits(docs).collect()
    assert sum(r.near_edited > 0 for r in rows) >= 0.95 * documents
    assert np.mean([r.near_edited for r in rows]) > 3 * np.mean([r.near_next for r in rows])


def test_mixing_reads_all_and_repeats_small_sources_within_the_limit(docs):
    rows = mix_sources(docs, most_repeats=1.5, block=10).collect()
    assert {r.doc_id for r in rows} == set(range(302))
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    words = defaultdict(int)
    for r in rows:
        words[r.source] += r.tokens
    once = {r.source: r.n for r in mix_sources(docs, 1.0).groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    assert words["large"] == once["large"]
    assert 1.4 * once["small"] <= words["small"] <= 1.5 * once["small"] + 27


def test_packing_fills_sequences_without_gaps(docs):
    rows = pack_documents(docs.union(docs), capacity=16, pieces_per_block=7).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 16
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 16 + 1


def test_best_fit_takes_the_smallest_gap():
    plan = {(length, offset): first for length, _, first, offset in best_fit({6: 1, 5: 1, 4: 1, 3: 1}, 10).tolist()}
    assert plan[6, 0] == plan[4, 6] and plan[5, 0] == plan[3, 5]


def test_licence_notices_are_found_anywhere(spark):
    rows = [(1, "Some text. released under the  MIT license! More."), (2, "a license to drive"), (3, None), (4, "")]
    got = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.dice, r.first_word) for r in got] == [(1, "MIT", 1.0, 2)]


def test_licence_texts_and_headers_are_told_apart(spark):
    header = """/* Copyright (C) 2020 Somebody
     * This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation, either version {} of the License, or
     * (at your option) any later version. */ int main() {{ return 0; }}"""
    grant = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files, to deal in the Software without restriction, including
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so"""
    whole = {name: texts[-1] for name, texts in TEMPLATES.items() if isinstance(texts, tuple)}
    texts = [("GPL-2.0", header.format(2)), ("GPL-3.0", header.format(3)), ("MIT", grant)]
    texts += [(name, f"Copyright 2020 Somebody {text} And some more words.") for name, text in whole.items()]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_notices(docs).collect())
    assert got == [(k, name) for k, (name, _) in enumerate(texts)]


def test_languages_of_held_out_documents(spark):
    source = data_dir("odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "lang")
    rows = queries.language_predictions(spark, source).join(docs, "doc_id").collect()
    assert all(r.lang_pred == "und" for r in rows if not any(c.isalpha() for c in r.text or ""))
    held = [r.lang_pred == r.lang for r in rows if r.held_out and r.lang and r.text]
    assert sum(held) >= 0.97 * len(held)
    assert {r.lang_pred for r in identify_languages(docs.limit(3), None).collect()} == {"und"}


def test_grades_of_held_out_documents(spark):
    source = data_dir("sf0.1")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    labels = spark.read.parquet(f"{source}/labels.parquet").select("doc_id", grade.alias("grade"))
    graded = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    out = grade_documents(graded, fit_grades(graded.filter(~held))).join(labels, "doc_id").filter(held)
    kept = Counter((r.grade, r.kept) for r in out.collect())
    share = {g: kept[g, True] / (kept[g, True] + kept[g, False]) for g in range(3)}
    assert share[0] <= 0.15 and share[1] <= 0.15 and share[2] >= 0.95


@pytest.mark.parametrize("across", [False, True])
def test_strips_of_a_cell_give_the_same_links(monkeypatch, across):
    draw = np.random.default_rng(2)
    unit = draw.normal(size=(8, 16))[draw.integers(0, 8, 70)] + 0.3 * draw.normal(size=(70, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, part, copies = embedding_links.buckets(unit), draw.integers(0, 2, 70), draw.integers(1, 5, 70)
    # Links of pairs that have a bucket of the first table in common belong to that one.
    bucket = codes[0, 2]
    first = np.array([[min({*a} & {*b}, default=bucket) >= bucket for b in codes.tolist()] for a in codes.tolist()])
    near = (unit @ unit.T >= 0.8) & ~np.eye(70, dtype=bool)
    linked = near & first
    assert 0 < linked.sum() < near.sum()
    if across:
        linked &= part[:, None] != part
    for strip in (3, 500):
        monkeypatch.setattr(embedding_links, "STRIP", strip)
        got = embedding_links.links_in_cell(unit, codes, bucket, part, across, 0.8)
        assert (got == linked).all()
        links, group = embedding_links.links_and_groups(got, copies)
        assert (links == linked @ copies).all()
        assert (group <= np.where(linked, group, 70).min(axis=1)).all() and (group[group] == group).all()


@pytest.mark.parametrize("cell", [4000, 5])
def test_embedding_links_against_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_links, "CELL", cell)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 64))
    near = base[draw.integers(0, 30, 400)] + 0.08 * draw.normal(size=(400, 64))
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate([*near, *near[:20]])]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, near[0].tolist(), None), (904, [None] * 64, 1)]
    got = {r.vec_id: r for r in link_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([got[k].n_links for k in range(len(rows))])
    assert (found == linked.sum(axis=1)).all() and found.any()
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(axis=1))
    assert [got[k].component_id for k in range(len(rows))] == component.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in range(900, 905))
