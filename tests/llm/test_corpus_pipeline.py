"""Stages of the corpus pipeline on small made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], DOCUMENT)


def test_unlabelled_texts_with_a_letter_stay(spark):
    docs = documents(spark, [(1, "Some words"), (2, "été"), (3, "12 34"), (4, ""), (5, None)])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def after_duplicates_and_strings(spark, rows):
    docs = corpus_pipeline.one_of_each_group(spark, documents(spark, rows), "")
    return sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.without_repeated_strings(spark, docs, "").collect())


def test_repeated_rows_keep_their_text_once(spark):
    texts = [(k, " ".join(f"w{k}x{n}" for n in range(80))) for k in (1, 2)]
    assert after_duplicates_and_strings(spark, [*texts, texts[0], texts[0]]) == texts


def test_rows_without_an_id_stay_whole(spark):
    text = " ".join(f"w{n}" for n in range(80))
    assert after_duplicates_and_strings(spark, [(1, text), (None, text), (None, text)]) == [(0, text), (0, text), (1, text)]


CLASHES = ("text_hash", "hash_before", "row", "rest", "tokens", "pass", "place", "lang_pred", "score", "document", "draw", "spans")


def test_all_stages_keep_other_columns_and_languages(spark, tmp_path):
    """Made-up documents with columns named like those that stages add, and without n_chars."""
    words = {"en": "the house and its garden", "de": "das Haus und der Garten", "und": "qwrt zxcv plkj mnbv"}
    texts = [(lang, " ".join(f"{text} {k}x{n}" for n in range(30))) for lang, text in words.items() for k in range(12)]
    rows = [(k, text, lang, "web" if k % 3 else "books") for k, (lang, text) in enumerate(texts)]
    rows += [(900, texts[0][1], "en", "web"), (901, "12 34", "de", "web"), (902, None, "und", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHES})
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, "")
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        for r in docs.collect():
            assert all(r[c] == f"{c}{r.doc_id}" for c in CLASHES)
        assert {r.doc_id for r in docs.collect()} == set(range(36)) | ({900} if number == 0 else set())
    placed = corpus_pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in placed} == set(range(36)) and max(r.offset + r.length for r in placed) <= 1024


def test_run_applies_every_stage(spark, tmp_path):
    docs = documents(spark, [(k, f"Document {k} has words of its own: {' '.join(f'w{k}x{n}' for n in range(40))}") for k in range(20)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(20))
