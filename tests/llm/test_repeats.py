"""Repeats and near duplicates against brute force, on small made-up texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from ridemart.llm.jaccard_join import signatures, similar_documents
from ridemart.llm.repeated_phrases import remove_repeated_phrases, repeated_windows
from ridemart.llm.spans import union_of
from ridemart.llm.suffix_dedup import recurring_suffixes, recurring_windows, remove_repeated_strings


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with shared passages, copies, edits, repetition and odd rows."""
    draw = np.random.default_rng(seed)
    words = [f"w{k}" for k in range(400)] + ["Straße", "é", "ß"]
    text = lambda n: " ".join(draw.choice(words, n))
    passage = text(40)
    texts = [text(int(n)) for n in draw.integers(1, 120, 40)]
    texts += [f"{text(9)}\n{passage} {text(7)}" for _ in range(30)] + [texts[0]] * 5
    for base in (text(100), text(30)):
        for _ in range(12):
            parts = base.split()
            parts[int(draw.integers(len(parts)))] = "edited"
            texts.append(" ".join(parts))
    return [*texts, None, "", " \t\n", "and " * 90, "ing and " * 50, text(3000), "one", "One", "x" * 700]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i + 3, t, "made up", 0) for i, t in enumerate(made_up_texts(1))]
    return spark.createDataFrame(rows, "doc_id long, text string, anchor string, first int").repartition(5)


def test_phrases_seen_before_are_removed(docs):
    window, seen, expected = 8, set(), {}
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        words = text.encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            phrase = tuple(words[at : at + window])
            if phrase in seen:
                gone.update(range(at, at + window))
            seen.add(phrase)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected[doc_id] = len(words), len(gone), kept
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_phrases(docs, window).collect()}
    assert got == expected


def test_every_copy_of_a_long_string_is_removed(docs):
    length, texts = 60, {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    count = Counter(t[at : at + length] for t in texts.values() for at in range(len(t) - length + 1))
    expected = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if count[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        expected[doc_id] = len(text), sum(gone), len(gone.replace(b"\0", b" ").split()), kept
    rows = remove_repeated_strings(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


@pytest.mark.parametrize(("windows_of", "window"), [(repeated_windows, 8), (recurring_windows, 60)])
def test_crowded_anchors_give_the_same_windows(docs, windows_of, window):
    def covered(crowd):
        runs = defaultdict(list)
        for r in windows_of(docs, window, crowd).collect():
            runs[r.doc_id].append((r.first, r.last))
        return {i: [x.tolist() for x in union_of(*np.array(r).T, 1)] for i, r in runs.items()}

    assert covered(crowd=1) == covered(crowd=5000) != {}


@pytest.mark.parametrize("operator", [remove_repeated_phrases, remove_repeated_strings])
def test_repeated_rows_count_as_one(spark, operator):
    text = " ".join(f"w{n}" for n in range(90))
    rows = operator(spark.createDataFrame([(1, text), (1, text), (2, None), (2, None)], "doc_id long, text string"), 20)
    assert sorted((r.doc_id, r.n_removed) for r in rows.collect()) == [(1, 0), (2, 0)]


@pytest.mark.parametrize("operator", [remove_repeated_phrases, remove_repeated_strings])
def test_different_texts_with_one_id_are_an_error(spark, operator):
    docs = spark.createDataFrame([(1, "one"), (1, "two")], "doc_id long, text string")
    with pytest.raises(Exception, match="different texts have the doc_id 1"):
        operator(docs, 20).collect()


@pytest.mark.parametrize("operator", [remove_repeated_phrases, remove_repeated_strings])
def test_rows_without_an_id_lose_nothing(spark, operator):
    text = " ".join(f"w{n}" for n in range(90))
    rows = operator(spark.createDataFrame([(1, text), (None, text), (None, text)], "doc_id long, text string"), 20)
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows.collect()) == [(0, 0), (0, 0), (1, 0)]


@pytest.mark.parametrize(("slice_shingles", "signed"), [(2_000_000, 64), (300, 64), (2_000_000, None)])
def test_similar_documents_form_components(docs, slice_shingles, signed):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").replace("O", "o").lower().encode().split()
        sets[r.doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    near = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                near[a].add(b)
    for _ in sets:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 5, 80, slice_shingles, signed).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_signatures_without_a_limit_miss_no_similar_sets():
    draw = np.random.default_rng(8)
    for size in (15, 16, 21, 65, 66, 100, 401):
        common = size - size // 9
        # The hashes that only one set has come first, where they do most harm.
        own = [draw.choice(size, size - common, replace=False) for _ in range(2)]
        shared = size + np.sort(draw.choice(10**6, common, replace=False))
        sets = [np.unique(np.concatenate((x + k * 0.5, shared))) * 2 for k, x in enumerate(own)]
        hashes = np.concatenate(sets).astype(np.uint64)
        text, signed = signatures(hashes, np.array([0, len(sets[0]), len(hashes)]), 80, None)
        assert set(signed[text == 0]) & set(signed[text == 1])


def test_many_short_texts_with_one_phrase_part_at_once(spark):
    draw = np.random.default_rng(9)
    words = draw.integers(0, 10**9, (40_000, 14)).astype(str)
    words[1::100] = words[::100]
    words[1::100, 0] = "edited"
    rows = [(k, f"one phrase that all share {' '.join(w)}") for k, w in enumerate(words)]
    linked = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id <> component_id")
    assert {(r.doc_id, r.component_id) for r in linked.collect()} == set()
    closer = [(k, f"{' '.join(w)} one phrase that all share") for k, w in enumerate(words)]
    linked = similar_documents(spark.createDataFrame(closer, "doc_id long, text string")).filter("doc_id <> component_id")
    assert {(r.doc_id, r.component_id) for r in linked.collect()} == {(k + 1, k) for k in range(0, 40_000, 100)}


def test_empty_tables_give_no_rows(docs):
    for operator in (remove_repeated_phrases, remove_repeated_strings, similar_documents):
        assert operator(docs.limit(0)).count() == 0


def test_multikey_quicksort_finds_equal_suffixes():
    data = np.frombuffer(b"abcdefghijkl-abcdefghijkX-abcdefghijkl", dtype=np.uint8)
    starts = np.array([0, 13, 26])
    found = [recurring_suffixes(data, starts, np.zeros(3, dtype=np.int64), n).tolist() for n in (11, 12)]
    assert found == [[True, True, True], [True, False, True]]
