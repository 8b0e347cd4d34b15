"""Corpus operators against plain Python that does the same work one text at a time."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridemart.llm.grading import fit_grades, grade_documents, hashed_words
from ridemart.llm.imatch import PARTS, SUBSETS, compare_with_edits, lexicon
from ridemart.llm.language_id import fit_languages, identify_languages, trigram_frequencies
from ridemart.llm.licenses import bigrams, license_notices
from ridemart.llm.mixing import mix_sources
from ridemart.llm.packing import pack_documents
from ridemart.llm.rolling import blocks, mix

TEXT = "doc_id long, text string"


def of_one(function, text):
    """What a function of blocks of texts gives for a single text."""
    [block] = blocks(pa.array([text]))
    return function(block)


@pytest.fixture(scope="module")
def texts():
    # Made-up words; one text is far longer than the others.
    draw = np.random.default_rng(12)
    sizes = [*draw.integers(1, 120, 150), 30_000]
    written = [" ".join(f"{'Wé' if n % 7 else '#'}{n}" for n in draw.zipf(1.3, size) % 2000) for size in sizes]
    return dict(enumerate([*written, "", None, " \t\n", "<|endoftext|> it's 日本語 🙂", written[0]]))


def test_packed_pieces_have_the_ids_of_the_tokenizer(spark, texts):
    capacity = 64
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    expected = {}
    for doc_id, text in texts.items():
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        start, end = 0, (len(ids) - 1) % capacity + 1
        for piece in range(-(-len(ids) // capacity)):
            expected[doc_id, piece] = start, end - start, zlib.crc32(np.array(ids[start:end], dtype="<u4").tobytes())
            start, end = end, end + capacity
    rows = pack_documents(spark.createDataFrame(list(texts.items()), TEXT), capacity).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    gaps = []
    for length in sorted((size for _, size, _ in expected.values()), reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        if fitting:
            gaps.remove(min(fitting))
        gaps.append((min(fitting) if fitting else capacity) - length)
    assert len({r.sequence_id for r in rows}) == len(gaps)


def test_fingerprints_hash_the_terms_of_each_subset(spark, texts):
    docs = spark.createDataFrame([(k, text or "") for k, text in texts.items()], TEXT)
    terms = {k: set(re.split(r"[\x20\x09-\x0D]+", (text or "").lower())) - {""} for k, text in texts.items()}
    held = Counter(term for own in terms.values() for term in own)
    known = {r.term: r for r in lexicon(docs, 0.02, 0.2).collect()}
    assert set(known) == {t for t, n in held.items() if 0.02 * len(texts) <= n <= 0.2 * len(texts) + 5}
    got = {r.doc_id: r for r in compare_with_edits(docs, 0.02, 0.2).collect()}
    codes = {}
    for doc_id, own in terms.items():
        found = [known[t] for t in own if t in known]
        codes[doc_id] = [0] * (len(PARTS) * SUBSETS)
        for r in found:
            for size in range(len(PARTS)):
                if r[f"part{size}"] < SUBSETS:
                    codes[doc_id][size * SUBSETS + r[f"part{size}"]] ^= r.code % 2**32
        if found:
            assert got[doc_id].fingerprint == "".join(f"{c:08X}" for c in codes[doc_id])
    for a, b in zip(range(150), range(1, 151), strict=True):
        either = [(x, y) for x, y in zip(codes[a], codes[b], strict=True) if x or y]
        if any(codes[a]) and any(codes[b]):
            assert got[a].near_next == pytest.approx(sum(x == y for x, y in either) / len(either))


def test_sources_are_read_as_often_as_their_weights_ask(spark):
    sizes = {"a": 4000, "b": 1000, "c": 40}
    rows = [(k, "word " * 5, source) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(n, *row[1:]) for n, row in enumerate(rows)], f"{TEXT}, source string")
    # The smallest source is read `most` times, so the exponent solves (40 / 4000) ** (exponent - 1) = most.
    most = 3.0
    exponent = 1 + np.log(most) / np.log(sizes["c"] / sizes["a"])
    read = {r["source"]: r["count"] for r in mix_sources(docs, most, block=50).groupBy("source").count().collect()}
    for source, n in sizes.items():
        assert read[source] == pytest.approx(n * (n / sizes["a"]) ** (exponent - 1), abs=1 + n / 1000)


def test_notices_are_the_windows_with_the_best_coefficient(spark):
    draw = np.random.default_rng(4)
    template = "you may copy this made up work and you may change this work if you name who made this work"
    words, rows = template.split(), []
    for k in range(200):
        changed = [w if draw.random() > k / 1000 else "other" for w in words]
        around = [draw.choice(words, draw.integers(0, 12)).tolist() for _ in range(2)]
        rows.append((k, " ".join([*around[0], *changed[: draw.integers(12, 40)], *around[1]])))
    size, wanted, expected = len(words) - 1, Counter(bigrams(template)), {}
    for k, text in rows:
        pairs = bigrams(text)
        width = min(size, len(pairs))
        dice = [2 * (Counter(pairs[at : at + width]) & wanted).total() / (width + size) for at in range(len(pairs) - width + 1)]
        if max(dice) >= 0.8:
            expected[k] = max(dice)
    got = {r.doc_id: r.dice for r in license_notices(spark.createDataFrame(rows, TEXT), {"made-up": template}).collect()}
    assert got == pytest.approx(expected) and 20 < len(expected) < 180


def test_languages_are_voted_for_by_every_machine(spark):
    # Made-up languages: each has its own letters more often than others.
    draw = np.random.default_rng(6)
    letters = {"en": "abcde ", "de": "abcdf ", "fr": "ghijk ", "xx": "lmnop "}
    rows = [(k, "".join(draw.choice(list(letters[lang]), 80)), lang) for k, lang in enumerate([*letters] * 40)]
    docs = spark.createDataFrame(rows, f"{TEXT}, lang string")
    model = fit_languages(docs)
    slot = {}

    def vote(machines, counts):
        norm, votes = np.sqrt(sum(counts.values())), defaultdict(float)
        pairs = [(a, b) for k, a in enumerate(machines.classes) for b in machines.classes[k + 1 :]]
        for (a, b), weights in zip(pairs, machines.weights, strict=True):
            certain = 1 / (1 + np.exp(-4 * sum(weights[s] * np.sqrt(n) for s, n in counts.items()) / norm))
            votes[a] += certain
            votes[b] += 1 - certain
        return max(votes, key=votes.get) if votes else machines.classes[0]

    for r in identify_languages(docs, model).collect():
        counts = Counter()
        for gram in (r.text[k : k + 3] for k in range(len(r.text) - 2)):
            if gram not in slot:
                slot[gram] = int(of_one(trigram_frequencies, gram).argmax())
            counts[slot[gram]] += 1
        assert r.lang_pred == vote(model.languages[vote(model.families, counts)], counts)


def test_grades_add_up_the_weights_of_distinct_words(spark, texts):
    graded = spark.createDataFrame([(k, text, k % 3) for k, text in texts.items()], f"{TEXT}, grade int")
    model = fit_grades(graded)
    slot = {}
    for r in grade_documents(graded, model).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        for word in {*words} - {*slot}:
            slot[word] = of_one(hashed_words, word)[0][0]
        size = len(lowered.encode())
        odd = sum(33 <= ord(c) < 128 and not c.isalnum() for c in lowered)
        extra = [len({*words}) * 10 // max(1, len(words)) + 1, odd * 40 // max(1, size) + 100]
        extra = mix(np.array(extra, dtype=np.uint64)) % np.uint64(len(model.weights))
        value = sum(model.weights[slot[w]] for w in {*words}) + model.weights[extra.astype(int)].sum()
        above = 1 / (1 + np.exp(model.thresholds - value))
        assert r.expected_grade == pytest.approx(above.sum()) and r.top_chance == pytest.approx(above[-1])
