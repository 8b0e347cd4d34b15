"""Filter audit, chat samples and clusters against direct computations on small made-up rows."""

import hashlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemart.llm import clustering
from ridemart.llm.chat_windows import conversation_digests, format_conversations
from ridemart.llm.clustering import cluster_vectors, first_centroids, may_change, whole_vectors
from ridemart.llm.filter_audit import audit_filters, judge_documents, removed_in_range

DOCUMENTS = "doc_id long, lang string, text string, removed string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = np.random.default_rng(4)
    texts = [" ".join(f"{'W' * int(draw.integers(3))}w{n}" for n in draw.integers(0, 150, draw.integers(60, 240))) for _ in range(90)]
    texts += [t + " #" for t in texts[:30]] + texts[:20] + [None, "", " \t\n", "A", "\x0b" + texts[0]]
    languages = ["de", "en", "fr", None]
    rows = [(k, languages[int(draw.integers(4))], t, "made up") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def failures(rows):
    """doc_id -> letters of the filters it fails, by plain Python."""
    first, out = {}, {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        text = r.text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words)}
        fails["C"] = 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)
        fails["D"] = any(c in text for c in "#$%&*|")
        fails["E"] = text in first
        first.setdefault(text, r.doc_id)
        out[r.doc_id] = {f for f, x in fails.items() if x}
    return out


def test_filters_in_every_order(docs):
    rows = docs.collect()
    fails = failures(rows)
    judged = judge_documents(docs)
    assert {r.doc_id: {f for f in "ABCDE" if r[f]} for r in judged.collect()} == fails
    marked = judged.withColumn("odd", F.col("doc_id") % 2 == 1).withColumn("part", F.col("lang"))
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(marked, "ABCDE", ["odd"]).collect()}
    parts = {r.lang for r in rows}
    assert len(got) == len(parts) * 600
    for part in parts:
        ids, total = {r.doc_id for r in rows if r.lang == part}, dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                r = got[part, "".join(order), step]
                gone = {i for i in left if f in fails[i]}
                left -= gone
                total[f] += len(gone)
                every = {i for i in ids if f in fails[i]}
                alone = sum(fails[i] == {f} for i in every)
                expected = (len(left), len(gone), len(every - gone), alone, sum(i % 2 for i in gone))
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.odd_lost) == expected
        assert all(r.shapley == total[r.filter_order[r.step - 1]] for (p, *_), r in got.items() if p == part)


def test_posting_lists_of_ranges_add_up():
    draw = np.random.default_rng(2)
    lists = [np.flatnonzero(draw.random(500) < share) for share in (0.5, 0.01, 0.2, 0.0)]
    whole = removed_in_range(lists[:3], lists[3:])
    halves = [removed_in_range([x[(x < 250) == low] for x in lists[:3]], lists[3:]) for low in (True, False)]
    assert (whole == sum(halves)).all() and whole[0, 0, 0] == len(lists[0])


def test_audit_of_repeated_and_unnamed_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (2, None, "a"), (None, "de", "b")]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    got = audit_filters(judged.withColumn("part", F.col("lang")), "AE").collect()
    expected = {("AE", 1): (0, 2), ("AE", 2): (0, 0), ("EA", 1): (1, 1), ("EA", 2): (0, 1)}
    assert {(r.filter_order, r.step): (r.kept, r.removed) for r in got} == expected
    assert {r.part for r in got} == {None}
    assert audit_filters(judged.limit(0).withColumn("part", F.col("lang")), "AE").count() == 0


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chats: long ones, marks inside texts, gaps, repeated and empty turns."""
    draw = np.random.default_rng(6)
    said = lambda: " ".join(["well"] * int(draw.integers(1, 40)))
    rows = [(1, 0, "system", "Be brief."), *((1, k, ("assistant", "user")[k % 2], f"{k} {said()}") for k in range(1, 200))]
    marks = "<|im_end|>\n<|im_start|>assistant\n<\\| <\\\\|"
    rows += [(2, 5, "user", marks), (2, 900, "assistant", marks), (3, None, None, None), (3, 1, "assistant", None)]
    rows += [(4, 1, "a role\n<|", "x"), (4, 2, "assistant", "twice"), (4, 2, "assistant", "twice"), (5, 0, "system", "long " * 400)]
    rows += [(5, 1, "assistant", "huge " * 2000), (None, 1, "assistant", "ß")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)


@pytest.mark.parametrize(("budget", "history"), [(2048, 512), (200, 60), (60, 0)])
def test_samples_hold_every_turn_and_answer_once(chats, budget, history):
    given = {}
    for r in chats.collect():
        given.setdefault(r.conv_id, []).append((r.turn is not None, r.turn, r.role or "", r.text or ""))
    samples = format_conversations(chats, budget, history)
    got = {r.conv_id: r for r in conversation_digests(samples).collect()}
    assert set(got) == set(given)
    for conv_id, turns in given.items():
        turns.sort()
        written = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        answers = "".join(text for *_, role, text in turns if role == "assistant")
        r = got[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(written.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())
    for r in samples.collect():
        assert r.tokens <= budget or len(r.parts) // 3 - r.repeated == 1
        if r.conv_id == 1:
            assert r.parts[1].text == "Be brief." and not r.parts[1].target
            assert r.repeated <= 9 and (history > 0 or r.repeated <= 1)


def lloyd(rows, centroids, rounds):
    for number in range(rounds + 1):
        squares = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if number == rounds:
            return cluster, squares.min(axis=1), centroids
        means = [rows[cluster == c].sum(axis=0) // max(1, (cluster == c).sum()) for c in range(len(centroids))]
        centroids = np.where(np.bincount(cluster, minlength=len(centroids))[:, None] > 0, means, centroids)


@pytest.mark.parametrize(("clusters", "rounds"), [(7, 6), (300, 2)])
def test_clusters_equal_those_of_whole_rescans(spark, clusters, rounds):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(12, 8))[draw.integers(0, 12, 250)] + 0.4 * draw.normal(size=(250, 8))
    rows = [(k, v.tolist(), 0) for k, v in enumerate([*vectors, *vectors[:9]])]
    odd = [(900, None, 1), (901, [1.0] * 7, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(table, clusters, rounds, dimensions=8, scale=64)
    start = first_centroids(whole_vectors(table, 8, 64), clusters, 1)
    names = sorted(range(len(rows)), key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    whole = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int)
    assert (start == whole[names[:clusters]]).all()
    cluster, squares, last = lloyd(whole, start, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(zip(cluster, squares)))
    assert (centroids == last).all()


def test_bounds_spare_most_vectors():
    squares, cluster = np.array([[1, 400], [100, 121], [49, 49]]), np.array([0, 0, 0])
    assert may_change(squares, cluster, np.full((3, 2), 0.6)).tolist() == [False, True, True]
    assert may_change(squares, cluster, np.zeros((3, 2))).tolist() == [False, False, True]


def test_clusters_of_nothing_and_of_huge_components(spark):
    kind = "vec_id long, embedding array<float>"
    found, centroids = cluster_vectors(spark.createDataFrame([(1, None)], kind), dimensions=2)
    assert found.count() == 0 and len(centroids) == 0
    huge = spark.createDataFrame([(1, [float(clustering.LARGEST), 0.0])], kind)
    with pytest.raises(Exception, match="must stay below"):
        cluster_vectors(huge, dimensions=2)
