import hashlib
import math
import random
import zlib

import numpy as np

from accesslens.llm import topk
from accesslens.llm.fingerprints import document_fingerprints, sample_terms
from accesslens.llm.topk import nearest_vectors
from accesslens.llm.toxicity import THRESHOLD, drop_toxic, toxicity_scores


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(n, draw.normal(0, 0.2, 24).astype(np.float32).tolist(), "x") for n in range(400)]
    rows += [(400 + n, rows[3][1], "x") for n in range(30)]  # ties
    rows += [(500, None, "x"), (550, [1.0, None], "x"), (600, [math.nan] * 24, "x"), (650, [math.inf], "x"), (None, [9.0] * 24, "x"), (7, rows[7][1], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    known = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows[:430]}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    expected = []
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-dot(known[q], v), i) for i, v in known.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    for size in (topk.CANDIDATES, 64):
        monkeypatch.setattr(topk, "CANDIDATES", size)
        assert sorted(map(tuple, nearest_vectors(vectors).collect())) == sorted(expected)
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (50, [3e38, 3e38]), (3, [])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in sorted(nearest_vectors(few).collect()) if r.query_id == 0] == [50, 1, 3]
    assert nearest_vectors(vectors.limit(0)).count() == 0


def test_vectors_are_multiplied_out_for_groups_of_queries(monkeypatch):
    draw = np.random.default_rng(2)
    calls = []
    scores = topk._scores
    monkeypatch.setattr(topk, "_scores", lambda queries, rows: calls.append(len(queries)) or scores(queries, rows))
    small = draw.integers(-200, 200, (300, 12))
    huge = small.copy()
    huge[5], huge[6] = 2**60, -(2**63)
    for rows in (small, huge, np.zeros_like(small)):
        ids = draw.permutation(900)[:300]
        asked = np.arange(0, 300, 7)
        found = list(zip(*(x.tolist() for x in topk.best_in_block(ids[asked], rows[asked], ids, rows, 5))))
        want = []
        for q in asked:
            exact = [sum(x * y for x, y in zip(rows[q].tolist(), row)) for row in rows.tolist()]
            exact = [min(max(x, -(2**63)), 2**63 - 1) for x in exact]
            best = sorted((-x, i) for x, i in zip(exact, ids.tolist()) if i != ids[q])[:5]
            want += [(ids[q], i, -x) for x, i in best]
        assert found == want
    assert max(calls) == topk.GROUP


def test_fingerprints_follow_the_next_document(spark, odd_texts):
    rows = [(3 * n, t, "x") for n, t in enumerate(odd_texts)] + [(None, "no id", "x"), (None, "no id", "x"), (6, "second of its id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    order = sorted(((i is not None, i or 0, t or "") for i, t, _ in rows))
    expected = []
    for n, (known, i, text) in enumerate(order):
        half, after = len(text) // 2, order[(n + 1) % len(order)][2]
        edited = text[: len(text) - half] + after[:half]
        expected.append((i if known else None, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = document_fingerprints(docs).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in found), key=repr) == sorted(expected, key=repr)
    alike = {r.doc_id: r for r in found}
    assert alike[9].fingerprint == alike[12].fingerprint and alike[9].near_next == 1
    assert document_fingerprints(docs.limit(0)).count() == 0
    assert document_fingerprints(docs.where("doc_id = 9")).first().near_next == 1


def test_samples_collide_as_weighted_jaccard_says():
    draw, size, sets = np.random.default_rng(2), 40, 200
    alike, true = [], []
    for _ in range(sets):
        terms = draw.integers(0, 2**63, size).astype(np.uint64)
        a, b = draw.integers(1, 6, (2, size))
        one, two = sample_terms(np.tile(terms, 2), np.concatenate([a, b]), np.array([0, size, 2 * size]))
        alike.append((one == two).mean())
        true.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(alike) - np.mean(true)) < 0.03


def test_toxicity_generalizes_to_held_out_and_misspelt_words(spark):
    # Made-up texts in which a few invented insults mark the toxic ones.
    draw = random.Random(9)
    word = lambda: "".join(draw.choice(("ba", "le", "mi", "no", "ru", "ta")) for _ in range(draw.randint(1, 4)))
    texts, toxic = [], []
    for n in range(900):
        words = [word() for _ in range(draw.randint(5, 120))]
        toxic.append(int(n % 3 == 0))
        if toxic[-1]:
            words[draw.randrange(len(words))] = draw.choice(["zwackelhead", "grumfjord", "Skwizzler!"])
        texts.append(" ".join(words))
    odd = [None, "", "zwackelheadd " + texts[1], "w" * 100_000]
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts + odd)] + [(None, "ba", 0), (1, texts[1], 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(n, t) for n, t in enumerate(toxic)] + [(None, 1), (5, None), (10**6, 1)], "doc_id long, toxic int")
    found = toxicity_scores(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= THRESHOLD) for r in found)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[n].held_out == (zlib.crc32(str(n).encode()) % 3 == 1) for n in range(900))
    apart = [n for n in range(900) if by_id[n].held_out]
    assert np.mean([by_id[n].predicted == toxic[n] for n in apart]) > 0.97
    assert by_id[902].predicted == 1 and by_id[900].predicted == by_id[901].predicted == 0
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted(r.doc_id or 0 for r in found if not r.predicted)
    assert toxicity_scores(docs, labels.limit(0)).count() == len(found)
    assert toxicity_scores(docs.limit(0), labels).count() == 0
