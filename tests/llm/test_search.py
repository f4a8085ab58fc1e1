"""Lexical and vector search against brute force over rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from accesslens.llm import lexical, multiindex
from accesslens.llm.lexical import ranked_documents
from accesslens.llm.multiindex import near_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def _ranked(docs, items, k):
    own = [(d, Counter(_terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    holding = Counter(t for _, c in own for t in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in own:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in _terms(text) if c[t]
            )
            if score > 0 and d is not None:
                scores.append((-score, d))
        found += [(item, n + 1, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("tile", [1024, 7])
def test_ranking_equals_brute_force(spark, odd_texts, tile, monkeypatch):
    draw = random.Random(2)
    words = ["the", "The", "of", "ÉTÉ", "été", "x1", "日本", "a_b", "zeta", "end."]
    docs = list(enumerate(odd_texts)) + [(None, "zeta of")]
    docs += [(100 + n, " ".join(draw.choices(words, k=draw.randint(0, 12)))) for n in range(150)]
    docs += [(300, "zeta zeta"), (300, "zeta zeta"), (301, "zeta zeta")]
    items = [(1, "the of zeta zeta"), (2, None), (3, "ÉTÉ 日本!"), (4, "nowhere"), (5, "a b x1 " * 40)]
    for name in ("_ITEMS", "_TERMS", "_DOCUMENTS"):
        monkeypatch.setattr(lexical, name, tile)
    # Extra columns with clashing names are ignored.
    left = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int")
    right = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, rank string")
    assert sorted(map(tuple, ranked_documents(left, right, 4).collect())) == _ranked(docs, items, 4)


def test_items_in_several_groups_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(n, f"w{n % 7} w{n % 3} all") for n in range(60)], "doc_id long, text string")
    items = spark.createDataFrame([(n, f"w{n} all") for n in range(7)], "item_id long, text string")
    whole = sorted(ranked_documents(docs, items, 5).collect())
    monkeypatch.setattr(lexical, "GROUP_BYTES", 10)
    assert sorted(ranked_documents(docs, items, 5).collect()) == whole


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs, items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_near_vectors_find_the_true_neighbours(spark, monkeypatch):
    monkeypatch.setattr(multiindex, "_VECTORS", 500)
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(3_000, 16)).astype("float32")
    rows[100:1300] = rows[100]  # one vector repeated more often than a block holds
    data = [(n, v.tolist(), 0) for n, v in enumerate(rows)]
    data += [(5000, None, 0), (5100, [0.0] * 16, 0), (5200, [math.nan] * 16, 0), (5300, [1.0, None], 0), (None, [1.0] * 16, 0)]
    found = near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>, rank int"), 100, 10).collect()
    rows = rows.astype(float)
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(range(0, 3_000, 100))
    hits = 0
    for q, own in by_query.items():
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        true = np.lexsort((np.arange(len(rows)), distance))[:10]
        assert [r.rank for r in own] == list(range(1, 11))
        assert [r.score for r in own] == pytest.approx([distance[r.vec_id] for r in own], rel=1e-12)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(true.tolist()))
    assert hits >= 0.9 * 10 * len(by_query)


def test_few_vectors_return_all_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [3.0, 4.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    found = near_vectors(rows).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(found)] == [(0, 1, 1), (0, 2, 2)]
    assert [r.score for r in sorted(found)] == pytest.approx([1.0, math.sqrt(20)])
