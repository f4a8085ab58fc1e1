import random

import numpy as np
import pytest

from accesslens.llm.neardup import dart_signatures, drop_near_duplicates, near_duplicate_classes


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _by_pairs(rows):
    """Class id of each row, from all pairs."""
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [_shingles(t) for _, t in rows]
    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if (rows[i][1] or "") == (rows[j][1] or "") or (a and b and len(a & b) >= 0.8 * len(a | b)):
                parent[root(i)] = root(j)
    ids: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    return [min((d for d in ids[root(i)] if d is not None), default=None) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    made = []
    for _ in range(12):
        base = [word() for _ in range(draw.choice([3, 30, 200]))]
        for _ in range(draw.randint(1, 12)):  # each copy changes the one before, so classes are chains
            made.append(" ".join(base))
            for _ in range(draw.randint(0, 1 + len(base) // 60)):
                base[draw.randrange(len(base))] = word()
    made += [None, "", " ", "one", "one", "one ", "w " * 30_000]
    return [(n, t) for n, t in enumerate(made)] + [(None, "one"), (0, made[0]), (None, "alone with no id")]


def test_classes_equal_those_of_all_pairs(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    found = near_duplicate_classes(docs).collect()
    expected = sorted(zip([r[0] for r in rows], _by_pairs(rows)), key=repr)
    assert sorted(((r.doc_id, r.class_id) for r in found), key=repr) == expected


def test_one_document_of_each_class_stays(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(set(_by_pairs(rows)), key=repr)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_links_among_many_pages_of_one_template(spark):
    # Made-up pages: only the two with a short text of their own are similar enough to each other.
    common = " ".join(f"t{n}" for n in range(204))
    pages = [(n, " ".join([common, *(f"p{n}w{i}" for i in range(24 if n in (7, 407) else 30))])) for n in range(600)]
    found = near_duplicate_classes(spark.createDataFrame(pages, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {n: 7 if n in (7, 407) else n for n, _ in pages}


def test_signatures_collide_as_weighted_jaccard_says():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 2**63, 60).astype(np.uint64)
    a, b = draw.uniform(0.1, 4, 60), draw.uniform(0.1, 4, 60)
    one, two = dart_signatures(np.tile(ids, 2), np.concatenate([a, b]), np.array([0, 60, 120]), 4096)
    assert abs((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
