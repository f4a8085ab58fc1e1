import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from accesslens.llm import hmm
from accesslens.llm.hmm import CLASSES, STATES, Model, expected_counts, log_likelihoods, normalized, score_texts


def _model(seed):
    draw = np.random.default_rng(seed)
    share = lambda *shape: (x := draw.uniform(0.1, 1, shape)) / x.sum(axis=-1, keepdims=True)
    return Model(share(STATES), share(STATES, STATES), share(STATES, CLASSES))


def test_forward_equals_the_sum_over_all_paths():
    model, symbols = _model(1), np.array([5, 9, 5, 4096], np.int32)
    total = sum(
        model.start[p[0]] * math.prod(model.emit[s, c] for s, c in zip(p, symbols)) * math.prod(model.move[a, b] for a, b in zip(p, p[1:]))
        for p in itertools.product(range(STATES), repeat=4)
    )
    found = log_likelihoods(model, np.concatenate([symbols, symbols[:1]]), np.array([0, 4, 5]))
    assert np.allclose(found, [math.log10(total), math.log10(model.start @ model.emit[:, 5])])


def test_training_never_lowers_the_likelihood():
    draw, model = np.random.default_rng(2), _model(3)
    classes, offsets = draw.integers(0, 40, 600).astype(np.int32), np.arange(0, 601, 30)
    before = -np.inf
    for _ in range(8):
        counts = expected_counts(model, classes, offsets)
        assert np.isclose(counts.emit.sum(), 600) and np.isclose(counts.start.sum(), 20) and np.isclose(counts.move.sum(), 580)
        now = log_likelihoods(model, classes, offsets).sum()
        assert now > before - 0.5  # the room left for unseen events costs a little
        before, model = now, normalized(counts)


def test_a_long_text_starts_once():
    classes = np.random.default_rng(4).integers(0, 40, 1_000).astype(np.int32)
    counts = expected_counts(_model(3), classes, np.array([0, 990, 1_000]))
    assert np.isclose(counts.start.sum(), 2) and np.isclose(counts.emit.sum(), 1_000)


def test_training_goes_on_until_all_texts_fit(spark, monkeypatch):
    draw = random.Random(8)
    tongues = [[f"{c}{i:02d}" for i in range(40)] for c in "abcdef"]
    texts = [" ".join(draw.choices(tongues[n % 6], k=30)) for n in range(300)]
    monkeypatch.setattr(hmm, "FIRST_GUESS", 3)
    model = hmm.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    _, classes, offsets = hmm.tokens(pa.array(texts))
    more = normalized(expected_counts(model, classes, offsets))
    now, later = (log_likelihoods(m, classes, offsets).sum() for m in (model, more))
    assert later - now < 2e-4 * abs(now)


def test_scores(spark, monkeypatch):
    draw = random.Random(5)
    tongues = [[f"{c}{i:02d}" for i in range(40)] for c in "abcd"]
    texts = [" ".join(draw.choices(tongues[n % 4], k=draw.randint(1, 60))) for n in range(300)] + [None, "", " \n", "New WORD a01", "x y", "a01 " * 20_000]
    rows = [(n, t, 0.0) for n, t in enumerate(texts)] + [(None, "a01", 0.0), (3, texts[3], 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    monkeypatch.setattr(hmm, "BLOCK_BYTES", 20_000)
    out = zlib.crc32
    split = [(d, out(str("" if d is None else d).encode()) % 7 == 2, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)})) + [None]) for d, t, _ in rows]
    counts = Counter(w for _, held, words in split if not held for w in words)
    learned, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (repr(d), held, len(w), sum(x in counts for x in w), learned, round(sum(math.log10((counts[x] + 1) / (learned + distinct + 1)) for x in w), 4))
        for d, held, w in split
    )
    found = score_texts(docs).collect()
    assert sorted((repr(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    apart = [r for r in found if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart)
    assert all(r.score < 0 for r in found)
    assert score_texts(docs.limit(0)).count() == 0


def test_segments_count_what_whole_texts_do(monkeypatch):
    classes, offsets = np.random.default_rng(6).integers(0, 40, 1_000).astype(np.int32), np.array([0, 1, 950, 1_000])
    monkeypatch.setattr(hmm, "SEGMENT", 10_000)
    whole = expected_counts(_model(3), classes, offsets)
    monkeypatch.setattr(hmm, "SEGMENT", 100)
    cut = expected_counts(_model(3), classes, offsets)
    assert np.isclose(whole.likelihood, log_likelihoods(_model(3), classes, offsets).sum())
    assert np.isclose(cut.likelihood, whole.likelihood)
    assert all(np.allclose(a, b) for a, b in [(cut.start, whole.start), (cut.move, whole.move), (cut.emit, whole.emit)])


def test_frequent_words_have_their_own_class(spark):
    texts = ["prefix1 prefix2 prefix1", "prefix2 prefix3 prefix4 PREFIX1", "", None]
    frequent, room, learned, distinct = hmm.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"), 2)
    _, classes, _ = hmm.tokens(pa.array(texts), frequent)
    one, two, three, four = classes[[0, 1, 5, 6]]
    assert {one, two} == {0, 1} and three == four >= hmm.OWN_CLASSES
    assert (learned, distinct) == (11, 5)
    assert room[three] == 5  # two words seen once, and one place for the unseen
