"""Cross-tokenizer alignment against a plain version over whole texts, with made-up rows."""

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from accesslens.llm import alignment
from accesslens.llm.alignment import aligned_documents, merge_runs
from accesslens.llm.bpe import BpeTokenizer


@pytest.fixture(scope="module")
def piece_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def _groups(text, a, bytes_of, b):
    """Groups of ids between common token ends; None if tokens don't give the text."""
    whole = (" " + text).encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    own = [bytes_of(i) for i in ids[0]], [
        bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]
    ]
    if any(b"".join(o) != whole for o in own):
        return None
    ends = [np.cumsum(list(map(len, o))).tolist() for o in own]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in cuts]
    for side in (0, 1):
        for token, end in zip(ids[side], ends[side]):
            groups[np.searchsorted(cuts, end)][side].append(token)
    return groups


def _expected(texts, byte_bpe, model):
    a, bytes_of = Tokenizer.from_str(byte_bpe), BpeTokenizer(byte_bpe, special=False).token_bytes
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = [(_groups(t, a, bytes_of, b) or []) if t else [] for t in texts]
    links = [[(x, y) for p, q in groups for x in p for y in q] for groups in found]
    held = Counter(pair for own in links for pair in set(own))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(best.get(x, 0), n)
    rows = []
    for groups, own in zip(found, links):
        written = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)
        rows.append((
            sum(len(p) for p, _ in groups), sum(len(q) for _, q in groups), len(groups), len(own),
            sum(held[pair] == best[pair[0]] for pair in own), sum(held[pair] for pair in own),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_a_plain_version(spark, odd_texts, byte_bpe, piece_model, small, monkeypatch):
    draw = random.Random(7)
    texts = [*odd_texts, "▁x y", "nul\0 here", "a  b", "tail ", " \n x"]
    texts += ["".join(draw.choice("the an'sé日1.=\n  ") for _ in range(draw.randint(1, 80))) for _ in range(200)]
    if small:
        texts = texts[:40]
        monkeypatch.setattr(alignment, "PARTS", 3)
        monkeypatch.setattr(alignment, "_FAN_IN", 2)
        monkeypatch.setattr(alignment, "_CHUNK_BLOCKS", 1)
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, n_a string")
    found = sorted(aligned_documents(docs.repartition(5), byte_bpe, piece_model).collect())
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for row, expected in zip(found, _expected(texts, byte_bpe, piece_model)):
        assert tuple(row)[1:] == expected, texts[row.doc_id]


def test_merged_runs_are_sorted_and_added_up():
    draw = np.random.default_rng(1)
    runs = [(np.unique(draw.integers(0, 50, 20)),) for _ in range(6)]
    runs = [(pairs, np.arange(1, len(pairs) + 1)) for (pairs,) in runs]
    total = Counter()
    for pairs, counts in runs:
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
    pairs, counts = merge_runs(runs)
    assert list(zip(pairs.tolist(), counts.tolist())) == sorted(total.items())


def test_no_documents(spark, byte_bpe, piece_model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_documents(none, byte_bpe, piece_model).count() == 0
    empty = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in aligned_documents(empty, byte_bpe, piece_model).collect()} == {(0, 0, 0, 0, 0, 0, "")}
