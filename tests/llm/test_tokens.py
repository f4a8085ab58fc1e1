import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from accesslens.llm.bpe import BpeTokenizer
from accesslens.llm.packing import Piece, SumOfSquares, pack_documents
from accesslens.llm.tokens import PrefixCounts, encoding_digests, encodings, token_counts


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts(odd_texts):
    draw = random.Random(3)
    made = ["".join(draw.choice("ab \n'st.é🙂1Th<|>") for _ in range(draw.randint(1, 60))) for _ in range(400)]
    return [t for t in odd_texts if t is not None] + made


@pytest.mark.parametrize("name", ["word_bpe", "byte_bpe"])
def test_encodes_and_decodes_like_the_tokenizers_library(name, texts, request):
    definition = request.getfixturevalue(name)
    theirs, ours = Tokenizer.from_str(definition), BpeTokenizer(definition)
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert "".join(ours.decode(ids)) == theirs.decode(ids, skip_special_tokens=False)


def test_windows_give_the_whole_encoding(byte_bpe, word_bpe):
    draw = random.Random(1)
    for definition in (byte_bpe, word_bpe):
        codec = BpeTokenizer(definition)
        words = ["".join(draw.choice("thean") for _ in range(n)) for n in (3_000, 5, 700, 1)]
        assert 4 * codec.merges.lookahead < 700
        theirs = Tokenizer.from_str(definition)
        ids, start = codec.encode_texts(words)
        for n, word in enumerate(words):
            assert ids[start[n] : start[n + 1]].tolist() == theirs.encode(word, add_special_tokens=False).ids


def test_prefix_counts_equal_encoding_each_prefix(byte_bpe):
    codec = BpeTokenizer(byte_bpe)
    word = "antidisestablishmentarianism"
    symbols = np.frombuffer(word.encode(), np.uint8).astype(np.int64)
    found = codec.merges.prefixes(symbols, np.array([len(word)]))
    assert found.count.tolist() == [len(codec.encode(word[:n])) for n in range(len(word) + 1)]


def test_token_counts(spark, odd_docs, byte_bpe):
    theirs, codec = Tokenizer.from_str(byte_bpe), BpeTokenizer(byte_bpe)
    rows = token_counts(odd_docs, byte_bpe, limit=4).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    for doc in odd_docs.collect():
        text, row = doc.text or "", by_id[doc.doc_id]
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), len(ids), len(ids) > 4)
        assert row.fit_bytes == len(b"".join(map(codec.token_bytes, ids[:4])))


def test_budget_is_answered_inside_a_piece(byte_bpe):
    codec = BpeTokenizer(byte_bpe)
    text = "some antidisestablishmentarianism"
    ids = codec.encode(text)
    counts = PrefixCounts(codec, ["", text, "x"])
    assert counts.totals.tolist() == [0, len(ids), 1]
    for budget in range(len(ids) + 2):
        covered = counts.bytes_within(budget)
        assert text[: covered[1]] == "".join(codec.decode(ids[:budget]))
        assert (covered[0], covered[2]) == (0, min(budget, 1))


def test_encoding_digests(spark, odd_docs, word_bpe):
    theirs = Tokenizer.from_str(word_bpe)
    digests = {r.doc_id: r for r in encoding_digests(odd_docs, word_bpe).collect()}
    whole = {r.doc_id: r for r in encodings(odd_docs, word_bpe).collect()}
    for doc in odd_docs.collect():
        ids = theirs.encode(doc.text or "", add_special_tokens=False).ids
        text = theirs.decode(ids, skip_special_tokens=False)
        assert (whole[doc.doc_id].ids, whole[doc.doc_id].decoded) == (packed(ids), text)
        row = digests[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(packed(ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_every_token_is_packed_once_without_padding(spark, odd_docs, word_bpe):
    size, end = 64, 2
    theirs = Tokenizer.from_str(word_bpe)
    pieces = pack_documents(odd_docs, word_bpe, end, size).toPandas()
    docs = odd_docs.toPandas()
    expected = sorted(
        (-1 if d != d else int(d), n, i)
        for d, t in zip(docs.doc_id, docs.text)
        for n, i in enumerate([*theirs.encode(t or "", add_special_tokens=False).ids, end])
    )
    assert pieces.length.sum() == len(expected)
    tokens: dict = {}
    for d, n, i in expected:
        tokens.setdefault(d, {})[n] = i
    for p in pieces.itertuples():
        mine = tokens[-1 if p.doc_id != p.doc_id else int(p.doc_id)]
        assert p.doc_tokens == len(mine)
        assert p.ids_crc32 == zlib.crc32(packed([mine[p.start + k] for k in range(p.length)]))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        total = int(own.length.sum())
        assert total == size or total & (total - 1) == 0


def test_placement_has_the_least_sum_of_squares():
    draw, packer, size = random.Random(5), SumOfSquares(16), 16
    for _ in range(300):
        length, before = draw.randint(1, 15), packer.count.copy()
        list(packer.add(Piece(0, 0, bytes(4 * length), length)))
        sums = []
        for level in [0, *np.flatnonzero(before)]:
            if level + length <= size:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += level + length < size
                sums.append((after**2).sum())
        assert (packer.count**2).sum() == min(sums)


def test_empty_tables(spark, word_bpe, byte_bpe):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(none, byte_bpe).count() == 0
    assert encoding_digests(none, word_bpe).count() == 0
    assert pack_documents(none, word_bpe, 2).count() == 0
