import hashlib
import random

import numpy as np
import pyarrow as pa

from accesslens.llm import suffixes
from accesslens.llm.suffixes import drop_repeated_passages, front_coded, merge_runs, repeated_passages


def _by_search(rows):
    """The same result from a table of all 50-byte strings."""
    order = lambda doc_id: -1 if doc_id is None else doc_id
    first: dict = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(order(doc_id), first.get(s, order(doc_id)))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def _rows():
    """Made-up texts that share passages of many lengths around the limit."""
    draw = random.Random(11)
    made = lambda n, letters="abc dé": "".join(draw.choice(letters) for _ in range(n))
    passages = [made(n) for n in (48, 49, 50, 51, 80, 400)] + ["ab" * 100, "a" * 300]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 120]
    for _ in range(60):
        texts.append("".join(draw.choice([made(draw.randint(0, 70)), draw.choice(passages)[draw.randint(0, 9) :]]) for _ in range(6)))
    rows = [(7 * n % 64, t) for n, t in enumerate(texts)]
    return rows + [rows[9], (rows[10][0], rows[11][1]), (None, passages[4]), (None, passages[4])]


def test_equals_a_table_of_all_strings(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, block string")
    for block, most in ((suffixes.BLOCK_BYTES, suffixes.MOST_SUFFIXES), (3_000, suffixes.MOST_SUFFIXES), (3_000, 5)):
        monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
        monkeypatch.setattr(suffixes, "MOST_SUFFIXES", most)
        assert sorted(map(tuple, repeated_passages(docs).collect()), key=repr) == sorted(_by_search(rows), key=repr)


def test_contexts_of_a_common_phrase_go_to_many_parts():
    draw, parts = random.Random(3), 8
    own = lambda: "".join(draw.choices("abcdefgh", k=40))
    # Made-up documents that share nothing but one phrase, which is shorter than a window.
    table = pa.table({"doc_id": range(300), "text": [own() + "A PHRASE THAT ALL OF THE TEXTS HAVE" + own() for _ in range(300)]})
    sent = suffixes._sent_hashes(table, 0, parts).to_pylist()
    marks = {}
    for row in sent:
        found = suffixes._mark_shared(pa.Table.from_pylist([row]), 100)["marks"][0].as_py()
        marks[row["part"]] = np.frombuffer(found, np.uint8)
    keys = [len(suffixes._unpack(run, *[np.uint8] * 3, *[np.int64] * 3)[0]) for _, run in suffixes._suffix_runs(table, marks, parts)]
    assert len(keys) == parts and max(keys) < 2 * sum(keys) / parts


def test_documents_of_one_id_lie_in_many_blocks(spark):
    rows = [(doc_id, f"text {n}") for doc_id in (None, 5) for n in range(100)]
    blocks = suffixes._in_blocks(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert blocks.select("doc_id", "block").distinct().count() == 8


def test_texts_lose_their_repeats(spark):
    line = "This made-up line is longer than fifty bytes, so its copy goes. "
    docs = spark.createDataFrame([(1, "é" + line, "x"), (2, line + "end", "y"), (3, None, "z")], "doc_id long, text string, _kept string")
    found = drop_repeated_passages(docs)
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, "é" + line, "x"), (2, "end", "y"), (3, None, "z")]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_cuts_inside_characters_take_them_whole(spark):
    # The shared bytes end inside é and ł, whose other halves would join to another character.
    shared = "x" * 60
    docs = spark.createDataFrame([(1, "è" + shared + "ń"), (2, "abé" + shared + "łcd"), (3, "日本" + shared)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert found[2] in ("abécd", "abcd", "abéłcd", "abłcd") and found[3] == "日本"
    data, gone = np.frombuffer("abéxłcd".encode(), np.uint8), np.zeros(9, bool)
    gone[3:6] = True
    assert data[~suffixes._whole_characters(data, gone)].tobytes() == b"abcd"


def test_merge_keeps_order_and_shared_lengths():
    draw = random.Random(4)
    for runs in range(1, 9):
        keys = [sorted({bytes(draw.choices(b"ab", k=draw.randint(1, 9))) for _ in range(30)}) for _ in range(runs)]
        merged, before = list(merge_runs(list(map(front_coded, keys)))), b""
        assert [k for k, _, _ in merged] == sorted(k for own in keys for k in own)
        for key, shared, _ in merged:
            assert before[:shared] == key[:shared] and (shared == len(before) or before[shared : shared + 1] != key[shared : shared + 1])
            before = key
