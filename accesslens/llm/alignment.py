"""Alignment of two tokenizers' vocabularies by the tokens that they give for the same text.

Where tokens of both tokenizers end at one byte, the text is cut; every token of the
one is linked with every token of the other inside such a group. What a pair of ids
is worth is the number of documents that hold it linked, over the whole corpus, so the
pairs are counted first and the counts are brought back to the documents.

Counting is external: each chunk of documents spills its pairs as sorted runs, dealt
over a fixed number of parts by the first side's id. A part merges its runs with a heap,
in order of the first side, so that the highest count of each first id is known as soon as
its pairs have passed. A second pass over the runs streams each one's counts back to
its chunk. Runs and counts are zstd-compressed, and no step holds more than a few runs,
one part's different pairs, or one block of documents.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.bpe import SPACE, BpeTokenizer, byte_places, characters, ragged
from accesslens.llm.columns import word_hashes
from accesslens.llm.tokens import blocks, id_and_text
from accesslens.sources.store import stage

# Parts that pairs are dealt over, whatever the corpus' size.
PARTS = 256
# Bytes of text aligned at once, and how many such blocks count their pairs together before they are spilled.
_BLOCK_BYTES = 4 << 20
_CHUNK_BLOCKS = 16
# Words handed to the sentencepiece model at once.
_WORDS = 1 << 13
# Runs merged at once.
_FAN_IN = 64
_RUN, _BLOCK = 0, 1
_SPILLED = "key long, kind int, source long, data binary"
_RESULT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def _pack(*arrays) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, protocol=5), 1)


def _unpack(data: bytes) -> tuple:
    return pickle.loads(zstandard.decompress(data))


class _Vocabulary:
    """The bytes that each token id of a tokenizer stands for."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array(list(map(len, tokens)), np.int64)
        self._first = np.cumsum(self.size) - self.size
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def __len__(self) -> int:
        return len(self.size)

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self._data[ragged(self._first[ids], self.size[ids])]


class _Pair:
    """A byte-level tokenizer (A) and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self._a = BpeTokenizer(definition, special=False)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._space = self._b.piece_to_id("▁")
        self.a = _Vocabulary([self._a.token_bytes(i) if i in self._a.names else b"" for i in range(max(self._a.names) + 1)])
        self.b = _Vocabulary(list(map(self._piece_bytes, range(len(self._b)))))

    def _piece_bytes(self, token: int) -> bytes:
        piece = self._b.id_to_piece(token)
        if self._b.is_byte(token):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of all texts in turn and how many each has, for A and for B. Each text starts with a space."""
        ids, start = self._a.encode_texts(texts)
        yield ids.astype(np.int64), np.diff(start)
        # The model puts the first space itself, but not before nothing.
        every, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), _WORDS):
            part = texts[at : at + _WORDS]
            found = self._b.encode([t[1:] for t in part], num_threads=1)
            found = [ids if len(t) > 1 else [self._space] for t, ids in zip(part, found)]
            every.append(np.fromiter(chain.from_iterable(found), np.int64))
            sizes.append(np.array(list(map(len, found)), np.int64))
        yield np.concatenate(every), np.concatenate(sizes)


@lru_cache(maxsize=1)
def _pair(definition: str, model: bytes) -> _Pair:
    return _Pair(definition, model)


def _total(values: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Sums of successive runs of ``values``, of the given sizes."""
    sums = np.concatenate([[0], np.cumsum(values)])
    end = np.cumsum(size)
    return sums[end] - sums[end - size]


def _written(groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;`` for each group, all in one, and the length of each group's part."""
    side = np.repeat([0, 1], list(map(len, ids)))
    run = np.concatenate(groups) * 2 + side
    order = np.argsort(run, kind="stable")
    run, number = run[order], np.concatenate(ids)[order]
    width = len(str(number.max(initial=0)))
    signs, shown = np.zeros((len(number), width + 1), np.uint8), np.ones((len(number), width + 1), bool)
    for place in range(width):
        rest = number // 10 ** (width - 1 - place)
        signs[:, place] = rest % 10 + ord("0")
        shown[:, place] = (rest > 0) | (place == width - 1)
    last = np.append(run[1:] != run[:-1], True)
    signs[:, -1] = np.where(last, np.where(run % 2, ord(";"), ord("|")), ord(","))
    return signs[shown].tobytes(), np.bincount(run // 2, shown.sum(axis=1)).astype(np.int64)


class _Words:
    """The different words of a block of texts, aligned.

    A word is a space and what follows it up to the next space after a
    character; tokens of neither side cross its borders.
    """

    def __init__(self, pair: _Pair, texts: list[str]):
        text = "".join(" " + t for t in texts)
        data, codes, kind = characters(text)
        border = np.cumsum([0, *(len(t) + 1 for t in texts)])
        begins = codes == 32
        begins[1:] &= kind[:-1] != SPACE
        begins[border[:-1]] = True
        first = np.flatnonzero(begins)
        end = np.append(first[1:], len(codes))[: len(first)]
        self.size = np.diff(np.searchsorted(first, border))
        hashes = word_hashes(data, *byte_places(data, codes, first, end))
        _, one, self.which = np.unique(hashes, return_index=True, return_inverse=True)
        self._align(pair, [text[a:b] for a, b in zip(first[one].tolist(), end[one].tolist())])

    def _align(self, pair: _Pair, words: list[str]) -> None:
        whole = "".join(words).encode()
        length = np.array([len(w) if w.isascii() else len(w.encode()) for w in words], np.int64)
        (a, self.n_a), (b, self.n_b) = pair.encode(words)
        fits = (_total(pair.a.size[a], self.n_a) == length) & (_total(pair.b.size[b], self.n_b) == length)
        word = np.repeat(np.flatnonzero(fits), length[fits])
        text = np.frombuffer(whole, np.uint8)[ragged((np.cumsum(length) - length)[fits], length[fits])]
        same = fits.copy()
        for vocabulary, ids, size in ((pair.a, a, self.n_a), (pair.b, b, self.n_b)):
            same[word[vocabulary.text(ids[np.repeat(fits, size)]) != text]] = False
        #: Words whose tokens give their text; the others have no links.
        self.good = same
        a, b = a[np.repeat(same, self.n_a)], b[np.repeat(same, self.n_b)]
        ends = np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b])
        cuts = np.intersect1d(*ends, assume_unique=True)
        groups = np.searchsorted(cuts, ends[0]), np.searchsorted(cuts, ends[1])
        owner = np.flatnonzero(same)[np.searchsorted(np.cumsum(length[same]), cuts)]
        self.n_groups = np.bincount(owner, minlength=len(words))
        signs, size = _written(groups, (a, b)) if len(a) else (b"", np.zeros(0, np.int64))
        stop = np.cumsum(np.bincount(owner, size, len(words)).astype(np.int64)).tolist()
        self.written = [signs[i:j] for i, j in zip([0, *stop], stop)]
        self._link(groups, (a, b), owner, len(pair.b), len(words))

    def _link(self, groups, ids, owner: np.ndarray, width: int, n_words: int) -> None:
        """Each word's linked pairs, with the number of links of each."""
        most = max(map(lambda i: int(i.max(initial=0)), ids)) + 1
        (a, times_a), (b, times_b) = (np.unique(g * most + i, return_counts=True) for g, i in zip(groups, ids))
        partners = np.bincount(b // most, minlength=len(owner))
        reps = partners[a // most]
        other = ragged((np.cumsum(partners) - partners)[a // most], reps)
        pair = np.repeat(a % most, reps) * width + b[other] % most
        #: The different pairs, A id times the size of B's vocabulary plus B id.
        self.pairs, pair = np.unique(pair, return_inverse=True)
        key = np.repeat(owner[a // most], reps) * max(1, len(self.pairs)) + pair
        key, place = np.unique(key, return_inverse=True)
        self.links = np.bincount(place, np.repeat(times_a, reps) * times_b[other], len(key)).astype(np.int64)
        self.linked = key % max(1, len(self.pairs))
        self.n_pairs = np.bincount(key // max(1, len(self.pairs)), minlength=n_words)


def _spill(definition: str, model: bytes) -> Callable:
    """Aligns documents; returns their blocks, and sorted runs of pair counts for every part."""

    def runs(chunk: int, counted: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        pairs, place = np.unique(np.concatenate([p for p, _ in counted]), return_inverse=True)
        n = np.bincount(place, np.concatenate([c for _, c in counted]), len(pairs)).astype(np.int64)
        part = pairs // len(_pair(definition, model).b) % PARTS
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                yield int(part[own[0]]), _RUN, chunk, _pack(pairs[own], n[own])

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(definition, model)
        chunk, counted = TaskContext.get().partitionId() << 32, []
        for n, (ids, texts) in enumerate(blocks(batches, _BLOCK_BYTES)):
            texts = texts.to_pylist()
            words = _Words(pair, texts)
            bad = np.bincount(np.repeat(np.arange(len(texts)), words.size), ~words.good[words.which], len(texts)) > 0
            bad |= np.array([not t for t in texts])
            size = np.where(bad, 0, words.size)
            which = words.which[np.repeat(~bad, words.size)]
            digests, end = [], np.cumsum(size)
            for i, j in zip((end - size).tolist(), end.tolist()):
                own = b"".join(map(words.written.__getitem__, which[i:j].tolist()))
                digests.append(hashlib.sha256(own[:-1]).hexdigest() if own else "")
            n_links = _total(words.links, words.n_pairs)
            sums = [_total(per_word[which], size) for per_word in (words.n_a, words.n_b, words.n_groups, n_links)]
            # How many documents hold each pair, however often.
            held = np.unique(np.repeat(np.arange(len(texts)), size) * len(words.n_pairs) + which)
            doc, word = held // len(words.n_pairs), held % len(words.n_pairs)
            pairs = words.linked[ragged((np.cumsum(words.n_pairs) - words.n_pairs)[word], words.n_pairs[word])]
            held = np.unique(np.repeat(doc, words.n_pairs[word]) * max(1, len(words.pairs)) + pairs)
            counted.append((words.pairs, np.bincount(held % max(1, len(words.pairs)), minlength=len(words.pairs))))
            block = _pack(
                ids, sums, digests, size, which.astype(np.int32), words.pairs, words.linked.astype(np.int32),
                words.links.astype(np.int32) if words.links.max(initial=0) < 2**31 else words.links, words.n_pairs,
            )
            yield _batch([(chunk, _BLOCK, n, block)])
            if len(counted) == _CHUNK_BLOCKS:
                yield _batch(runs(chunk, counted))
                chunk, counted = chunk + 1, []
        if counted:
            yield _batch(runs(chunk, counted))

    return spill


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    rows = list(rows)
    columns = zip(*rows) if rows else [[]] * 4
    types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["key", "kind", "source", "data"])


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Rows of each key in turn, as (key, kind, source, data)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of pairs and counts out of several, with a heap over their heads."""
    merged = heapq.merge(*(zip(pairs.tolist(), counts.tolist()) for pairs, counts in runs), key=itemgetter(0))
    totals = [(pair, sum(n for _, n in same)) for pair, same in groupby(merged, itemgetter(0))]
    pairs, counts = zip(*totals)
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _count(width: int) -> Callable:
    """Merges the runs of each part; marks the pairs that no other pair of their A id surpasses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _by_key(batches):
            runs = []
            for _, _, _, data in rows:
                runs.append(_unpack(data))
                if len(runs) == _FAN_IN:
                    runs = [merge_runs(runs)]
            pairs, counts = merge_runs(runs)
            first = np.flatnonzero(np.diff(pairs // width, prepend=-1))
            most = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
            yield _batch([(part, -1, 0, _pack(pairs, counts, counts == most))])

    return count


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends each run's counts back to its chunk. A part's counts come before its runs."""
    for _, rows in _by_key(batches):
        pairs, counts, best = _unpack(next(rows)[3])
        for _, _, chunk, data in rows:
            own = _unpack(data)[0]
            at = np.searchsorted(pairs, own)
            yield _batch([(chunk, _RUN, 0, _pack(own, counts[at], best[at]))])


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each document's counts. A chunk's answers come before its blocks."""
    names = [c.split()[0] for c in _RESULT.split(", ")]
    for _, rows in _by_key(batches):
        answers, known = [], None
        for _, kind, _, data in rows:
            if kind == _RUN:
                answers.append(_unpack(data))
                continue
            if known is None:
                known = [np.concatenate(c) for c in zip(*answers)] if answers else [np.zeros(0, np.int64)] * 3
                order = np.argsort(known[0])
                known = [c[order] for c in known]
            ids, sums, digests, size, which, pairs, linked, links, n_pairs = _unpack(data)
            at = np.searchsorted(known[0], pairs)
            best, count = (_total(links * known[k][at][linked], n_pairs) for k in (2, 1))
            sums = [*sums, _total(best[which], size), _total(count[which], size)]
            yield pa.record_batch([ids, *map(pa.array, sums), pa.array(digests, pa.string())], names)


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "kind", "source")


def aligned_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How well the tokens of two tokenizers match in every document, by counts over the whole corpus.

    ``definition`` is the text of a byte-level tokenizer file (A), ``model`` a
    sentencepiece model that puts a space before the text (B). Returns per
    document ``doc_id``, its tokens ``n_a`` and ``n_b``, the groups ``n_groups``
    into which common token ends cut it, ``n_links`` between tokens of one
    group, the links ``n_best`` whose pair of ids occurs in the most documents
    of all pairs with that A id, ``count_sum`` over the links' document counts,
    and ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that the tokens don't give back byte for
    byte, has zeros and an empty digest, and counts for no pair. Repeated rows
    are documents of their own, and null ids stay.
    """
    spilled = stage(id_and_text(docs).mapInArrow(_spill(definition, model), _SPILLED))
    runs, held = spilled.where(F.col("kind") == _RUN), spilled.where(F.col("kind") == _BLOCK)
    width = len(_pair(definition, model).b)
    counts = _in_order(runs).mapInArrow(_count(width), _SPILLED)
    answers = _in_order(runs.union(counts)).mapInArrow(_answer, _SPILLED)
    return _in_order(held.union(answers)).mapInArrow(_finish, _RESULT)
