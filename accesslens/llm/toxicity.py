"""Toxicity scores from subword embeddings.

A word is a bag of its n-grams (of UTF-8 bytes), each with an embedding; a run of
words is the mean of its n-grams, and a linear softmax over that mean tells
toxic from clean. A document is as toxic as its most toxic run of a few words,
so one insult counts as much in a long text as in a short one. Misspelt and
inflected words share most n-grams with the words they come from. Embeddings
and softmax are trained together on a bounded sample of the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.columns import lower_ascii, text_bytes, word_bounds, word_hashes

# Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 3_000
RUN = 6
DIMENSIONS = 8
BUCKET_BITS = 17
SIZES = (3, 4, 5, 6)
THRESHOLD = 0.7
EPOCHS = 60
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE = 256
# Different words handled at once in training, which bounds its memory.
_WORDS = 1 << 15


def _grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, where n-grams start and their buckets.

    ``data`` is lower-case text with a blank around every word; an n-gram may
    begin or end with that blank, but has none inside.
    """
    padded = np.full(len(data) + 8, 32, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data),), "<u8", padded, strides=(1,))
    inner = padded != 32
    whole = inner[1 : len(data) + 1].copy()
    for size in SIZES:
        whole &= inner[size - 2 : size - 2 + len(data)]
        at = np.flatnonzero(whole[: max(0, len(data) - size + 1)])
        value = eights[at] & np.uint64((1 << 8 * size) - 1)
        yield at, ((value + np.uint64(size)) * _ODD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _padded(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes with one blank between texts, their words' bounds, and words before each text."""
    first, end, before = word_bounds(data, starts)
    texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    spaced = np.full(len(data) + len(starts), 32, np.uint8)
    spaced[np.arange(len(data)) + texts + 1] = lower_ascii(data)
    spaced[(spaced >= 9) & (spaced <= 13)] = 32
    shift = np.repeat(np.arange(len(starts) - 1), np.diff(before)) + 1
    return spaced, first + shift, end + shift, before


def _word_values(spaced: np.ndarray, first: np.ndarray, end: np.ndarray, weight: np.ndarray):
    """Sum of its n-grams' weights and number of n-grams, for each word."""
    sums, counts = np.zeros(len(spaced) + 1), np.zeros(len(spaced) + 1, np.int64)
    for at, bucket in _grams(spaced):
        sums[at + 1] += weight[bucket]
        counts[at + 1] += 1
    sums, counts = np.cumsum(sums), np.cumsum(counts)
    # A word's n-grams start from the blank before it up to its last byte.
    return sums[end] - sums[first - 1], counts[end] - counts[first - 1]


def _worst_runs(sums: np.ndarray, counts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """The run of words with the highest mean in each text: mean, first word, end, n-grams.

    A text without words has the mean 0 over no words.
    """
    total, number = np.concatenate([[0], np.cumsum(sums)]), np.concatenate([[0], np.cumsum(counts)])
    last = np.arange(1, len(sums) + 1)
    start = np.maximum(last - RUN, np.repeat(before[:-1], np.diff(before)))
    grams = number[last] - number[start]
    mean = (total[last] - total[start]) / np.maximum(grams, 1)
    some = np.flatnonzero(np.diff(before))
    best, begin, stop, size = np.zeros(len(before) - 1), *np.zeros((3, len(before) - 1), np.int64)
    if len(some):
        top = np.maximum.reduceat(mean, before[some])
        hits = np.flatnonzero(mean == np.repeat(top, np.diff(before)[some]))
        hits = hits[np.searchsorted(hits, before[some])]
        best[some], begin[some], stop[some], size[some] = top, start[hits], hits + 1, grams[hits]
    return best, begin, stop, size


@dataclass
class ToxicityModel:
    """What scoring needs of the trained model: each bucket's share in the softmax, and the bias."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        spaced, first, end, before = _padded(*text_bytes(texts))
        best = _worst_runs(*_word_values(spaced, first, end, self.weight), before)[0]
        return 1 / (1 + np.exp(-np.clip(best + self.bias, -30, 30)))


@dataclass
class Sample:
    """Texts as their different words, each with the buckets of its n-grams.

    ``word`` names the word at every place and ``before`` counts the words
    before each text. ``number`` is how many n-grams each word has, and
    ``bucket`` lists their buckets word by word.
    """

    word: np.ndarray
    before: np.ndarray
    number: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sample:
        data, starts = text_bytes(texts)
        first, end, before = word_bounds(data, starts)
        lower = lower_ascii(data)
        _, place, word = np.unique(word_hashes(lower, first, end), return_index=True, return_inverse=True)
        number, bucket = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for at in range(0, len(place), _WORDS):
            part = place[at : at + _WORDS]
            # The words as one text with a blank around each.
            words = b" " + b"".join(lower[a:b].tobytes() + b" " for a, b in zip(first[part], end[part]))
            begins, found = (np.concatenate(x) for x in zip(*_grams(np.frombuffer(words, np.uint8))))
            owner = np.searchsorted(np.cumsum((end - first)[part] + 1), begins, side="right")
            number.append(np.bincount(owner, minlength=len(part)).astype(np.int32))
            bucket.append(found[np.argsort(owner, kind="stable")])
        return cls(word.astype(np.int32), before, np.concatenate(number), np.concatenate(bucket))

    def sums(self, weight: np.ndarray) -> np.ndarray:
        """Sum of the n-grams' weights for each different word."""
        found, end = [np.zeros(0)], np.cumsum(self.number, dtype=np.int64)
        for at in range(0, len(end), _WORDS):
            own = end[at : at + _WORDS]
            begin = own[0] - self.number[at]
            total = np.concatenate([[0], np.cumsum(weight[self.bucket[begin : own[-1]]])])
            found.append(total[own - begin] - total[own - begin - self.number[at : at + _WORDS]])
        return np.concatenate(found)

    def worst_runs(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """:func:`_worst_runs` of all texts, a few hundred thousand words at a time."""
        found, at, last = [], 0, len(self.before) - 1
        while at < last:
            stop = int(np.searchsorted(self.before, self.before[at] + 4 * _WORDS, side="right")) - 1
            stop = min(last, max(at + 1, stop))
            begin = self.before[at]
            word = self.word[begin : self.before[stop]]
            best, first, end, size = _worst_runs(sums[word], self.number[word], self.before[at : stop + 1] - begin)
            found.append((best, first + begin, end + begin, size))
            at = stop
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0), *np.zeros((3, 0), np.int64))


def train(sample: Sample, toxic: np.ndarray, epochs: int = EPOCHS, rate: float = 2.0) -> ToxicityModel:
    """Fit embeddings and softmax together, by full-batch steps with adapted rates.

    With labels of one class only, every text gets about that class's score.
    """
    draw = np.random.default_rng(0)
    word, number, bucket = sample.word, sample.number, sample.bucket
    from_ = np.cumsum(number, dtype=np.int64) - number
    embed = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax = draw.normal(0, 0.1, (DIMENSIONS, 2))
    bias, seen, seen_softmax, seen_bias = np.zeros(2), np.full(1 << BUCKET_BITS, 1e-8), 1e-8, 1e-8
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    for _ in range(epochs):
        side = softmax[:, 1] - softmax[:, 0]
        best, begin, stop, n = sample.worst_runs(sample.sums(embed @ side))
        error = (1 / (1 + np.exp(-np.clip(best + bias[1] - bias[0], -30, 30))) - toxic) * share
        rows = np.repeat(np.arange(len(toxic)), stop - begin)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(stop - begin) - (stop - begin), stop - begin) + begin[rows]
        per_word = np.bincount(word[at], (error / np.maximum(n, 1))[rows], len(number))
        used = np.flatnonzero(per_word)
        begins = np.cumsum(number[used]) - number[used]
        hit = np.arange(number[used].sum()) + np.repeat(from_[used] - begins, number[used])
        slope = np.bincount(bucket[hit], np.repeat(per_word[used], number[used]), 1 << BUCKET_BITS)
        hit = np.flatnonzero(slope)
        slope = slope[hit]
        step = slope @ embed[hit]
        seen[hit] += slope**2
        seen_softmax += (step**2).sum()
        seen_bias += error.sum() ** 2
        embed[hit] -= rate * np.outer(slope / np.sqrt(seen[hit]), side / (np.linalg.norm(side) + 1e-9))
        softmax += rate * 0.2 * np.outer(step, [1, -1]) / np.sqrt(seen_softmax)
        bias += rate * 0.2 * error.sum() / np.sqrt(seen_bias) * np.array([1, -1])
    return ToxicityModel((embed @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether the CRC-32 of the doc_id's digits leaves ``remainder``; a null id counts as no digits."""
    digits = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit(""))
    return F.crc32(digits) % modulus == remainder


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on labelled documents that aren't held out, up to ``SAMPLE_PER_CLASS`` of each class.

    The sample is drawn by a hash of the doc_id. A document labelled both ways counts as toxic.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(3, 1))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    # At most twice the sample's bound in rows of two numbers.
    sample = F.broadcast(drawn[0].union(drawn[1]))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(sample, "doc_id")
    rows = rows.dropDuplicates(["doc_id"]).select("text", "toxic").toArrow()
    toxic, words = rows["toxic"].to_numpy().astype(np.int64), Sample.of(rows["text"].combine_chunks())
    # The texts aren't needed any more; training takes much longer than reading them.
    del rows
    return train(words, toxic)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every whole text.

    Returns ``doc_id, held_out, score, predicted``, one row per input row.
    ``held_out`` marks documents whose labels training never sees. Null and
    empty texts get the model's score for a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                scores = shared.value.scores(part.column(2))
                flags = pa.array((scores >= THRESHOLD).astype(np.int32))
                yield pa.record_batch([*part.columns[:2], pa.array(scores), flags], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(3, 1).alias("held_out"), "text")
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't predicted toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                yield part.filter(pa.array(shared.value.scores(part.column("text")) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)
