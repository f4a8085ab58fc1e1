"""Log-probabilities of texts under a hidden Markov model of their words.

The corpus's most frequent words have a class each; rarer ones share classes by
how they begin. A hidden state, such as the language or the kind of text, emits
the class of each word, and the class emits the word by its share in the corpus.
The states' parameters come from Baum-Welch: every partition adds up expected
counts over all its training texts, and their sum gives the next model. Word
counts are exact for the whole corpus and never leave the cluster: a block of
texts asks for its own words' counts and gets them back in the order it asked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.columns import dealt, lower_ascii, text_bytes, word_bounds, word_hashes
from accesslens.llm.toxicity import held_out
from accesslens.sources.store import staged

STATES = 8
# Classes of words; the last one is the end of a text.
CLASSES = 4097
# So many of the most frequent words have a class each, the first ones. The rest share the others.
OWN_CLASSES = 3072
# Texts from which the first guess of the states is made, by the hash of their ids.
FIRST_GUESS = 1_000
# Training ends when a round raises the log-likelihood of all texts by no more than this share.
LEAST_GAIN = 1e-4
# Training handles a text's segments of so many words side by side; scoring goes through whole texts.
SEGMENT = 512
# Each segment also reads so many words before and after it, which tell its first and last states.
CONTEXT = 32
BLOCK_BYTES = 8_000_000
_END = np.uint64(0x9D39247E33776D41)
_SLICE = 512
_NONE = np.zeros(0, np.uint64)


@dataclass
class Model:
    """First state, next state and class probabilities (states in rows), or expected counts and their texts' log10 likelihood."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    likelihood: float = 0.0


def tokens(texts: pa.Array, frequent: np.ndarray = _NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word, each text closed by an end, and where texts start.

    ``frequent`` holds the hashes, in order, of the words that have their own class.
    """
    data, starts = text_bytes(texts)
    data = lower_ascii(data)
    first, end, before = word_bounds(data, starts)
    offsets = before + np.arange(len(before))
    words = np.full(offsets[-1], _END)
    classes = np.full(offsets[-1], CLASSES - 1, np.int32)
    at = np.arange(len(first)) + np.repeat(np.arange(len(texts)), np.diff(before))
    words[at] = found = word_hashes(data, first, end)
    begins = word_hashes(data, first, np.minimum(end, first + 4))
    classes[at] = OWN_CLASSES + (begins % np.uint64(CLASSES - 1 - OWN_CLASSES)).astype(np.int32)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
        own = frequent[place] == found
        classes[at[own]] = place[own]
    return words, classes, offsets


def expected_counts(model: Model, classes: np.ndarray, offsets: np.ndarray) -> Model:
    """How often each start, move and emission is expected, and the texts' likelihood.

    Long texts are handled in segments. The words around a segment are read with
    it but counted in their own segment, so every word and move counts once.
    """
    size = np.diff(offsets)
    cuts = -(-size // SEGMENT)
    step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    whole = np.repeat(size, cuts)
    low = np.maximum(step * SEGMENT - CONTEXT, 0)
    length = np.minimum((step + 1) * SEGMENT + CONTEXT, whole) - low
    order = np.argsort(-length, kind="stable")
    first, length, begins = (np.repeat(offsets[:-1], cuts) + low)[order], length[order], low[order] == 0
    # The words from ``lead`` up to ``stop`` are the segment's own.
    lead = (step * SEGMENT - low)[order]
    stop = np.minimum(lead + SEGMENT, length)
    heads = np.where(begins[:, None], model.start, np.linalg.matrix_power(model.move, 1024)[0])
    emit = np.ascontiguousarray(model.emit.T)
    alphas, seen, scales, own = [], [], [], []
    for t in range(length.max(initial=0)):
        live = np.searchsorted(-length, -t, side="left")  # longer than t
        symbols = classes[first[:live] + t]
        alpha = (alphas[-1][:live] @ model.move if t else heads) * emit[symbols]
        scale = alpha.sum(axis=1, keepdims=True)
        alphas.append(alpha / scale)
        seen.append(symbols)
        scales.append(scale)
        own.append((lead[:live] <= t) & (t < stop[:live]))
    counts = Model(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES)))
    beta = np.ones((0, STATES))
    for t in reversed(range(len(alphas))):
        rest = np.ones((len(alphas[t]), STATES))
        if len(beta):
            ahead = beta * emit[seen[t + 1]] / scales[t + 1]
            rest[: len(beta)] = ahead @ model.move.T
            counts.move += model.move * (alphas[t][: len(beta)].T @ (ahead * own[t + 1][:, None]))
        # From here on the place holds the states' probabilities given all words read.
        alphas[t], beta = alphas[t] * rest, rest
    if alphas:
        counts.start += alphas[0][begins & own[0]].sum(axis=0)
        mine = np.concatenate(own)
        counts.likelihood = float(np.log10(np.concatenate(scales)[mine]).sum())
        every, weight = np.concatenate(seen)[mine], np.concatenate(alphas)[mine]
        for state in range(STATES):
            counts.emit[state] = np.bincount(every, weight[:, state], CLASSES)
    return counts


def normalized(counts: Model) -> Model:
    """The model that expected counts give, every count raised a little so that nothing is impossible."""
    share = lambda x, more: (x + more) / (x + more).sum(axis=-1, keepdims=True)
    return Model(share(counts.start, 0.1), share(counts.move, 0.1), share(counts.emit, 0.01))


def log_likelihoods(model: Model, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of each whole sequence's probability, by the scaled forward recursion."""
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    first, length, emit = offsets[:-1][order], size[order], np.ascontiguousarray(model.emit.T)
    total, alpha = np.zeros(len(size)), None
    for t in range(length.max(initial=0)):
        live = np.searchsorted(-length, -t, side="left")
        alpha = (alpha[:live] @ model.move if t else model.start) * emit[classes[first[:live] + t]]
        scale = alpha.sum(axis=1)
        alpha /= scale[:, None]
        total[:live] += np.log10(scale)
    found = np.empty(len(size))
    found[order] = total
    return found


def _first_guess(texts: pa.Array, frequent: np.ndarray) -> Model:
    """A model of a few texts, from random states and many rounds."""
    draw = np.random.default_rng(3)
    _, classes, offsets = tokens(texts, frequent)
    share = np.bincount(classes, minlength=CLASSES) + 0.1
    emit = share / share.sum() * draw.uniform(0.5, 1.5, (STATES, CLASSES))
    move = np.eye(STATES) * 20 + draw.uniform(0.5, 1.5, (STATES, STATES))
    model = Model(np.full(STATES, 1 / STATES), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    for _ in range(25):
        model = normalized(expected_counts(model, classes, offsets))
    return model


def fit(docs: DataFrame, frequent: np.ndarray = _NONE) -> Model:
    """Baum-Welch over all texts of ``docs`` until it converges, from a first guess made on a few of them.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                _, classes, offsets = tokens(batch.column(0).slice(at, _SLICE), frequent)
                columns = [pa.array([x.tobytes()], pa.binary()) for x in (classes.astype(np.uint16), offsets.astype(np.int64))]
                yield pa.record_batch(columns, ["classes", "offsets"])

    order = F.xxhash64(F.col("doc_id").cast("long"))
    few = docs.orderBy(order, "doc_id").limit(FIRST_GUESS).select("text").toArrow()["text"].combine_chunks()
    model = _first_guess(few, frequent)
    # Every round reads the words' classes, two bytes a word, and not the texts.
    with staged(docs.select("text").mapInArrow(classify, "classes binary, offsets binary")) as slices:
        return _converged(slices, model)


def _converged(slices: DataFrame, model: Model) -> Model:
    """The model after as many rounds over all texts as still raise their likelihood."""
    before = -np.inf
    while True:
        shared = slices.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((STATES, 2 + STATES + CLASSES))
            for batch in batches:
                for classes, offsets in zip(batch["classes"], batch["offsets"]):
                    classes, offsets = np.frombuffer(classes.as_buffer(), np.uint16), np.frombuffer(offsets.as_buffer(), np.int64)
                    found = expected_counts(shared.value, classes, offsets)
                    likelihood = np.full((STATES, 1), found.likelihood)
                    total += np.concatenate([found.start[:, None], found.move, found.emit, likelihood], axis=1)
            yield pa.record_batch([pa.array(range(STATES), pa.int32()), pa.array(list(total))], ["state", "counts"])

        def add(table: pa.Table) -> pa.Table:
            rows = np.stack(table["counts"].to_numpy())
            return pa.table([table["state"][:1], pa.array([rows.sum(axis=0)])], ["state", "counts"])

        rows = slices.mapInArrow(count, "state int, counts array<double>")
        # First some of the partitions together, then all: no task reads every partition's counts.
        rows = rows.withColumn("group", F.spark_partition_id() % 64).groupBy("state", "group").applyInArrow(add, "state int, counts array<double>")
        rows = sorted(rows.groupBy("state").applyInArrow(add, "state int, counts array<double>").collect())
        if not rows:
            return model
        total = np.array([row.counts for row in rows])
        model = normalized(Model(total[:, 0], total[:, 1 : 1 + STATES], total[:, 1 + STATES : -1]))
        likelihood = total[0, -1]
        if likelihood - before <= LEAST_GAIN * abs(likelihood):
            return model
        before = likelihood


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's distinct words with their shared class and count."""
    for batch in batches:
        parts = []
        for at in range(0, batch.num_rows, _SLICE):
            words, classes, _ = tokens(batch.column(0).slice(at, _SLICE))
            distinct, first, count = np.unique(words, return_index=True, return_counts=True)
            parts.append((distinct, classes[first], count))
        if parts:
            words, classes, counts = map(np.concatenate, zip(*parts))
            distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
            total = np.bincount(place, counts, len(distinct)).astype(np.int64)
            yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(classes[first]), pa.array(total)], ["word", "class", "n"])


def vocabulary(texts: DataFrame, own: int = OWN_CLASSES) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The ``own`` most frequent words' hashes in order, each shared class's room for its words, the tokens and the distinct ones.

    A word's count plus one is its room, and one more is for all words never
    seen.
    """
    counts = texts.select("text").mapInArrow(_word_counts, "word long, class int, n long")
    with staged(counts.groupBy("word", "class").agg(F.sum("n").alias("n"))) as counts:
        top = counts.where(F.col("class") < CLASSES - 1).orderBy(F.desc("n"), "word").limit(own).toArrow()
        sums = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect()
    room = np.ones(CLASSES)
    for row in sums:
        room[row["class"]] += row.n + row.words
    np.subtract.at(room, top["class"].to_numpy(), top["n"].to_numpy() + 1.0)
    return np.sort(top["word"].to_numpy().view(np.uint64)), room, sum(row.n for row in sums), sum(row.words for row in sums)


def score_texts(docs: DataFrame, modulus: int = 7, remainder: int = 2) -> DataFrame:
    """log10 probability of every whole text, under the states and under word counts alone.

    The model learns from the documents whose CRC-32 of the doc_id's digits
    doesn't leave ``remainder``; the others are ``held_out``. Returns
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``,
    one row per input row. Tokens are a text's words, A-Z in lower case, and
    its end. ``base_score`` takes each token's count plus one over all; both
    scores keep some room for words never seen. A null text is an empty one.    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(modulus, remainder).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    training = rows.where(~F.col("held_out"))
    frequent, room, learned, known = vocabulary(training)
    shared = docs.sparkSession.sparkContext.broadcast((fit(training, frequent), frequent, room))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // BLOCK_BYTES))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).repartition(parts, "block")

    def ask(key, table):
        words, _, offsets = tokens(table["text"])
        distinct, place = np.unique(words, return_inverse=True)
        count = np.bincount(place[np.repeat(~table["held_out"].to_numpy(), np.diff(offsets))], minlength=len(distinct))
        order, some, cuts = dealt(distinct % np.uint64(parts))
        packed = [w.tobytes() + c.tobytes() for w, c in zip(np.split(distinct[order], cuts), np.split(count[order], cuts))]
        return pa.table([pa.array([key[0].as_py()] * len(some), pa.int32()), pa.array(some.astype(np.int32)), pa.array(packed, pa.binary())], ["block", "part", "run"])

    def answer(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(r.as_buffer(), np.int64).reshape(2, -1) for r in table["run"]]
        words, count = np.concatenate(runs, axis=1)
        distinct, place = np.unique(words, return_inverse=True)
        total = np.bincount(place, count, len(distinct)).astype(np.int64)[place]
        packed = [c.tobytes() for c in np.split(total, np.cumsum([r.shape[1] for r in runs])[:-1])]
        return pa.table([table["block"], table["part"], pa.array(packed, pa.binary())], ["block", "part", "answer"])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        model, frequent, room = shared.value
        words, classes, offsets = tokens(table["text"], frequent)
        distinct, place = np.unique(words, return_inverse=True)
        count = np.zeros(len(distinct), np.int64)
        order, _, _ = dealt(distinct % np.uint64(parts))
        count[order] = np.concatenate([np.frombuffer(a.as_buffer(), np.int64) for a in answers.sort_by("part")["answer"]])
        count = count[place]
        add = lambda x: np.add.reduceat(x, offsets[:-1])
        base = add(np.log10(count + 1)) - np.diff(offsets) * np.log10(learned + known + 1)
        # A frequent word and the end are all that their classes hold.
        several = (classes >= OWN_CLASSES) & (classes < CLASSES - 1)
        share = np.where(several, np.log10((count + 1) / room[classes]), 0)
        whole = log_likelihoods(model, classes, offsets) + add(share)
        return pa.table(
            [table["doc_id"], table["held_out"], pa.array(np.diff(offsets)), pa.array(add((count > 0).astype(np.int64))),
             pa.array([learned] * len(table), pa.int64()), pa.array(base), pa.array(whole)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    asked = rows.groupBy("block").applyInArrow(ask, "block int, part int, run binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, answer binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
