"""Fingerprints of documents by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, weighted by how often they
occur. For each coordinate every term draws two gamma values and a uniform one
from its hash; they turn the term's weight into a level and a time of arrival,
and the earliest term with its level is the sample. Equal terms draw equal
values in every text, so two texts share a sample with a chance equal to their
generalised Jaccard similarity: the sum of the lesser weights over the sum of
the greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.columns import mix, shingles, text_bytes, word_bounds, word_hashes

SAMPLES = 64
WORDS = 2
_SLICE = 512
_DRAWS = 1 << 16
_random = np.random.default_rng(20)
# What a term can draw: gamma(2, 1) twice, and a uniform value. A term's hash picks a row for each coordinate.
_RATE, _COST = _random.gamma(2, 1, (2, _DRAWS)).astype(np.float32)
_SHIFT = _random.random(_DRAWS, np.float32)
_PICK = _random.integers(0, 1 << 31, SAMPLES).astype(np.uint32) * 2 + 1


def _arrival(draw: np.ndarray, log_weight: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Level and time of arrival of terms, the time as the bits of a positive float."""
    rate, shift = _RATE[draw], _SHIFT[draw]
    level = np.floor(log_weight / rate + shift)
    time = _COST[draw] * np.exp(-rate * (level - shift + 1))
    return level, time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


_ONCE = _arrival(np.arange(_DRAWS), 0.0)[1]


def sample_terms(terms: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Samples of weighted sets: one row per set of 16-bit values.

    Set i holds ``terms[starts[i]:starts[i + 1]]``, distinct 64-bit hashes with
    positive weights. An empty set's samples are all ones.
    """
    short = (terms >> np.uint64(32)).astype(np.uint32)
    name = terms & np.uint64(0xFFFFFFFF)
    other = np.flatnonzero(weights != 1)
    logs = np.log(weights[other]).astype(np.float32)
    some = np.flatnonzero(np.diff(starts))
    found = np.full((len(starts) - 1, SAMPLES), 0xFFFF, np.uint16)
    for k in range(SAMPLES if len(some) else 0):
        draw = (short * _PICK[k]) >> np.uint32(16)
        value = _ONCE[draw] | name
        level, time = _arrival(draw[other], logs)
        level = level.astype(np.int64).astype(np.uint64)
        value[other] = time | np.where(level == 0, name[other], mix(name[other] + (level << np.uint64(32))) & np.uint64(0xFFFFFFFF))
        best = np.minimum.reduceat(value, starts[some])
        found[some, k] = (best ^ best >> np.uint64(16)) & np.uint64(0xFFFF)
    return found


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of samples for each text; equal texts have equal rows."""
    data, starts = text_bytes(texts)
    first, end, before = word_bounds(data, starts)
    terms, offsets = shingles(word_hashes(data, first, end), before, WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    weights = np.diff(np.append(at, len(terms)))
    return sample_terms(terms[at], weights, np.searchsorted(owner[at], np.arange(len(texts) + 1)))


def _with_next(docs: DataFrame) -> DataFrame:
    """Documents in order within parts, each part followed by a copy of the next one's start.

    Parts are ranges of doc_id. Only ids are read to find them, and each part
    sends its first document to the part before it (the first part's to the
    last), so every row finds its successor in its own part.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.where("doc_id is not null").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    cuts = F.array(*(F.lit(int(c)) for c in sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    part = F.size(F.filter(cuts, lambda c: c <= F.col("doc_id")))
    rows = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(part))
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id"))
    heads = sorted(rows.groupBy("part").agg(first.alias("first")).collect())
    before = {row.part: heads[i - 1].part for i, row in enumerate(heads)}
    head = F.lit(None).cast("int")
    if heads:
        to = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
        ids = F.create_map(*(x for row in heads for x in (F.lit(row.part), F.lit(row.first.doc_id).cast("long"))))
        head = F.when(F.col("doc_id").eqNullSafe(ids[F.col("part")]), to[F.col("part")])
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(head.alias("part"), F.lit(True).alias("guest"))
    rows = rows.withColumn("to", F.explode(F.when(head.isNull(), F.array(own)).otherwise(F.array(own, guest))))
    rows = rows.select("to.part", "to.guest", "doc_id", "text")
    return rows.repartition(parts, "part").sortWithinPartitions("part", "guest", "doc_id", "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None  # the last row so far, which waits for its successor
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            rows = list(zip(*(c.to_pylist() for c in batch.slice(at, _SLICE).columns)))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            texts = [row[3] for row in rows]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
            edited = [texts[i][: len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][: len(texts[i]) // 2] for i in pairs]
            found = fingerprints(pa.array(texts, pa.large_string()))
            changed = fingerprints(pa.array(edited, pa.large_string()))
            own, following = found[pairs], found[np.array(pairs, int) + 1]
            written = lambda samples: [row.astype(">u2").tobytes().hex() for row in samples]
            yield pa.record_batch(
                [
                    pa.array([rows[i][2] for i in pairs], pa.int64()),
                    pa.array([len(texts[i]) for i in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                    pa.array(written(own), pa.string()),
                    pa.array(written(changed), pa.string()),
                    pa.array((own == changed).mean(axis=1)),
                    pa.array((own == following).mean(axis=1)),
                ],
                names,
            )


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """A fingerprint of every text and of an edited one, and how alike they are.

    The edited text has its last half (rounded down, in code points) replaced by
    as much of the next document's start, in order of doc_id; the last is
    followed by the first. Null ids come first, and rows of one id follow each
    other by text. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per input row. The
    likeness is the share of equal samples. Null and empty texts are equal.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return _with_next(docs).mapInArrow(_compare, schema)
