"""Near-duplicate texts by DartMinHash signatures, banded joining and an exact check.

A text is the set of its five-word shingles. Every element owns a region as
high as its weight, into which hashed darts fall at a steady rate; each dart
belongs to one coordinate of the signature, and the earliest dart of each
coordinate stays. Two texts agree in a coordinate as often as their weighted
Jaccard similarity says. Texts that agree in a whole band of coordinates meet
in a bucket. A bucket's texts are first compared with a few centres, which joins
large groups. Texts that then still share a bucket with another class are joined
on their rarest shingles, which misses no similar pair. The true similarity
decides on every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.columns import mix, shingles, text_bytes, word_bounds, word_hashes
from accesslens.sources.store import stage, staged

WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity sought misses every band with a chance below one in 100,000.
BANDS, ROWS = 40, 6
# Texts that each bucket is compared with before the join on shingles.
CENTRES = 2
_SLICE = 256
_SALT = np.uint64(0xA24BAED4963EE407)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets: one row per set, ``size`` 32-bit coordinates.

    Set i holds ``elements[starts[i]:starts[i + 1]]``, distinct 64-bit
    hashes with positive weights. An empty set's coordinates are all ones.
    """
    none = np.iinfo(np.uint64).max
    best = np.full((len(starts) - 1) * size, none, np.uint64)
    whole = np.ceil(weights).astype(np.int64)
    cell = np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole)
    owner = np.repeat(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), whole)
    left = np.repeat(weights, whole) - cell
    seeds = mix(np.repeat(elements, whole) + cell.astype(np.uint64) * _SALT)
    mass = np.bincount(owner, left.clip(max=1), len(starts) - 1)
    # With so many darts a text rarely leaves a coordinate empty; then more are thrown.
    darts = size * (np.log(size) + 3)
    todo = mass > 0
    while todo.any():
        rows = np.flatnonzero(todo[owner])
        until = (darts / np.maximum(mass, 1e-9))[owner[rows]]
        h, time = seeds[rows], np.zeros(len(rows))
        while len(rows):
            h = mix(h + _SALT)
            time = time - np.log(((h >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
            stay = time < until
            rows, h, time, until = rows[stay], h[stay], time[stay], until[stay]
            spot = mix(h)
            hit = (spot >> np.uint64(40)).astype(np.float64) * 2.0**-24 < left[rows]
            place = owner[rows] * size + ((spot & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            # The time decides, as the bits of a positive float; the dart's hash names it.
            dart = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | h >> np.uint64(32)
            np.minimum.at(best, place[hit], dart[hit])
        todo &= (best.reshape(-1, size) == none).any(axis=1)
        darts *= 2
    return (best & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, size)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, in order, and where each text's start."""
    data, starts = text_bytes(texts)
    first, end, before = word_bounds(data, starts)
    found, offsets = shingles(word_hashes(data, first, end), before, WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            elements, starts = _shingle_sets(part.column(1))
            signature = dart_signatures(elements, np.ones(len(elements)), starts, BANDS * ROWS)
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(part), 0)
            for row in signature.reshape(-1, BANDS, ROWS).transpose(2, 0, 1):
                keys = mix(keys * _SALT + row)
            # Texts without words have no near copies but exact ones.
            some = np.diff(starts) > 0
            offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(offsets, keys[some].ravel().view(np.int64))
            yield pa.record_batch([part.column(0), bands], ["text_key", "bands"])


def text_key(text: str = "text") -> Column:
    """128-bit digest of a text; a null text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            elements, starts = _shingle_sets(part.column(1))
            sets = [elements[a:b].tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.record_batch([part.column(0), pa.array(sets, pa.binary())], ["text_key", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, two in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(both >= SIMILARITY * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.column(2).to_pylist()
        offsets = np.cumsum([0, *map(len, sets)]) // 8
        shingles = pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(sets), np.int64))
        yield pa.record_batch([*batch.columns[:2], shingles], ["text_key", "class", "shingles"])


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """``text_key, class`` of every text that shares a band with another one.

    Buckets with texts of two or more classes are compared with a few of their
    texts, the centres. Where that leaves pairs of two classes untested, the
    texts' shingles find those that are similar.
    """
    texts = docs.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    with ExitStack() as held:
        keep = lambda df: held.enter_context(staged(df))
        rows = texts.mapInArrow(_bands, "text_key binary, bands array<long>")
        rows = rows.groupBy("text_key").agg(F.first("bands").alias("bands"))
        rows = keep(rows.select("text_key", F.explode("bands").alias("band")))
        full = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        buckets = keep(rows.join(full, "band"))
        members = buckets.select("text_key").distinct()
        sets = texts.join(members, "text_key", "left_semi").dropDuplicates(["text_key"])
        sets = keep(sets.mapInArrow(_sets, "text_key binary, shingles binary"))

        def linked(pairs: DataFrame) -> DataFrame:
            own = sets.withColumnsRenamed({"text_key": "a", "shingles": "one"})
            other = sets.withColumnsRenamed({"text_key": "b", "shingles": "two"})
            links = pairs.join(own, "a").join(other, "b").select("a", "b", "one", "two")
            return keep(links.mapInArrow(_similar, "a binary, b binary"))

        classes = keep(members.withColumn("class", F.col("text_key")))
        classes = _merged(classes, linked(_centre_pairs(buckets)), keep)
        # Every pair of a bucket holds one of its first size - 1 texts.
        rows = buckets.where(F.col("size") > CENTRES + 1).join(classes, "text_key")
        mixed = rows.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        untested = keep(rows.join(mixed, "band", "left_semi").select("text_key", "class").distinct())
        if not untested.isEmpty():
            classes = _merged(classes, linked(_close_pairs(untested.join(sets, "text_key"), keep)), keep)
        return stage(classes)


def _centre_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of each bucket's centres with its other texts."""
    # Each bucket has its own order, so a text that is in many of them meets many centres.
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.xxhash64("text_key", "band"), "text_key"))
    chosen = rows.withColumn("place", place).where(F.col("place") <= CENTRES)
    chosen = chosen.select("band", F.col("text_key").alias("centre"))
    return (
        rows.join(chosen, "band")
        .where(F.col("text_key") != F.col("centre"))
        .select(F.least("text_key", "centre").alias("a"), F.greatest("text_key", "centre").alias("b"))
        .distinct()
    )


def _close_pairs(sets: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs of texts of different classes, among them all that reach the similarity sought.

    All texts order their shingles alike: those of one class only, then the
    others from rare to common. Two texts share no more shingles than either has
    from the first common one on. At a similarity of 4/5 they share 4/9 of both
    sizes' sum, so that shingle comes early: in the first ninth of the smaller
    text and the first fifth of the larger one.
    """
    rows = sets.select("text_key", "class", "shingles").mapInArrow(_listed, "text_key binary, class binary, shingles array<long>")
    rows = rows.select("text_key", "class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    owners = rows.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    owners = owners.agg(F.sum("n").alias("texts"), F.max(F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
    owners = owners.where("classes > 1").select("shingle", "texts", F.col("main.class").alias("main"))
    # Counted from the common end, a shingle's place is how many the text has from it on.
    left = F.row_number().over(Window.partitionBy("text_key").orderBy(F.desc("texts"), F.desc("shingle")))
    rows = rows.join(owners, "shingle").withColumn("left", left).where(F.col("left") * 5 >= F.col("size") * 4)
    rows = keep(rows.select("shingle", "text_key", "class", "size", "left", (F.col("class") == F.col("main")).alias("in_main")))
    # Texts of a shingle's largest class meet only those of its other classes.
    meets = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = rows.where(F.col("left") * 9 >= F.col("size") * 8).select(
        "shingle", F.explode(meets).alias("in_main"), F.col("text_key").alias("own"),
        F.col("class").alias("own_class"), F.col("size").alias("own_size"), F.col("left").alias("own_left"),
    )
    return (
        rows.join(small, ["shingle", "in_main"])
        .where("class != own_class and own_size <= size and least(left, own_left) * 9 >= (size + own_size) * 4")
        .select(F.least("text_key", "own").alias("a"), F.greatest("text_key", "own").alias("b"))
        .distinct()
    )


def _moved(rows: DataFrame, name: str, moves: DataFrame) -> DataFrame:
    """``rows`` with each class in column ``name`` replaced by the one it moves to, if any."""
    rows = rows.join(moves, F.col(name) == F.col("own"), "left")
    return rows.withColumn(name, F.coalesce("least", name)).drop("own", "least")


def _merged(classes: DataFrame, links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The classes after new links have joined some of them; ``keep`` stores a table for the next steps.

    Each round every class takes the least of its neighbours, if that is less
    than itself, and the links move along, until none joins two classes. Keys
    are digests, so a round removes a fixed share of the classes.
    """
    one = classes.select(F.col("text_key").alias("a"), F.col("class").alias("x"))
    two = classes.select(F.col("text_key").alias("b"), F.col("class").alias("y"))
    edges = links.join(one, "a").join(two, "b").where("x != y").select("x", "y")
    edges = keep(edges.union(edges.select("y", "x")).distinct())
    while not edges.isEmpty():
        moves = edges.groupBy(F.col("x").alias("own")).agg(F.min("y").alias("least"))
        moves = keep(moves.where("least < own"))
        classes = _moved(classes, "class", moves)
        edges = keep(_moved(_moved(edges, "x", moves), "y", moves).where("x != y").distinct())
    return keep(classes)


def _classed(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, class`` of every document."""
    classes = near_duplicate_texts(docs)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))
    return rows.join(classes, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("class", "text_key").alias("class")
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near copies that every document belongs to.

    Returns ``doc_id, class_id, class_size``, one row per input row. The class
    id is the least doc_id of the class (null if no member has one). Equal texts
    share a class, and so do texts joined by links of similarity 0.8 or more on
    their sets of five-word shingles; a shorter text is one shingle. Null and
    empty texts are equal.
    """
    rows = _classed(docs)
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(sizes, "class").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: the one with the least doc_id."""
    first = _classed(docs).groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")
    )
    kept = first.select("kept.doc_id", "kept.text_key")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), text_key().alias("own_key"))
    same = (F.col("own_key") == kept["text_key"]) & F.col("own_id").eqNullSafe(kept["doc_id"])
    rows = rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_key"])
    return rows.select("row.*")
