"""Approximate nearest vectors with an inverted multi-index.

Both halves of a vector are quantised on their own, with a codebook of K centres
each, so K * K cells share the space at the cost of 2 * K centres. A query visits
pairs of centres by the sum of the two distances, the least first, which a heap
finds without sorting all pairs. Vectors in the visited cells are compared exactly.

How many vectors a query has to visit depends on the data. It is measured: the
sample on which the codebooks are trained is searched in full, and the share of
vectors is taken at which nearly all true neighbours have been met.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.store import stage

# Numbers in the training sample, whatever the vectors' length.
SAMPLE_NUMBERS = 2_000_000
# Centres for each half at most.
MOST_CENTRES = 256
# Share of the sample's true neighbours that visited cells must hold.
TARGET = 0.97
# Vectors and queries that meet in one task.
_VECTORS, _QUERIES = 16_384, 2_048
_ROUNDS, _TRIED = 12, 256


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, one row per id.

    Vectors that are null, empty, zero, or hold a null or non-finite component
    are left out, and so are those without an id. Of several vectors under
    one id the least counts.
    """
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(x).alias("vector"))


def _rows(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers, the shorter ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.zeros((len(lists), width))
    size = np.diff(lists.offsets.to_numpy())
    at = np.repeat(np.arange(len(lists)), size)
    rows[at, np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    return rows


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, up to rounding."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def _centres(rows: np.ndarray, k: int) -> np.ndarray:
    """k-means; a centre that loses all its rows stays where it is."""
    draw = np.random.default_rng(0)
    centres = rows[draw.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(_ROUNDS):
        own = _squares(rows, centres).argmin(axis=1)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and the share of all vectors that a query visits."""

    halves: tuple[np.ndarray, np.ndarray]
    width: int
    share: float

    @classmethod
    def fit(cls, sample: np.ndarray, centres: int, k: int) -> MultiIndex:
        cut = max(1, sample.shape[1] // 2)
        halves = _centres(sample[:, :cut], centres), _centres(sample[:, cut:], centres)
        index = cls(halves, sample.shape[1], 1.0)
        asked = sample[:_TRIED]
        near = _squares(asked, sample)
        np.fill_diagonal(near, np.inf)
        near = np.argsort(near, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
        cells = index.cells(sample)
        held = np.bincount(cells, minlength=len(halves[0]) * len(halves[1]))
        met = []
        for a, b, own in zip(*index.distances(asked), near):
            order = np.argsort((a[:, None] + b).ravel(), kind="stable")
            seen = np.empty(len(order))
            seen[order] = np.cumsum(held[order])
            met.append(seen[cells[own]])
        if near.size:
            index.share = float(np.quantile(np.concatenate(met), TARGET)) / len(sample)
        return index

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return _squares(rows[:, :cut], self.halves[0]), _squares(rows[:, cut:], self.halves[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        a, b = self.distances(rows)
        return a.argmin(axis=1) * len(self.halves[1]) + b.argmin(axis=1)

    def visited(self, a: np.ndarray, b: np.ndarray, held: np.ndarray, wanted: float) -> list[int]:
        """Cells by rising sum of the distances ``a`` and ``b``, until they hold ``wanted`` vectors."""
        first, second = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        x, y = a[first].tolist(), b[second].tolist()
        rows, columns, width = first.tolist(), second.tolist(), len(b)
        # Of each row only the next column waits, and a row only once the one before it has begun.
        heap, found = [(x[0] + y[0], 0, 0)], []
        while heap and wanted > 0:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * width + columns[j]
            if held[cell]:
                found.append(cell)
                wanted -= held[cell]
            if j + 1 < len(y):
                heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
        return found


def _nearest(query_ids, queries, visits, ids, rows, cells, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact distances of the k nearest rows in each query's cells."""
    order = np.argsort(cells, kind="stable")
    ids, rows, cells = ids[order], rows[order], cells[order]
    norms, found = (rows**2).sum(axis=1), []
    for query_id, query, visit in zip(query_ids, queries, visits):
        begin, stop = np.searchsorted(cells, visit), np.searchsorted(cells, visit, side="right")
        mark = np.zeros(len(cells) + 1, np.int64)
        np.add.at(mark, begin, 1)
        np.add.at(mark, stop, -1)
        live = np.flatnonzero((np.cumsum(mark[:-1]) > 0) & (ids != query_id))
        rough = norms[live] - 2 * (rows[live] @ query)
        if len(live) > k:
            # Rounding stays far below this, so no row of the k nearest is lost.
            slack = 1e-9 * (norms[live].max() + query @ query)
            live = live[rough <= np.partition(rough, k - 1)[k - 1] + slack]
        exact = np.sqrt(((rows[live] - query) ** 2).sum(axis=1))
        top = np.lexsort((ids[live], exact))[:k]
        found.append((np.full(len(top), query_id), ids[live][top], exact[top]))
    return tuple(map(np.concatenate, zip(*found)))


def near_vectors(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """About the k nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Queries are the vectors whose id is divisible by ``every``; all vectors but
    the query's own are candidates. Distances are exact, equal ones rank by
    vec_id, and a query with fewer than k candidates gets them all. See
    :func:`usable` for vectors that take no part. Shorter vectors count as
    filled up with zeros.
    """
    rows = stage(usable(vectors))
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    size = max(2 * k, SAMPLE_NUMBERS // width)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).select("vector").toArrow()
    if n < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex.fit(_rows(sample["vector"], width), int(min(MOST_CENTRES, max(4, n**0.5 / 2))), k)
    n_cells = len(index.halves[0]) * len(index.halves[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_rows(batch.column(1), width))
            yield pa.record_batch([*batch.columns, pa.array(cells)], ["vec_id", "vector", "cell"])

    placed = rows.mapInArrow(place, "vec_id long, vector array<double>, cell long")
    held = np.zeros(n_cells, np.int64)
    # At most one row for each of the MOST_CENTRES ** 2 cells.
    for row in placed.groupBy("cell").count().collect():
        held[row.cell] = row["count"]
    # Neighbouring cells share a block; a cell that holds more than a block is spread over several.
    block = np.cumsum(held) // _VECTORS
    spread = -(-held // _VECTORS)
    asked = max(1, -(-n // (every * _QUERIES)))
    wanted = index.share * n + k + 1

    def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, cells = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            own = block[cells] - ids % np.maximum(spread[cells], 1)
            yield pa.record_batch([*batch.columns, pa.array(own)], ["vec_id", "vector", "cell", "block"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "vector", "cells", "block"]
        for batch in batches:
            for query_id, vector, a, b in zip(
                batch.column(0).to_pylist(), batch.column(1), *index.distances(_rows(batch.column(1), width))
            ):
                cells = np.sort(np.array(index.visited(a, b, held, wanted)))
                by_block: dict[int, list[int]] = {}
                for cell, last, parts in zip(cells.tolist(), block[cells].tolist(), spread[cells].tolist()):
                    for part in range(parts):
                        by_block.setdefault(last - part, []).append(cell)
                yield pa.record_batch(
                    [pa.array([query_id] * len(by_block), pa.int64()), pa.array([vector.as_py()] * len(by_block), pa.list_(pa.float64())),
                     pa.array(list(by_block.values()), pa.list_(pa.int64())), pa.array(list(by_block), pa.int64())],
                    names,
                )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], ["query_id", "vec_id", "score"])
        found = _nearest(
            left["query_id"].to_numpy(), _rows(left["vector"], width), (np.array(c) for c in left["cells"].to_pylist()),
            right["vec_id"].to_numpy(), _rows(right["vector"], width), right["cell"].to_numpy(), k,
        )
        return pa.table(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    queries = rows.where(F.col("vec_id") % every == 0).mapInArrow(
        ask, "query_id long, vector array<double>, cells array<long>, block long"
    )
    queries = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(asked)).cast("int"))
    candidates = placed.mapInArrow(block_rows, "vec_id long, vector array<double>, cell long, block long")
    candidates = candidates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(asked - 1))))
    best = queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
