"""Exact nearest vectors by inner product, with bounds from coarse to fine.

A vector is cut into segments, and each segment's mean and deviation give a
lower bound on the distance to another vector, which is an upper bound on the
inner product: two segments of length n contribute at most
n * (mean * mean + deviation * deviation). Few long segments rule out most
candidates, more and shorter ones most of the rest, and only what survives is
multiplied out. Queries and candidates meet in blocks; each block returns the
best few for every query, so little is left to merge. Within a block, bounds and
products are matrix products for a group of queries at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates and queries in one block.
CANDIDATES, QUERIES = 16_384, 2_048
# Queries of a block whose bounds are in memory together.
GROUP = 16
LEVELS = (4, 16)
_LONG = np.iinfo(np.int64)


def quantized(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and each component as floor(scale * x), one row per id.

    Vectors that are null or hold a null or non-finite component are left
    out, and so are those without an id. Of several vectors under one id the
    least counts.
    """
    x = F.col("embedding").cast("array<double>")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(whole)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    rows = np.zeros((len(lists), width), np.int64)
    size = np.diff(lists.offsets.to_numpy())
    at = np.repeat(np.arange(len(lists)), size)
    rows[at, np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)] = lists.flatten().to_numpy()
    return rows


def _segments(rows: np.ndarray, level: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that products of rows are bounds."""
    edges = np.unique(np.linspace(0, rows.shape[1], min(level, rows.shape[1]) + 1).astype(int))
    size = np.diff(edges)
    mean = np.add.reduceat(rows, edges[:-1], axis=1) / size
    square = np.add.reduceat(rows.astype(float) ** 2, edges[:-1], axis=1) / size
    deviation = np.sqrt(np.maximum(square - mean**2, 0))
    return np.concatenate([mean * np.sqrt(size), deviation * np.sqrt(size)], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products row by row; beyond 64 bits the nearest number that fits."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**62:
        return np.einsum("ij,ij->i", a, b)
    exact = (a.astype(object) * b.astype(object)).sum(axis=1)
    return np.array([min(max(int(x), _LONG.min), _LONG.max) for x in exact], np.int64)


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of each query with each row."""
    if rows.dtype == float:
        return queries @ rows.T
    return np.stack([_products(np.broadcast_to(query, rows.shape), rows) for query in queries])


def best_in_block(query_ids, queries, ids, rows, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: query ids, candidate ids and scores."""
    found = []
    coarse, fine = ((_segments(queries, n), _segments(rows, n)) for n in LEVELS)
    norms = np.linalg.norm(rows.astype(float), axis=1).max(initial=0)
    # Rounding in the bounds stays far below this.
    slack = 1e-9 * np.linalg.norm(queries.astype(float), axis=1, keepdims=True) * norms + 1e-6
    most = [max(abs(float(x.max(initial=0))), abs(float(x.min(initial=0)))) for x in (queries, rows)]
    if most[0] * most[1] * rows.shape[1] < 2**53:
        # Doubles hold these whole numbers and their sums exactly.
        queries, rows = queries.astype(float), rows.astype(float)
    few = min(4 * k, len(ids))
    for start in range(0, len(query_ids), GROUP):
        group = slice(start, start + GROUP)
        bound = coarse[0][group] @ coarse[1].T + slack[group]
        bound[query_ids[group, None] == ids] = -np.inf
        first = np.argpartition(bound, len(ids) - few, axis=1)[:, len(ids) - few :]
        least = np.full((len(bound), 1), -np.inf)
        for q, at in enumerate(first):
            at = at[bound[q, at] > -np.inf]
            if len(at) >= k:
                least[q] = np.sort(_scores(queries[start + q][None], rows[at])[0])[-k]
        live = (bound >= least) & (bound > -np.inf)
        some = np.flatnonzero(live.any(axis=0))
        live = live[:, some] & (fine[0][group] @ fine[1][some].T + slack[group] >= least)
        some, live = some[live.any(axis=0)], live[:, live.any(axis=0)]
        for query_id, scores, kept in zip(query_ids[group], _scores(queries[group], rows[some]), live):
            at, scores = some[kept], scores[kept].astype(np.int64)
            if len(at) > k:
                best = scores >= np.partition(scores, -k)[-k]
                at, scores = at[best], scores[best]
            # ~x falls as x rises, also for the least number, which has no negative.
            top = np.lexsort((ids[at], ~scores))[:k]
            found.append((np.full(len(top), query_id), ids[at][top], scores[top]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Queries are the vectors whose id is divisible by ``every``; candidates
    are all vectors but the query's own. Returns ``query_id, rank, vec_id,
    score``; equal scores rank by vec_id, and a query with fewer than k
    candidates gets them all. Vectors of different length are compared over
    the components both have.
    """
    rows = quantized(vectors)
    n = vectors.count()
    blocks, asked = max(1, -(-n // CANDIDATES)), max(1, -(-n // (every * QUERIES)))
    part = lambda of, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(of))
    every_ = lambda of: F.explode(F.sequence(F.lit(0), F.lit(of - 1)))
    queries = rows.where(F.col("vec_id") % every == 0).withColumn("q", part(asked, 1).cast("int")).withColumn("c", every_(blocks))
    candidates = rows.withColumn("c", part(blocks, 2).cast("int")).withColumn("q", every_(asked))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(1, *(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (left, right)))
        ids = [t["vec_id"].to_numpy() for t in (left, right)]
        return pa.table(list(map(pa.array, best_in_block(ids[0], _matrix(left["vector"], width), ids[1], _matrix(right["vector"], width), k))), names)

    best = queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
