"""Ranked lexical search: every document is scored for every item, the best few are kept.

A document's score for an item is the sum of weight times impact over the item's
terms. Items are few and documents many, so documents are read once and items come
to them: a tile of items holds the weights of its vocabulary as a dense matrix, a tile
of documents the impacts of the same terms, and one matrix product scores all their
pairs. Products run in float64, which is exact as long as sums stay below 2^53; tiles
of the vocabulary are cut so that they do, and are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.columns import lower_ascii, text_bytes, word_bounds, word_hashes
from accesslens.llm.tokens import blocks, id_and_text

# Bytes of item texts in one group of items. Each group is sent to all tasks, and reads the documents anew.
GROUP_BYTES = 8 << 20
# Items, terms and documents in one product.
_ITEMS, _TERMS, _DOCUMENTS = 1024, 4096, 1024
# Impacts stay below this.
_MOST_IMPACT = 1_000_000
_EXACT = 2**53
# Every byte but ASCII letters, digits and the bytes of other characters ends a term.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term, A-Z taken as a-z, and how many terms precede each text."""
    data, starts = text_bytes(texts)
    data = lower_ascii(data)
    first, end, before = word_bounds(data, starts, _GAPS)
    return word_hashes(data, first, end), before


def _counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which term of the sorted vocabulary how often, and all terms of each text."""
    terms, before = _terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
    known = np.flatnonzero(vocabulary[at] == terms) if len(vocabulary) else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(before))[known]
    pairs, count = np.unique(text * max(1, len(vocabulary)) + at[known], return_counts=True)
    return pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), count, np.diff(before)


@dataclass
class Items:
    """Items by id, with each one's terms counted over their common vocabulary."""

    ids: np.ndarray
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Items:
        texts = table["text"].combine_chunks()
        vocabulary = np.unique(_terms(texts)[0])
        return cls(table["item_id"].to_numpy(), vocabulary, *_counts(texts, vocabulary)[:3])


@dataclass
class Statistics:
    """Documents with a term, all terms of all documents, and the documents that hold each vocabulary term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        n = self.documents
        return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in self.holding], np.int64)


def _statistics(docs: DataFrame, items: Items) -> Statistics:
    vocabulary = items.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Place 0 counts the documents, 1 their terms, the others who holds each term.
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for _, texts in blocks(batches):
            _, term, _, size = _counts(texts, vocabulary)
            total[:2] += [(size > 0).sum(), size.sum()]
            total[2:] += np.bincount(term, minlength=len(vocabulary))
        place = np.flatnonzero(total)
        yield pa.record_batch([pa.array(place), pa.array(total[place])], ["place", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    # One row for each term of one group of items at most.
    for row in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row.place] = row.n
    return Statistics(int(total[0]), int(total[1]), total[2:])


def _slices(weight: np.ndarray, terms: np.ndarray) -> Iterator[np.ndarray]:
    """``terms`` in runs for which no item's sum can reach 2^53."""
    while len(terms):
        sums = np.cumsum(weight[:, terms[:_TERMS]].max(axis=0)) * _MOST_IMPACT
        stop = max(1, int(np.searchsorted(sums, _EXACT)))
        yield terms[:stop]
        terms = terms[stop:]


class Best:
    """The k highest scores of each item so far, equal scores by ascending id."""

    def __init__(self, items: int, k: int):
        self.k, self.items = k, items
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self._least = np.zeros(items, np.int64)

    def add(self, first_item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Scores of all ``docs`` (columns) for some items (rows) from ``first_item`` on."""
        # A score equal to the least one kept may still win by its id.
        least = np.maximum(self._least[first_item : first_item + len(scores)], 1)
        if scores.shape[1] > self.k:
            own = np.partition(scores, scores.shape[1] - self.k, axis=1)[:, -self.k]
            least = np.maximum(least, own)
        item, doc = np.nonzero(scores >= least[:, None])
        item, doc, score = item + first_item, docs[doc], scores[item, doc]
        item, doc, score = (np.concatenate(c) for c in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        last = place[kept] == self.k - 1
        self._least[self.item[last]] = self.score[last]


def _search(docs: DataFrame, items: Items, k: int) -> DataFrame:
    found = _statistics(docs, items)
    weights, n_docs, n_terms = found.weights(), found.documents, found.terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items.ids), k)
        for ids, texts in blocks(batches):
            doc, term, count, size = _counts(texts, items.vocabulary)
            m = 100 - 75 + (75 * size * n_docs) // max(1, n_terms)
            impact = (1_000_000_000 * count) // (1000 * count + 8 * m[doc])
            named = ids.is_valid().to_numpy(zero_copy_only=False)
            ids = ids.fill_null(0).to_numpy()
            for at in range(0, len(ids), _DOCUMENTS):
                begin, stop = np.searchsorted(doc, [at, at + _DOCUMENTS])
                # Only terms that these documents hold take part.
                present, column = np.unique(term[begin:stop], return_inverse=True)
                tile = np.zeros((len(present), len(ids[at : at + _DOCUMENTS])))
                tile[column, doc[begin:stop] - at] = impact[begin:stop]
                for first in range(0, len(items.ids), _ITEMS):
                    a, b = np.searchsorted(items.item, [first, first + _ITEMS])
                    place = np.searchsorted(present, items.term[a:b])
                    held = np.flatnonzero(place < len(present))
                    held = held[present[place[held]] == items.term[a:b][held]]
                    weight = np.zeros((len(items.ids[first : first + _ITEMS]), len(present)))
                    weight[items.item[a:b][held] - first, place[held]] = (items.count * weights[items.term])[a:b][held]
                    scores = np.zeros((len(weight), tile.shape[1]), np.int64)
                    for part in _slices(weight, np.flatnonzero(weight.any(axis=0))):
                        scores += (weight[:, part] @ tile[part]).astype(np.int64)
                    keep = np.flatnonzero(named[at : at + _DOCUMENTS])
                    best.add(first, ids[at : at + _DOCUMENTS][keep], scores[:, keep])
        yield pa.record_batch(
            [pa.array(items.ids[best.item]), pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"]
        )

    return docs.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Equal scores rank by ascending doc_id; only scores above 0 count. A term
    is a run of letters, digits and non-ASCII characters, A-Z taken as a-z.
    Null texts have no terms. Documents without an id count in the statistics
    but aren't returned; items without an id are left out, and of several
    texts under one item the least counts. Repeated documents are ranked each.
    """
    docs = id_and_text(docs)
    items = items.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id"))
    items = items.agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    found = [_search(docs, Items.of(items.where(group == g).toArrow()), k) for g in range(groups)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return best.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
