"""Token counts, encodings and decodings of whole texts.

Tasks take a few megabytes of text at a time, find the different pieces in it
(words, mostly) and encode each of them once. The tokenizer file is read where
the job is started and sent along with the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.bpe import BpeTokenizer
from accesslens.llm.columns import text_bytes

# Bytes of text handled at once. A longer text is handled alone.
BLOCK_BYTES = 2 << 20


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> BpeTokenizer:
    """The tokenizer of a file's text, built once in each worker."""
    return BpeTokenizer(definition)


class PrefixCounts:
    """Token counts of texts at every prefix, for tokenizers that keep white space.

    The count of a prefix of a text is that of the whole pieces in it plus that
    of a prefix of one piece, and each different piece is counted once.
    """

    def __init__(self, codec: BpeTokenizer, texts: list[str]):
        pieces = codec.pieces(texts)
        sizes, counts, ends = [], [], []
        for group in codec.groups(pieces):
            found = codec.merges.prefixes(*group)
            border = found.borders(found.end)
            sizes.append(group[1])
            counts.append(found.count[found.end])
            # Where each token of the piece ends, in bytes from the piece's start.
            ends.append((np.arange(len(border)) - np.repeat(found.start, group[1] + 1))[border])
        self._sizes = np.concatenate([*sizes, codec.special_sizes])
        tokens = np.concatenate([*counts, np.ones(len(codec.special_ids), np.int64)])
        self._ends = np.concatenate([*ends, codec.special_sizes])
        self._first = np.cumsum(tokens) - tokens
        self._which, self._texts = pieces.which, pieces.texts
        # Tokens and bytes before each piece.
        self._tokens = np.concatenate([[0], np.cumsum(tokens[pieces.which])])
        self._bytes = np.concatenate([[0], np.cumsum(self._sizes[pieces.which])])
        #: Exact number of tokens of each text.
        self.totals = np.diff(self._tokens[pieces.texts])

    def bytes_within(self, limit: int) -> np.ndarray:
        """UTF-8 bytes of each text that its first ``limit`` tokens cover."""
        begin, stop = self._texts[:-1], self._texts[1:]
        budget = self._tokens[begin] + limit
        # The last piece that starts within the budget.
        piece = np.minimum(np.searchsorted(self._tokens, budget, side="right") - 1, stop)
        covered = self._bytes[piece] - self._bytes[begin]
        left = budget - self._tokens[piece]
        inside = np.flatnonzero((piece < stop) & (left > 0))
        covered[inside] += self._ends[self._first[self._which[piece[inside]]] + left[inside] - 1]
        return covered


def token_counts(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Exact token count of every text, and how much of it fits ``limit`` tokens.

    For byte-level files that keep white space. Returns ``doc_id, n_bytes,
    n_tokens, over_limit, fit_bytes``, one row per input row; ``fit_bytes`` is
    the size of the longest run of whole tokens from the start that stays
    within the limit. A null or empty text has no tokens. Repeated rows and
    null ids stay as they are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            found = PrefixCounts(tokenizer(definition), texts.to_pylist())
            sizes = np.diff(text_bytes(texts)[1])
            yield pa.record_batch(
                [ids, pa.array(sizes), pa.array(found.totals), pa.array(found.totals > limit),
                 pa.array(found.bytes_within(limit))],
                ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_bytes"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_bytes long"
    return id_and_text(docs).mapInArrow(count, schema)


def encodings(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every text, and the text they decode to.

    Returns ``doc_id, ids, decoded``: ids packed as little-endian unsigned
    32-bit integers. A null or empty text gives empty ids and text.
    """
    return _encoded(docs, definition, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Like ``encodings``, with SHA-256 digests in place of the ids and the text."""
    return _encoded(
        docs,
        definition,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (
            len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest(),
        ),
    )


def _encoded(docs: DataFrame, definition: str, columns: str, row: Callable) -> DataFrame:
    schema = f"doc_id long, {columns}"
    names = [c.split()[0] for c in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tokenizer(definition)
        for ids, texts in blocks(batches):
            tokens, start = codec.encode_texts(texts.to_pylist())
            each = (tokens[a:b] for a, b in zip(start, start[1:]))
            found = zip(*(row(t.tobytes(), "".join(codec.decode(t.tolist()))) for t in each))
            yield pa.record_batch([ids, *map(pa.array, found)], names)

    return id_and_text(docs).mapInArrow(encode, schema)


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The first two columns, ids and texts, of as many rows at a time as hold about ``size`` bytes."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(1))[1]))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.column(0).slice(at, stop - at), batch.column(1).slice(at, stop - at)
            at = stop
