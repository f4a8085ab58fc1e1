"""Packing of tokenized documents into sequences of one length.

Documents come one by one and each goes to a partly filled window, chosen by
the sum-of-squares rule: of all levels at which a window stands, and of opening
a new one, take the one after which the squared counts of windows per level add
up to the least. This keeps many different levels open, so that later documents
find a window they fill exactly. What is still open when a partition ends is cut
and put together, so no padding is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from accesslens.llm.tokens import blocks, id_and_text, tokenizer

COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(),
}


@dataclass
class Piece:
    """Consecutive tokens of one document, as packed 32-bit ids."""

    doc_id: int | None
    start: int
    ids: bytes | memoryview
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[: 4 * at], self.doc_tokens),
            Piece(self.doc_id, self.start + at, self.ids[4 * at :], self.doc_tokens),
        )


class SumOfSquares:
    """Online packer: ``add`` and ``close`` yield sequences, each a list of pieces."""

    def __init__(self, size: int):
        self.size = size
        # Windows that stand at each level; none stand at 0 or at the full size.
        self.count = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        length = len(piece)
        if not length:
            return
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (count[h + length] - count[h]) + 2, or 1 - 2 * count[h] if that fills it.
        change = 2 * (self.count[length:] - self.count[: self.size + 1 - length]) + 2
        change[-1] -= 1
        change[self.count[: self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.count[length] + 1  # a new window
        level = int(np.argmin(change))
        window = []
        if level:
            window = self.open[level].pop()
            self.count[level] -= 1
        window.append(piece)
        if level + length == self.size:
            yield window
        else:
            self.open.setdefault(level + length, []).append(window)
            self.count[level + length] += 1

    def close(self) -> Iterator[list[Piece]]:
        """The open windows, the emptier cut up to fill the fuller.

        What is left at last, less than one sequence, comes as sequences
        whose lengths are powers of two.
        """
        windows = [(level, w) for level in sorted(self.open, reverse=True) for w in self.open[level]]
        whole = sum(level for level, _ in windows) // self.size
        loose = [piece for _, w in windows[whole:] for piece in w][::-1]
        gaps = [(w, self.size - level) for level, w in windows[:whole]]
        left = sum(map(len, loose)) - sum(gap for _, gap in gaps)
        gaps += [([], 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]
        for window, gap in gaps:
            while gap:
                piece = loose.pop()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    loose.append(rest)
                window.append(piece)
                gap -= len(piece)
            yield window
        self.open, self.count = {}, np.zeros_like(self.count)


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pieces of every document's tokens and their places in sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. ``end_id`` follows each document's tokens, so an
    empty or null text is one token. Sequences are full, but for at most one of
    each power of two per partition of the input. Repeated rows and null ids
    are documents of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, end = SumOfSquares(size), np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        for ids, texts in blocks(batches):
            done: list[list[Piece]] = []
            found, start = tokenizer(definition).encode_texts(texts.to_pylist())
            for doc_id, a, b in zip(ids.to_pylist(), start, start[1:]):
                tokens = found[a:b].tobytes() + end
                done += packer.add(Piece(doc_id, 0, memoryview(tokens), len(tokens) // 4))
            yield _rows(done, sequence)
            sequence += len(done)
        yield _rows(packer.close(), sequence)

    schema = ", ".join(f"{name} long" for name in COLUMNS)
    return id_and_text(docs).mapInArrow(pack, schema)


def _rows(sequences: Iterable[list[Piece]], first: int) -> pa.RecordBatch:
    rows = []
    for n, pieces in enumerate(sequences):
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, first + n, offset))
            offset += len(p)
    columns = zip(*rows) if rows else [[]] * len(COLUMNS)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, COLUMNS.values())], list(COLUMNS))
