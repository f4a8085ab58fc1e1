"""Access to Arrow text columns as bytes and words, without Python objects per word.

A word is a run of bytes other than space and ASCII control white space
(0x09-0x0D). Word hashes are 64 bits of the word's bytes and length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
# Masks that keep the first n bytes of eight, little-endian.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _HALF)) * _ODD_2
    h = (h ^ (h >> _HALF)) * _ODD_2
    return h ^ (h >> _HALF)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each starts (one entry more than texts).

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return held, starts - starts[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, every other byte as it is."""
    return _LOWER[data]


def word_bounds(
    data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and how many words precede each text.

    Texts' borders end words, and so do the bytes marked in ``gaps``.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = starts[1:-1]
    joined = borders[(inside[borders] & inside[borders + 1])]
    begins[joined] = ends[joined] = True
    first, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return first, end, np.searchsorted(first, starts)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    size = end - first
    h = size.astype(np.uint64) * _ODD_1
    h = mix(h ^ (eights[first] & _KEEP[np.minimum(size, 8)]))
    at, left = first + 8, size - 8
    live = np.flatnonzero(left > 0)
    while len(live):
        h[live] = mix((h[live] + _ODD_1) ^ (eights[at[live]] & _KEEP[np.minimum(left[live], 8)]))
        at[live] += 8
        left[live] -= 8
        live = live[left[live] > 0]
    return h


def shingles(words: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words inside a text, and how many precede each text.

    A text of fewer words has one shingle of all of them; a text without words has none.
    """
    count = np.diff(before)
    runs = np.where(count >= width, count - width + 1, (count > 0).astype(count.dtype))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(before[:-1] - offsets[:-1], runs) + np.arange(offsets[-1])
    stop = np.repeat(before[1:], runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    h = np.zeros(len(at), np.uint64)
    for k in range(width):
        h = h * _ODD_1 + np.where(at + k < stop, padded[at + k], np.uint64(0))
    return mix(h), offsets


def dealt(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts the entries of each part together, the parts that have any, and where each begins but the first."""
    order = np.argsort(part, kind="stable")
    some, first = np.unique(part[order], return_index=True)
    return order, some, first[1:]
