"""Byte-pair encoding from a merge list by dynamic programming over prefixes.

Merging pairs in order of rank has a useful property: cutting an encoding
after any of its tokens leaves the encoding of that prefix. So each prefix of a
piece has one last token: the one token that may stand next to the last token
of what precedes it. ``Merges.prefixes`` finds it for every prefix, with the token
count of every prefix. It reads many pieces side by side, one more symbol of each
at a time, so all the work is done on arrays.

The same property bounds the lookahead. Whatever follows, the encoding passes
through one of the last ``lookahead`` prefixes (the longest token's length).
Tokens on which all of these agree are final: ``Merges.transduce`` emits them and
forgets their symbols, so it holds a few times ``lookahead`` symbols of a piece.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from accesslens.llm.columns import word_hashes

# Unicode white space. ``\s`` of Python's regex also takes the separators 0x1C-0x1F.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OTHER, _LETTER, _NUMBER, SPACE = range(4)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)
_NEVER = 1 << 40
# Symbols of pieces that are encoded side by side, which bounds the arrays' size.
_SIDE_BY_SIDE = 1 << 18
_MEMO_BITS = 20


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_OF = {c: b for b, c in _byte_characters().items()}


@cache
def _kinds() -> np.ndarray:
    """For every code point: letter, number, white space or other."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (SPACE, f"[{_WHITE}]+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def characters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's UTF-8 bytes, its code points, and the kind of each."""
    data = np.frombuffer(text.encode(), np.uint8)
    codes = data if len(data) == len(text) else np.frombuffer(text.encode("utf-32-le"), "<u4")
    return data, codes, _kinds()[codes]


def byte_places(data: np.ndarray, codes: np.ndarray, *places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places of characters as places in the text's bytes."""
    if len(codes) == len(data):
        return places
    width = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))])
    return tuple(width[p] for p in places)


def ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first, first + 1, ...`` of each range in turn, ``size`` of them."""
    total = np.cumsum(size)
    return np.repeat(first - total + size, size) + np.arange(total[-1] if len(total) else 0)


class _Lookup:
    """A number for each key, in a hash table that whole arrays of keys are looked up in."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = (8 * len(keys) + 8).bit_length()
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, _NONE)
        self._values = np.full(1 << bits, -1, np.int32)
        keys, left = keys.astype(np.uint64), np.arange(len(keys))
        at = self._slot(keys)
        while len(left):
            free = left[self._keys[at[left]] == _NONE]
            won = free[np.unique(at[free], return_index=True)[1]]
            self._keys[at[won]], self._values[at[won]] = keys[won], values[won]
            left = np.setdiff1d(left, won)
            at[left] = (at[left] + 1) & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> self._shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The values of ``keys``, -1 for those that aren't there."""
        keys = keys.astype(np.uint64)
        at = self._slot(keys)
        found, values = self._keys[at], self._values[at]
        left = np.flatnonzero(found != keys)
        values[left] = -1
        left = left[found[left] != _NONE]
        while len(left):
            at[left] = (at[left] + 1) & self._last
            found = self._keys[at[left]]
            hit = found == keys[left]
            values[left[hit]] = self._values[at[left[hit]]]
            left = left[~hit & (found != _NONE)]
        return values


@dataclass
class Prefixes:
    """The last token and the token count of every prefix of some pieces.

    The prefixes of piece p, the empty one first, stand from ``start[p]`` to
    ``end[p]``. A last token of -1 means that the prefix has no encoding.
    """

    start: np.ndarray
    end: np.ndarray
    last: np.ndarray
    count: np.ndarray
    sizes: np.ndarray

    def borders(self, end: np.ndarray) -> np.ndarray:
        """Marks the prefixes after each token of the encodings that end at ``end``."""
        on, at, start = np.zeros(len(self.last), bool), end, self.start
        while len(at):
            inside = at > start
            at, start = at[inside], start[inside]
            on[at] = True
            at = at - self.sizes[self.last[at]]
        return on

    def settled(self, piece: int, width: int) -> int:
        """The longest prefix of a piece through which the encodings of its last ``width`` prefixes all pass."""
        start, end = int(self.start[piece]), int(self.end[piece])
        ways = {i for i in range(end - width + 1, end + 1) if self.last[i] >= 0}
        while len(ways) > 1:
            i = max(ways)
            ways.remove(i)
            ways.add(max(start, i - int(self.sizes[self.last[i]])))
        return ways.pop()


class Merges:
    """A vocabulary of byte strings and its ranked merges.

    Symbols are bytes; the last byte of a piece is another symbol (256 more)
    where the vocabulary marks the ends of words with ``suffix``.
    """

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        n = max(vocab.values()) + 1
        self.marks_end, self._start = bool(suffix), n
        symbols = {token: self._symbols(token, suffix) for token in vocab}
        #: Length of each token; the mark of a piece's start has none.
        self.sizes = np.zeros(n + 1, np.int64)
        self.sizes[list(vocab.values())] = list(map(len, symbols.values()))
        #: Symbols after which the earlier tokens are settled: the longest token's length.
        self.lookahead = int(self.sizes.max())
        # When a token is made: 0 for single symbols, else the place of its merge, from 1 on.
        self._made = np.zeros(n + 1, np.int64)
        self._left, self._right = np.arange(n + 1), np.arange(n + 1)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b if not suffix else a.removesuffix(suffix) + b]) for a, b in merges])
        left, right, whole = pairs.T
        self._made[whole], self._left[whole], self._right[whole] = np.arange(1, len(pairs) + 1), left, right
        self._merge = _Lookup(left * n + right, np.arange(1, len(pairs) + 1))
        self._memo = np.full(1 << _MEMO_BITS, _NONE)
        self._build_trie(symbols, vocab, self._reachable(whole))

    @staticmethod
    def _symbols(token: str, suffix: str) -> list[int]:
        ends = bool(suffix) and token.endswith(suffix)
        found = [_BYTE_OF[c] for c in (token.removesuffix(suffix) if ends else token)]
        if ends:
            found[-1] += 256
        return found

    def _reachable(self, made: np.ndarray) -> np.ndarray:
        """Which tokens merging their own symbols gives."""
        good = np.ones(len(self._made), bool)
        good[made] = self._apart(self._left[made], self._right[made], self._made[made])
        while True:
            still = good & good[self._left] & good[self._right]
            if (still == good).all():
                return good
            good = still

    def _build_trie(self, symbols: dict[str, list[int]], vocab: dict[str, int], reachable: np.ndarray) -> None:
        nodes: dict[int, int] = {}
        token_at = [-1]
        for token, path in symbols.items():
            node = 0
            for s in path:
                node = nodes.setdefault(node * 512 + s, len(nodes) + 1)
                if node == len(token_at):
                    token_at.append(-1)
            if reachable[vocab[token]]:
                token_at[node] = vocab[token]
        self._child = _Lookup(np.array(list(nodes)), np.array(list(nodes.values())))
        self._token_at = np.array(token_at)

    def _apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no merge before ``until`` crosses the border between tokens ``a`` and ``b``.

        Goes back in time: the later made of the two tokens is undone, which
        leaves its part at the border, until both are single symbols.
        """
        apart, live = np.ones(len(a), bool), np.arange(len(a))
        while len(live):
            crossed = self._merge(a * self._start + b)
            good = (crossed < 0) | (crossed >= until)
            apart[live[~good]] = False
            made_a, made_b = self._made[a], self._made[b]
            on = np.flatnonzero(good & ((made_a > 0) | (made_b > 0)))
            a, b, live, made_a, made_b = a[on], b[on], live[on], made_a[on], made_b[on]
            first = made_a > made_b
            # Of equal merges the leftmost goes first.
            until = np.where(first, made_a, made_b + 1)
            a, b = np.where(first, self._right[a], a), np.where(first, b, self._left[b])
        return apart

    def _beside(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether token ``b`` may follow ``a`` in an encoding; answers are kept for the pairs last asked for."""
        keys = (a * (self._start + 1) + b).astype(np.uint64)
        slot = ((keys * _ODD) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        seen = self._memo[slot]
        fits = (seen & np.uint64(1)).astype(bool)
        new = np.flatnonzero(seen >> np.uint64(1) != keys)
        if len(new):
            fits[new] = (a[new] == self._start) | self._apart(a[new], b[new], np.full(len(new), _NEVER))
            self._memo[slot[new]] = keys[new] << np.uint64(1) | fits[new]
        return fits

    def prefixes(self, symbols: np.ndarray, size: np.ndarray, before: np.ndarray | None = None) -> Prefixes:
        """Last token and token count of every prefix of the pieces that follow each other in ``symbols``.

        ``before`` is the token before each piece, if it goes on from one.
        """
        end = np.cumsum(size + 1) - 1
        start = end - size
        last, count = np.full(len(symbols) + len(size), -1), np.zeros(len(symbols) + len(size), np.int64)
        last[start] = self._start if before is None else before
        # Every token that occurs anywhere, by where it starts.
        room, slot = np.repeat(np.cumsum(size), size) - np.arange(len(symbols)), ragged(start, size)
        place = slot - np.repeat(start, size)
        live, node, depth, found = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), 0, []
        while len(live):
            node = self._child(node * 512 + symbols[live + depth])
            on = np.flatnonzero(node >= 0)
            live, node, depth = live[on], node[on], depth + 1
            token = self._token_at[node]
            hit = np.flatnonzero(token >= 0)
            found.append((slot[live[hit]], token[hit], place[live[hit]] + depth))
            on = np.flatnonzero(room[live] > depth)
            live, node = live[on], node[on]
        if found:
            slots, tokens, ends = map(np.concatenate, zip(*found))
            order = np.argsort(ends.astype(np.uint16) if len(ends) and ends.max() < 65536 else ends, kind="stable")
            slots, tokens = slots[order], tokens[order]
            stops = np.cumsum(np.bincount(ends))
            for begin, stop in zip(stops[:-1], stops[1:]):
                at, token = slots[begin:stop], tokens[begin:stop]
                previous = last[at]
                fits = np.flatnonzero(previous >= 0)
                fits = fits[self._beside(previous[fits], token[fits])]
                to = at[fits] + self.sizes[token[fits]]
                last[to], count[to] = token[fits], count[at[fits]] + 1
        return Prefixes(start, end, last, count, self.sizes)

    def transduce(self, symbols: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece in turn, and how many each has.

        Reads a window of each piece. What is settled at its end is emitted,
        and the window moves on; a piece that ends in its window is done.
        """
        window = 4 * self.lookahead
        piece, at, before = np.arange(len(size)), np.cumsum(size) - size, np.full(len(size), self._start)
        left, owners, emitted = size, [], []
        while len(piece):
            held = np.minimum(left, window)
            found = self.prefixes(symbols[ragged(at, held)], held, before)
            long = np.flatnonzero(left > held)
            cut = found.end.copy()
            for p in long:
                cut[p] = found.settled(p, self.lookahead)
            border = found.borders(cut)
            emitted.append(found.last[border])
            owners.append(np.repeat(piece, held + 1)[border])
            done = (cut - found.start)[long]
            piece, at, left, before = piece[long], at[long] + done, left[long] - done, found.last[cut[long]]
        if not owners:
            return np.zeros(0, np.int64), np.zeros(len(size), np.int64)
        owner, ids = np.concatenate(owners), np.concatenate(emitted)
        if len(owners) > 1:
            ids = ids[np.argsort(owner, kind="stable")]
        return ids, np.bincount(owner, minlength=len(size))


@dataclass
class Pieces:
    """The parts of some texts that are encoded on their own.

    ``unique`` holds each different piece once, as byte ranges of ``data``.
    ``which`` names the unique piece of every place, in order; numbers from
    ``len(unique)`` on are special tokens. ``texts`` is how many pieces
    precede each text, with the total at the end.
    """

    data: np.ndarray
    unique: tuple[np.ndarray, np.ndarray]
    which: np.ndarray
    texts: np.ndarray


class BpeTokenizer:
    """Encodes and decodes as the tokenizer file ``definition`` (its JSON text) says.

    Covers byte-level BPE files: with an end-of-word mark, lower-casing and
    white space dropped, or with white space kept in the tokens.
    """

    def __init__(self, definition: str, special: bool = True):
        """``special=False`` takes special tokens' strings inside texts for plain text."""
        spec = json.loads(definition)
        model = spec["model"]
        self.merges = Merges(model["vocab"], map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if special}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: Ids and byte lengths of the special tokens, in the order in which ``Pieces`` number them.
        self.special_ids = np.array(list(self.special.values()), np.int64)
        self.special_sizes = np.array([len(t.encode()) for t in self.special], np.int64)
        normal = spec["normalizer"]
        self._steps = {n["type"] for n in (normal or {}).get("normalizers", [normal] if normal else [])}
        #: Whether white space only separates words.
        self.drops_space = any(p["type"] == "Split" for p in spec["pre_tokenizer"].get("pretokenizers", []))
        self._bytes = spec["decoder"] is not None
        self.names = {i: t for t, i in (model["vocab"] | self.special).items()}

    def _normalized(self, text: str) -> str:
        if "NFC" in self._steps:
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self._steps:
            # Lower-casing a character alone: a final sigma stays an ordinary one.
            text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        return text

    def _starts(self, codes: np.ndarray, kind: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Marks where pieces start: runs of one kind of character, and endings such as 's and 'll.

        Where white space is kept, a space belongs to the piece after it.
        """
        start = np.ones(len(codes) + 3, bool)
        start[1 : len(codes)] = kind[1:] != kind[:-1]
        start[borders] = True
        border = np.zeros(len(codes) + 1, bool)
        border[borders] = True
        if self.drops_space:
            start[: len(codes)] |= kind == _NUMBER
        mark = np.flatnonzero(codes == ord("'"))
        mark = mark[start[mark]]
        padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
        if not self.drops_space:
            mark = mark[border[mark] | (padded[mark - 1] != 32)]
        one, two = padded[mark + 1], padded[mark + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~border[np.minimum(mark + 1, len(codes))]
        pairs = [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]
        long = np.isin(one.astype(np.int64) << 32 | two, pairs)
        long &= ~border[np.minimum(mark + 1, len(codes))] & ~border[np.minimum(mark + 2, len(codes))]
        start[mark[short | long] + 1] = False
        start[mark[short] + 2] = True
        start[mark[long] + 3] = True
        start = start[: len(codes)]
        if not self.drops_space:
            after = np.flatnonzero(start & (kind != SPACE) & ~border[:-1])
            after = after[kind[after - 1] == SPACE]
            start[after - 1] = True
            start[after[codes[after - 1] == 32]] = False
        return start

    def pieces(self, texts: list[str]) -> Pieces:
        """Split texts into pieces and find the different ones."""
        parts, owner, special = [], [], {}
        for n, text in enumerate(texts):
            for part in self._special.split(text) if any(s in text for s in self.special) else (text,):
                if part in self.special:
                    special[len(parts)] = list(self.special).index(part)
                    part = "x"  # holds the place of one piece
                parts.append(part)
                owner.append(n)
        parts = list(map(self._normalized, parts)) if self._steps else parts
        text = "".join(parts)
        data, codes, kind = characters(text)
        borders = np.concatenate([[0], np.cumsum(list(map(len, parts)), dtype=np.int64)]).astype(np.int64)
        first = np.flatnonzero(self._starts(codes, kind, borders))
        end = np.append(first[1:], len(codes))[: len(first)]
        if self.drops_space:
            kept = kind[first] != SPACE
            first, end = first[kept], end[kept]
        before = np.searchsorted(first, borders)
        first, end = byte_places(data, codes, first, end)
        _, unique, which = np.unique(word_hashes(data, first, end), return_index=True, return_inverse=True)
        for part, token in special.items():
            which[before[part]] = len(unique) + token
        owner = np.searchsorted(np.array(owner, np.int64), np.arange(len(texts) + 1))
        return Pieces(data, (first[unique], end[unique]), which, before[owner])

    def groups(self, pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Symbols and sizes of the different pieces, a bounded number at a time."""
        first, end = pieces.unique
        group = np.cumsum(end - first) // _SIDE_BY_SIDE
        for g in np.unique(group):
            begin, stop = np.searchsorted(group, [g, g + 1])
            size = (end - first)[begin:stop]
            symbols = pieces.data[ragged(first[begin:stop], size)].astype(np.int64)
            if self.merges.marks_end:
                symbols[np.cumsum(size) - 1] += 256
            yield symbols, size

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in turn, and how many precede each text, with the total at the end.

        Special tokens' strings become those tokens.
        """
        pieces = self.pieces(texts)
        found = [self.merges.transduce(*group) for group in self.groups(pieces)]
        found.append((self.special_ids, np.ones(len(self.special_ids), np.int64)))
        ids, size = map(np.concatenate, zip(*found))
        start = np.cumsum(size) - size
        counts = size[pieces.which]
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids[ragged(start[pieces.which], counts)].astype("<u4"), total[pieces.texts]

    def encode(self, text: str) -> list[int]:
        """Token ids of one text."""
        return self.encode_texts([text])[0].tolist()

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of each token in turn; joined, they are the text of all.

        Byte-level tokens may end within a character: its bytes are kept
        until it is whole, and come out as U+FFFD if it never is. Without a
        byte-level decoder the tokens' names are parted by spaces.
        """
        if not self._bytes:
            gap = ""
            for i in ids:
                yield gap + self.names[i]
                gap = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            yield state.decode(self.token_bytes(i))
        yield state.decode(b"", True)

    def token_bytes(self, token: int) -> bytes:
        """The UTF-8 bytes, perhaps a part of a character, that a byte-level token stands for."""
        name = self.names[token]
        return name.encode() if name in self.special else bytes(map(_BYTE_OF.get, name))
