"""Removal of passages that repeat from earlier documents, by merging sorted suffixes.

Every window of 50 bytes has an anchor: the place in it whose 20 bytes hash
lowest. Equal windows have equal anchors, so it is enough to sort the suffixes
that start at anchors, each with the few bytes before it that its windows need.

1. Each block of documents sends the hashes of its anchors. Those that occur in
   one document only drop out here, before any text is sent. Anchors of very many
   suffixes are marked: their windows go on singly, each to the part its own 50
   bytes choose, so that a line of many documents is shared out among all parts.
2. Each block sorts the suffixes at the other anchors and sends them front-coded:
   a suffix is its common prefix with the one before, as a length, and the rest.
3. Each part merges its blocks' runs with a loser tree that knows how much every
   contender shares with the last winner and compares only what comes after.
   Equal suffixes come out side by side, and the windows they stand for are
   repeats in all documents but the first.
4. Each block takes the repeated bytes out of its documents.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.llm.columns import dealt, text_bytes

WINDOW = 50
ANCHOR = 20
_PLACES = WINDOW - ANCHOR + 1  # where an anchor can lie in a window
# Windows of one anchor in one suffix; more, in texts that repeat one short string, are cut.
_MOST = 64
BLOCK_BYTES = 8_000_000
# Suffixes of one anchor that one part compares; if there are more, their windows are spread over all parts.
MOST_SUFFIXES = 10_000
_HELD = 1_000_000  # suffixes that a block gathers before it packs them
_CHUNK = 1 << 18
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407], np.uint64)
_FIRST = np.iinfo(np.int64).min  # stands for a null id


def _anchor_runs(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: first window, number of windows, anchor's hash, bytes before it.

    Hashes are even; the texts are read a chunk of bytes at a time.
    """
    fits = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(starts) >= WINDOW)
    np.add.at(fits, starts[long], 1)
    np.add.at(fits, starts[long + 1] - WINDOW + 1, -1)
    fits = np.cumsum(fits[:-1], dtype=np.int32) > 0
    padded = np.concatenate([data, np.zeros(WINDOW + 8, np.uint8)])
    eights = np.ndarray((len(data) + WINDOW,), "<u8", padded, strides=(1,))
    for at in range(0, len(data), _CHUNK):
        n = min(_CHUNK, len(data) - at)
        wide = n + _PLACES - 1
        h = eights[at : at + wide] * _ODD[0] + eights[at + 8 : at + 8 + wide] * _ODD[1]
        h += eights[at + 12 : at + 12 + wide] * _ODD[2]
        h = ((h ^ h >> np.uint64(32)) * _ODD[3]) & ~np.uint64(1)
        low, span = h, 1
        while 2 * span <= _PLACES:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:n], low[_PLACES - span : _PLACES - span + n])
        good = fits[at : at + n]
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (low[1:] != low[:-1]) | (good[1:] != good[:-1])
        first = np.flatnonzero(edge)
        size = np.diff(first)
        first, size = first[:-1][good[first[:-1]]], size[good[first[:-1]]]
        cuts = -(-size // _MOST)
        step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        first = np.repeat(first, cuts) + step * _MOST
        size = np.minimum(np.repeat(size, cuts) - step * _MOST, _MOST)
        yield first + at, size, low[first], h


def _before_anchor(first: np.ndarray, low: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Bytes between a window's start and its anchor."""
    return np.argmax(h[first[:, None] + np.arange(_PLACES)] == low[:, None], axis=1)


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes >> np.uint64(1)) % np.uint64(parts)


def _ordered(block: pa.Table) -> pa.Table:
    """A block's documents in one order, however they arrive: by id, null ids first, then by text."""
    known = pa.array(block["doc_id"].is_valid().to_numpy().astype(np.int8))
    order = block.append_column("known", known).sort_by([("known", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    return order.drop_columns(["known"])


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].combine_chunks().fill_null(int(_FIRST)).to_numpy()


def _anchor_hashes(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's distinct anchors, whether documents of different ids share them, and how many suffixes each has."""
    data, starts = text_bytes(block["text"])
    ids, found, owners, counts = _ids(block), [], [], []
    for first, _, low, _ in _anchor_runs(data, starts):
        owner = ids[np.searchsorted(starts, first, side="right") - 1]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
        found.append(low[new])
        owners.append(owner[new])
        counts.append(np.diff(np.append(np.flatnonzero(new), len(low))))
    lists = (found, np.uint64), (owners, np.int64), (counts, np.int64)
    found, owners, counts = (np.concatenate(x) if x else np.zeros(0, t) for x, t in lists)
    distinct, place = np.unique(found, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    most = np.full(len(distinct), _FIRST)
    np.minimum.at(least, place, owners)
    np.maximum.at(most, place, owners)
    return distinct, least != most, np.bincount(place, counts, len(distinct)).astype(np.uint32)


def _sent_hashes(block: pa.Table, number: int, parts: int) -> pa.Table:
    """The hashes of a block's anchors for each part, odd if documents share them, and their suffixes' counts."""
    distinct, several, counts = _anchor_hashes(_ordered(block))
    order, some, cuts = dealt(_part(distinct, parts))
    value, counts = (distinct | several)[order], counts[order]
    runs, counts = ([f(x) for _, x in zip(some, np.split(y, cuts))] for f, y in ((np.ndarray.tobytes, value), (_pack, counts)))
    columns = [pa.array([number] * len(some), pa.int32()), pa.array(some.astype(np.int32)), pa.array(runs, pa.binary()), pa.array(counts, pa.binary())]
    return pa.table(columns, ["block", "part", "run", "counts"])


def _mark_shared(part: pa.Table, most: int) -> pa.Table:
    """For each block's hashes, in their order, whether more than one document has them, then whether over ``most`` suffixes do."""
    runs = [np.frombuffer(r.as_buffer(), np.uint64) for r in part["run"]]
    size = list(map(len, runs))
    every = np.concatenate(runs)
    value, several = every & ~np.uint64(1), (every & np.uint64(1)).astype(bool)
    order = np.argsort(value, kind="stable")
    same = value[order][1:] == value[order][:-1]
    several[order[1:][same]] = several[order[:-1][same]] = True
    counts = np.concatenate([_unpack(c, np.uint32)[0] for c in part["counts"].to_pylist()]).astype(np.int64)
    group = np.cumsum(np.concatenate([[False], ~same]))[: len(order)]
    many = np.zeros(len(order), bool)
    many[order] = (np.bincount(group, counts[order]) > most)[group]
    # A hash that one block shares is shared for all; equal hashes are already marked above.
    marks = np.split(np.stack([several, many]), np.cumsum(size)[:-1], axis=1)
    marks = [np.packbits(m, axis=1).tobytes() for m in marks]
    return pa.table([part["block"], part["part"], pa.array(marks, pa.binary())], ["block", "part", "marks"])


def _common(a: bytes, b: bytes, n: int) -> int:
    """Length of the common prefix, of which ``n`` bytes are known."""
    if a == b:
        return len(a)
    most = min(len(a), len(b))
    while n < most and a[n] == b[n]:
        n += 1
    return n


def front_coded(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Sorted keys as shared prefix lengths, lengths of the rest, and the rests."""
    shared, rests, before = [], [], b""
    for key in keys:
        shared.append(n := _common(before, key, 0))
        rests.append(key[n:])
        before = key
    return np.array(shared, np.uint8), np.array(list(map(len, rests)), np.uint8), b"".join(rests)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray, bytes]]) -> Iterator[tuple[bytes, int, int]]:
    """Keys of front-coded runs in order: key, prefix shared with the key before, run.

    A loser tree. Of each run's next key it is known how much it shares with
    the last winner. The key that shares more is the lesser one, without a
    look at either; only keys that share as much are compared, from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    shared, keys = [-1] * width, [b""] * width  # -1: the run is at its end

    def entries(run):
        key, at = b"", 0
        for n, size in zip(run[0].tolist(), run[1].tolist()):
            key = key[:n] + run[2][at : at + size]
            at += size
            yield key, n

    sources = [entries(run) for run in runs] + [iter(())] * (width - len(runs))

    def play(winner: int, other: int) -> tuple[int, int]:
        a, b = shared[winner], shared[other]
        if a > b or a == b == -1:
            return winner, other
        if a < b:
            return other, winner
        one, two = keys[winner], keys[other]
        n = _common(one, two, a)
        if one[n : n + 1] <= two[n : n + 1]:
            shared[other] = n
            return winner, other
        shared[winner] = n
        return other, winner

    for run, source in enumerate(sources):
        for keys[run], _ in source:
            shared[run] = 0
            break
    losers = [0] * width

    def build(node: int) -> int:
        if node >= width:
            return node - width
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    top = build(1)
    while shared[top] >= 0:
        yield keys[top], shared[top], top
        shared[top] = -1
        for keys[top], shared[top] in sources[top]:
            break
        node, winner = (top + width) >> 1, top
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
        top = winner


def _suffix_runs(block: pa.Table, marks: dict[int, np.ndarray], parts: int) -> Iterator[tuple[int, bytes]]:
    """For each part, the block's sorted suffixes and where they occur, as one packed run."""
    data, starts = text_bytes(block["text"])
    distinct, _, _ = _anchor_hashes(block)
    wanted, many = np.zeros((2, len(distinct)), bool)
    order, some, cuts = dealt(_part(distinct, parts))
    for part, mine in zip(some.tolist(), np.split(order, cuts)):
        bits = marks[part]
        wanted[mine], many[mine] = np.unpackbits(bits.reshape(2, -1), axis=1, count=len(mine)).astype(bool)
    many, wanted, ids, text = many[wanted], distinct[wanted], _ids(block), data.tobytes()
    found: dict[int, dict[bytes, list[int]]] = {}
    held = 0

    def packed() -> Iterator[tuple[int, bytes]]:
        for part, places in found.items():
            keys = sorted(places)
            shared, sizes, rests = front_coded(keys)
            lists = [places[k] for k in keys]
            count = np.array(list(map(len, lists)), np.int64)
            at = np.fromiter((p for own in lists for p in own), np.int64, count.sum())
            owner = np.searchsorted(starts, at, side="right") - 1
            yield part, _pack(shared, sizes, np.frombuffer(rests, np.uint8), count, ids[owner], at)

    if not len(wanted):
        return
    for first, size, low, h in _anchor_runs(data, starts):
        at = np.searchsorted(wanted, low).clip(max=len(wanted) - 1)
        keep = np.flatnonzero(wanted[at] == low)
        chunk = first[0] // _CHUNK * _CHUNK if len(first) else 0
        first, size, low, single = first[keep], size[keep], low[keep], many[at[keep]]
        times = np.where(single, size, 1)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        first, size, low, single = (np.repeat(x, times) for x in (first, np.where(single, 1, size), low, single))
        first = first + step
        before = _before_anchor(first - chunk, low, h)
        ends, anchors = first + size + WINDOW - 1, first + before
        rows = zip(*(x.tolist() for x in (first, ends, anchors, _part(low, parts), single)))
        for start, end, anchor, part, alone in rows:
            # The suffix from the anchor on, what precedes it, and how long that is.
            key = text[anchor:end] + text[start:anchor] + bytes((anchor - start,))
            if alone:
                part = zlib.crc32(key) % parts
            found.setdefault(part, {}).setdefault(key, []).append(start)
        held += len(first)
        if held > _HELD:
            yield from packed()
            found.clear()
            held = 0
    yield from packed()


def _pack(*arrays: np.ndarray) -> bytes:
    head = np.array([a.nbytes for a in arrays], np.int64).tobytes()
    return zlib.compress(head + b"".join(a.tobytes() for a in arrays), 1)


def _unpack(packed: bytes, *kinds: type) -> list[np.ndarray]:
    whole, at, found = zlib.decompress(packed), 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(whole, np.int64, len(kinds)).tolist(), kinds):
        found.append(np.frombuffer(whole[at : at + size], kind))
        at += size
    return found


def _first_owners(group: list[tuple[bytes, list[tuple[int, int]]]], least: list[list[int]]) -> Iterator[tuple[int, int, list[int]]]:
    """For suffixes of one anchor that differ: of each window, the least id that has it."""
    best: dict[bytes, int] = {}
    windows = []
    for key, entries in group:
        before = key[-1]
        text = key[len(key) - 1 - before : -1] + key[: len(key) - 1 - before]
        windows.append(own := [text[i : i + WINDOW] for i in range(len(text) - WINDOW + 1)])
        owner = min(least[run][entry] for run, entry in entries)
        for window in own:
            if owner < best.get(window, owner + 1):
                best[window] = owner
    for (_, entries), own in zip(group, windows):
        owners = [best[w] for w in own]
        for run, entry in entries:
            yield run, entry, owners


def _repeats(part: pa.Table) -> pa.Table:
    """Merge a part's runs; for each block, the byte ranges that repeat an earlier document."""
    runs = [_unpack(r, np.uint8, np.uint8, np.uint8, np.int64, np.int64, np.int64) for r in part["run"].to_pylist()]
    least = [np.minimum.reduceat(ids, np.cumsum(n) - n).tolist() for _, _, _, n, ids, _ in runs]
    # First owner of all the windows of each suffix; suffixes whose windows differ come after.
    owner = [np.zeros(len(n), np.int64) for _, _, _, n, _, _ in runs]
    length = [np.zeros(len(n), np.int64) for _, _, _, n, _, _ in runs]
    ranges: list[list[tuple[int, int]]] = [[] for _ in runs]
    bounds = [np.concatenate([[0], np.cumsum(n)]) for _, _, _, n, _, _ in runs]

    def settle(group) -> None:
        if len(group) == 1:
            key, entries = group[0]
            first = min(least[run][entry] for run, entry in entries)
            for run, entry in entries:
                owner[run][entry], length[run][entry] = first, len(key) - 1
            return
        for run, entry, owners in _first_owners(group, least):
            a, b = bounds[run][entry], bounds[run][entry + 1]
            if min(owners) == max(owners):
                owner[run][entry], length[run][entry] = owners[0], len(owners) + WINDOW - 1
                continue
            for doc, at in zip(runs[run][4][a:b].tolist(), runs[run][5][a:b].tolist()):
                ranges[run] += [(at + i, at + i + WINDOW) for i, first in enumerate(owners) if first < doc]

    group: list[tuple[bytes, list[tuple[int, int]]]] = []
    seen = [0] * len(runs)
    for key, shared, run in merge_runs([(a, b, c.tobytes()) for a, b, c, *_ in runs]):
        if group and shared < ANCHOR:
            settle(group)
            group = []
        if group and shared == len(key) == len(group[-1][0]):
            group[-1][1].append((run, seen[run]))
        else:
            group.append((key, [(run, seen[run])]))
        seen[run] += 1
    if group:
        settle(group)
    packed = []
    for run, (_, _, _, n, ids, at) in enumerate(runs):
        size = np.repeat(length[run], n)
        hit = (size > 0) & (np.repeat(owner[run], n) < ids)
        more = np.array(ranges[run], np.int64).reshape(-1, 2)
        packed.append(_pack(np.concatenate([at[hit], more[:, 0]]), np.concatenate([(at + size)[hit], more[:, 1]])))
    return pa.table([part["block"], pa.array(packed, pa.binary())], ["block", "ranges"])


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` widened so that a character of which any byte goes, goes as a whole."""
    character = np.cumsum((data & 0xC0) != 0x80)
    hit = np.zeros(len(data) + 1, bool)
    hit[character[gone]] = True
    return hit[character]


def _cut(block: pa.Table, ranges: list[bytes], with_text: bool) -> pa.Table:
    data, starts = text_bytes(block["text"])
    change = np.zeros(len(data) + 1, np.int32)
    for packed in ranges:
        begin, end = _unpack(packed, np.int64, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
    gone = np.cumsum(change[:-1], dtype=np.int32) > 0
    if with_text:
        gone = _whole_characters(data, gone)
    edge = gone.copy()
    edge[1:] &= ~gone[:-1]
    inner = starts[:-1][np.diff(starts) > 0]
    edge[inner] = gone[inner]
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])
    removed, kept = total(gone), data[~gone].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.diff(starts) - removed)])
    rest = [kept[a:b] for a, b in zip(ends, ends[1:])]
    columns = [block["doc_id"], pa.array(np.diff(starts)), pa.array(removed), pa.array(total(edge))]
    if with_text:
        return pa.table([block["row"], pa.array([r.decode() for r in rest], pa.string())], ["row", "kept"])
    digests = pa.array([hashlib.sha256(r).hexdigest() for r in rest], pa.string())
    return pa.table([*columns, digests], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _in_blocks(rows: DataFrame, parts: int) -> DataFrame:
    """Rows with the ``block`` they belong to; those of one id, or of none, are shared out by their texts."""
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))


def _deduplicated(docs: DataFrame, with_text: bool) -> DataFrame:
    rows = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    if with_text:
        # The other columns come along, so that the new texts needn't be joined to them.
        others = [F.col(c) for c in docs.columns if c != "text"]
        rows.append(F.struct(F.struct(*others).alias("others"), F.col("text").isNotNull().alias("has_text")).alias("row"))
    rows = docs.select(*rows)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-total // BLOCK_BYTES))
    # The texts are dealt out once; the three steps that read them share that exchange.
    rows = _in_blocks(rows, parts).repartition(parts, "block")

    most = MOST_SUFFIXES

    def runs(key, table, marks):
        bits = {p: np.frombuffer(m, np.uint8) for p, m in zip(marks["part"].to_pylist(), marks["marks"].to_pylist())}
        found = list(_suffix_runs(_ordered(table), bits, parts))
        own = pa.array([key[0].as_py()] * len(found), pa.int32())
        return pa.table([own, pa.array([p for p, _ in found], pa.int32()), pa.array([r for _, r in found], pa.binary())], ["block", "part", "run"])

    sent = "block int, part int, run binary"
    hashes = rows.groupBy("block").applyInArrow(lambda key, table: _sent_hashes(table, key[0].as_py(), parts), sent + ", counts binary")
    marks = hashes.groupBy("part").applyInArrow(lambda part: _mark_shared(part, most), "block int, part int, marks binary")
    suffixes = rows.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(runs, sent)
    ranges = suffixes.groupBy("part").applyInArrow(_repeats, "block int, ranges binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    if with_text:
        schema = T.StructType([rows.schema["row"], T.StructField("kept", T.StringType())])
    return rows.groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        lambda table, found: _cut(_ordered(table), found["ranges"].to_pylist(), with_text), schema
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each document without the passages that an earlier one has.

    A byte goes if it lies in a string of 50 bytes that also starts in a document
    with a smaller doc_id, as the texts were given. Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``, one row per input row. Null texts are
    empty; a null id is smaller than any other, and rows of one id leave each
    other alone.
    """
    return _deduplicated(docs, with_text=False)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without repeated passages.

    Characters of which a part is removed go as a whole.
    """
    text = F.when(F.col("row.has_text"), F.col("kept"))
    return _deduplicated(docs, with_text=True).select(
        *((text if name == "text" else F.col("row.others").getField(name)).alias(name) for name in docs.columns)
    )
