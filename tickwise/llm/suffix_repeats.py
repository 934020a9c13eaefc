"""Removal of repeated passages: every byte that lies in a 400-byte string occurring elsewhere.

Suffixes are compared as in a suffix array, by hashes of their prefixes.
Polynomial prefix hashes give the hash of any substring at once, so a binary
search over lengths finds how far two suffixes agree, and a mergesort orders
suffixes in a logarithmic number of steps for each comparison.  Neighbours in
that order that agree on 400 bytes are repeats; their bytes are then compared.

To sort suffixes on a cluster, only those that can be equal may meet.  Each
400-byte string is filed under the 100-byte string inside it with the smallest
hash, its anchor.  Equal strings have equal anchors at equal distances, so a
task sorts the suffixes of one anchor at a time, and a string whose anchor occurs
once is settled by a count.  Consecutive strings with one anchor travel as one
stretch of text, and identical stretches are merged before text is moved.  An
anchor with more than ``MOST_STRETCHES`` different stretches is dealt out by a
digest of each string instead, so no task has to hold it.  There, and where whole
stretches are identical, equal 64-bit digests count as equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced
from tickwise.session import materialize

SPAN = 400
ANCHOR = 100
REACH = SPAN - ANCHOR + 1
CHUNK = 1 << 18
BLOCK_BYTES = 1 << 20
MOST_STRETCHES = 2000
#: Greatest number of anchors that travel to every task: those with more than one in so many of all rows.
MOST_HOT = 1024
BASE = 0x9E3779B97F4A7C15
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """A fixed random number for each byte value, and empty tables of powers to grow."""
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64), [np.ones(1, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each, modulo 2**64."""
    held = _tables()[1]
    if len(held[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK + SPAN), base, np.uint64)
            steps[0] = 1
            held[k] = np.multiply.accumulate(steps)
    return held


class PrefixHashes:
    """Polynomial prefix hashes of a byte array; any substring's hash takes one step."""

    def __init__(self, body: np.ndarray) -> None:
        forward, self.inverse = _powers(len(body) + 1)
        self.sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(_tables()[0][body] * forward[: len(body)], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def all(self, length: int) -> np.ndarray:
        """Well-mixed hashes of every substring of one length."""
        h = (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        return h


def stretches(body: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive 400-byte strings with one anchor: first start, number of starts, anchor position, anchor hash."""
    h = PrefixHashes(body).all(ANCHOR)
    blocks = np.concatenate([h, np.full(-len(h) % REACH, LARGEST)]).reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(h) - REACH + 1
    least = np.minimum(behind[:n], ahead[REACH - 1 : REACH - 1 + n])
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (h[: n - 1] == least[:-1])
    first = np.flatnonzero(new)
    anchor = np.empty(len(first), np.int64)
    for i in range(0, len(first), 4096):
        at = first[i : i + 4096]
        anchor[i : i + 4096] = at + (h[at[:, None] + np.arange(REACH)] == least[at][:, None]).argmax(1)
    return first, np.diff(first, append=n), anchor, least[first]


STRETCH = "doc_id {kind}, print long, anchor long, digest long, start long, n int, lead int"


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows: list[np.ndarray] = []
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        for row, text in enumerate(batch.column("body").to_pylist()):
            for base in range(0, len(text) - SPAN + 1, CHUNK):
                part = text[base : base + CHUNK + SPAN - 1]
                first, n, anchor, least = stretches(np.frombuffer(part, np.uint8))
                digests = b"".join(
                    [blake2b(part[a:b], digest_size=8).digest() for a, b in zip(first.tolist(), (first + n + SPAN - 1).tolist(), strict=True)]
                )
                rows.append(np.full(len(first), row))
                for out, x in zip(found, (least.view(np.int64), np.frombuffer(digests, np.int64), first + base, n, anchor - first), strict=True):
                    out.append(x)
        if rows:
            at = pa.array(np.concatenate(rows))
            anchor, digest, start, n, lead = (np.concatenate(x) for x in found)
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(at),
                    batch.column("print").take(at),
                    pa.array(anchor),
                    pa.array(digest),
                    pa.array(start),
                    pa.array(n.astype(np.int32)),
                    pa.array(lead.astype(np.int32)),
                ],
                names=["doc_id", "print", "anchor", "digest", "start", "n", "lead"],
            )


def agreement(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes, up to 400, the suffixes at ``a`` and ``b`` share, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), SPAN)
    same = hashes.of(a, SPAN) == hashes.of(b, SPAN)
    low[same] = SPAN
    left = np.flatnonzero(~same)
    while len(left):
        middle = (low[left] + high[left]) // 2
        equal = hashes.of(a[left], middle) == hashes.of(b[left], middle)
        low[left[equal]] = middle[equal]
        high[left[~equal]] = middle[~equal]
        left = left[high[left] - low[left] > 1]
    return low


def _before(body: np.ndarray, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
    """Whether suffix ``a`` sorts before ``b``, or ties with it where ``or_equal``."""
    shared = agreement(hashes, a, b)
    tie = shared == SPAN
    at = np.minimum(shared, SPAN - 1)
    return np.where(tie, or_equal, body[a + at] < body[b + at])


def merge_sort(body: np.ndarray, hashes: PrefixHashes, items: np.ndarray, group_start: np.ndarray, group_size: np.ndarray) -> np.ndarray:
    """Sort suffixes within each group of ``items`` by their first 400 bytes.

    All groups are merged together, level by level: each suffix finds its place
    among those of the neighbouring run by binary search.
    """
    items = items.copy()
    place = np.arange(len(items)) - group_start
    run = 1
    while len(active := np.flatnonzero(group_size > run)):
        begin, r = group_start[active], place[active]
        pair = r - r % (2 * run)
        right = r % (2 * run) >= run
        own = r - pair - right * run
        low = begin + pair + np.where(right, 0, run)
        end = begin + np.minimum(group_size[active], pair + np.where(right, run, 2 * run))
        low = np.minimum(low, end)
        other, high, me = low.copy(), end, items[active]
        left = np.flatnonzero(low < high)
        while len(left):
            middle = (low[left] + high[left]) // 2
            less = _before(body, hashes, items[middle], me[left], right[left])
            low[left[less]] = middle[less] + 1
            high[left[~less]] = middle[~less]
            left = left[low[left] < high[left]]
        items[begin + pair + own + low - other] = me
        run *= 2
    return items


def repeated_starts(bodies: list[bytes], anchors: np.ndarray, n: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """For every start of every stretch, in order, whether its 400 bytes occur again at another start given."""
    body = np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)
    hashes = PrefixHashes(body)
    offset = np.cumsum([0, *map(len, bodies[:-1])])
    total = int(n.sum())
    stretch = np.repeat(np.arange(len(n)), n)
    at = np.arange(total) - np.repeat(np.cumsum(n) - n, n)
    group = np.unique(anchors, return_inverse=True)[1][stretch] * REACH + lead[stretch] - at
    out = np.zeros(total, bool)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    size = np.diff(first, append=total)
    many = np.repeat(size > 1, size)
    order, size = order[many], size[size > 1]
    if not len(order):
        return out
    start = np.repeat(np.cumsum(size) - size, size)
    size = np.repeat(size, size)
    position = offset[stretch] + at
    items = merge_sort(body, hashes, position[order], start, size)
    source = np.full(len(body), -1)
    source[position[order]] = order
    a, b = items[:-1], items[1:]
    same = (start[1:] == start[:-1]) & (hashes.of(a, SPAN) == hashes.of(b, SPAN))
    words = np.ndarray(len(body) - 7, np.uint64, body.tobytes(), strides=(1,)).copy()
    pair = np.flatnonzero(same)
    equal = np.ones(len(pair), bool)
    for i in range(0, SPAN, 8):
        equal &= words[a[pair] + i] == words[b[pair] + i]
    out[source[a[pair[equal]]]] = True
    out[source[b[pair[equal]]]] = True
    for begin in np.unique(start[pair[~equal]]):  # a collision hid the order: compare this group by its bytes
        seen: dict[bytes, list[int]] = {}
        for p in items[begin : begin + size[begin]]:
            seen.setdefault(body[p : p + SPAN].tobytes(), []).append(source[p])
        for found in seen.values():
            out[found] = len(found) > 1
    return out


FOUND = "anchor long, digest long, low int, high int"


def _sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches arrive sorted by anchor and digest; whole anchors are sorted together in bounded blocks."""
    held: list[tuple[int, int, int, int, bytes]] = []
    size = 0

    def settled() -> pa.RecordBatch:
        anchors, digests, n, lead = (np.array([row[i] for row in held]) for i in range(4))
        flags = repeated_starts([row[4] for row in held], anchors, n, lead)
        ends = np.cumsum(n)
        owner = np.repeat(np.arange(len(n)), n)
        edge = np.diff(owner, prepend=-1) != 0
        before = np.concatenate([[False], flags[:-1]])
        after = np.concatenate([flags[1:], [False]])
        last = np.concatenate([edge[1:], [True]])
        low, high = np.flatnonzero(flags & (edge | ~before)), np.flatnonzero(flags & (last | ~after)) + 1
        base = (ends - n)[owner[low]]
        columns = anchors[owner[low]], digests[owner[low]], (low - base).astype(np.int32), (high - base).astype(np.int32)
        return pa.record_batch([pa.array(c) for c in columns], names=["anchor", "digest", "low", "high"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "n", "lead", "body")), strict=True):
            if held and row[:2] == held[-1][:2]:
                continue
            if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                yield settled()
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield settled()


def _digest_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each 400-byte string of a stretch."""
    for batch in batches:
        for anchor, digest, n, body in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "n", "body")), strict=True):
            strings = b"".join([blake2b(body[i : i + SPAN], digest_size=8).digest() for i in range(n)])
            yield pa.record_batch(
                [pa.array([anchor] * n), pa.array([digest] * n), pa.array(np.arange(n, dtype=np.int32)), pa.array(np.frombuffer(strings, np.int64))],
                names=["anchor", "digest", "low", "string"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in sliced(batches):
        spans, kept = [], []
        for text, found in zip(batch.column("body").to_pylist(), batch.column("found").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((x["start"], x["end"]) for x in found or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *(x for pair in merged for x in pair), len(text)]
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        lengths = pa.array([len(x) for x in batch.column("body").to_pylist()], pa.int64())
        yield pa.record_batch(
            [batch.column("doc_id"), lengths, pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )


def remove_repeats(docs: DataFrame, most_stretches: int = MOST_STRETCHES, most_hot: int = MOST_HOT) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and the ``kept`` bytes of every document row.

    A byte goes when a 400-byte string that covers it starts anywhere else too,
    in the same text or another, as the input stands.  Matches stay within a
    text.  Null and empty texts, and texts under 400 bytes, lose nothing.  Of
    copies every one is removed.  Rows that repeat doc_id and text are copies
    like any others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"), F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    every = materialize(texts.mapInArrow(_find_stretches, STRETCH.format(kind=kind)))
    again = materialize(every.groupBy("anchor").agg(F.count("*").alias("uses")).where("uses > 1"))
    # An anchor in a large share of all rows would bring them into one task; there are few such anchors.
    hot = F.broadcast(again.where(F.col("uses") > every.count() / most_hot).select("anchor"))
    others = every.join(hot, "anchor", "left_anti").join(again.select("anchor"), "anchor", "left_semi")
    candidates = materialize(every.join(hot, "anchor", "left_semi").unionByName(others))
    distinct = materialize(
        candidates.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "print", "start", "n", "lead"))
        )
    )
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    wanted = distinct.join(rivals, "anchor")
    source = texts.select(F.col("doc_id").alias("id"), F.col("print").alias("p"), "body")
    cut = materialize(
        wanted.join(source, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("p"))).select(
            "anchor", "digest", "n", "lead", "rivals", F.expr(f"substring(body, cast(start + 1 as int), n + {SPAN - 1})").alias("body")
        )
    )
    sorted_here = (
        cut.where(F.col("rivals") <= most_stretches)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInArrow(_sort_stretches, FOUND)
    )
    strings = materialize(
        cut.where(F.col("rivals") > most_stretches)
        .select("anchor", "digest", "n", "body")
        .mapInArrow(_digest_strings, "anchor long, digest long, low int, string long")
        .distinct()
    )
    shared = materialize(strings.groupBy("anchor", "string").agg(F.count("*").alias("uses")).where("uses > 1"))
    dealt = strings.join(shared, ["anchor", "string"]).select("anchor", "digest", "low", (F.col("low") + 1).alias("high"))
    whole = distinct.where("copies > 1").select("anchor", "digest", F.lit(0).alias("low"), F.col("n").alias("high"))
    found = materialize(sorted_here.unionByName(dealt).unionByName(whole))
    spans = (
        candidates.join(found, ["anchor", "digest"])
        .groupBy("doc_id", "print")
        .agg(
            F.collect_set(
                F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + SPAN - 1).alias("end"))
            ).alias("found")
        )
        .select(F.col("doc_id").alias("id"), F.col("print").alias("p"), "found")
    )
    return (
        texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("p")), "left")
        .select("doc_id", "body", "found")
        .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    )
