"""Benchmark passages in documents, found even when edited, by an embedding of edit distance.

A CGK random walk reads a string and writes each character a random number of
times, under one fixed source of random bits.  Strings a small edit distance apart soon
fall back into step, so their walks agree in most places.  Sampling a few places
therefore gives a locality-sensitive hash for edit distance.  Samples are repeated as often as
the target recall needs.

Item-sized windows of the documents are hashed this way.  An item with ``k`` allowed
edits is cut into ``k // 2 + 1`` pairs of pieces, so every passage within the limit has a
pair with one edit at most, and one piece of that pair is unbroken.  Windows are laid
wherever a pair occurs like this, aligned as in the item.  A window that matches in any
sample is then checked by its exact edit distance.

A long item is cut into parts, and a document that holds a part holds the item.  A passage
within the edit limit of the whole item is within that of one part at least, so none is lost,
and memory and time grow with the bytes of the items, not with the longest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced

MAX_EDITS_PERCENT = 10
RECALL = 0.99
#: Share of places in which the walks of two strings at the edit limit are taken to agree.
AGREEMENT = 0.5
PLACES = 4
WALKS = 12
SHORT = 16
#: Greatest length of the parts of an item, in bytes.
PART = 2048
#: Steps after which the random bits of a walk repeat.
PERIOD = 2 * PART
BLOCK_ITEMS = 1024
ITEM_BYTES = 1 << 22
SLICE = 1 << 16
STRETCH = 2
_SPACES = b"\t\n\x0b\x0c\r"
_FOLD = bytes.maketrans(bytes(range(65, 91)) + _SPACES, bytes(range(97, 123)) + b" " * len(_SPACES))


def folded(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case and every whitespace character as a space; offsets stay."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD)


def n_samples() -> int:
    """Repetitions in each walk that reach the target recall at the edit limit, if the walk stays in step."""
    return math.ceil(math.log(1 - RECALL) / math.log(1 - AGREEMENT**PLACES))


def edit_limit(size: int) -> int:
    """Edits allowed in a passage that holds an item of ``size`` bytes."""
    return size * MAX_EDITS_PERCENT // 100


def piece_size(size: int) -> int:
    """Length of the pieces of an item of ``size`` bytes."""
    return size // (edit_limit(size) // 2 + 1) // 2


@lru_cache(maxsize=WALKS)
def _moves(seed: int) -> np.ndarray:
    """Whether the walk moves on, for each step and character it reads."""
    return np.random.default_rng(seed).integers(0, 2, (PERIOD, 256)).astype(np.uint8)


def walks(strings: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    """CGK embeddings of the rows of ``strings``, twice as long; ended strings write 0."""
    n, width = strings.shape
    move = _moves(seed)
    padded = np.concatenate([strings, np.zeros((n, 1), np.uint8)], 1).ravel()
    at = np.arange(n) * (width + 1)
    end = at + lengths
    out = np.zeros((STRETCH * width, n), np.uint8)
    for step in range(STRETCH * int(lengths.max(initial=0))):
        here = padded[at]
        here[at >= end] = 0
        out[step] = here
        at = np.minimum(at + move[step % PERIOD][here], end)
    return out


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """Fewest edits between ``item`` and any substring of ``text``, and where that substring ends."""
    m = len(item)
    full, top = (1 << m) - 1, 1 << (m - 1)
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score = full, 0, m
    best, end = m, 0
    for i, c in enumerate(text):
        same = masks.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(level | up)) & full, up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~((same | down) | rise)) & full, rise & (same | down)
        if score < best:
            best, end = score, i + 1
    return best, end


def parts_of(text: bytes) -> list[bytes]:
    """The text in parts of near-equal length, ``PART`` bytes at most."""
    n = -(-len(text) // PART)
    return [text[len(text) * i // n : len(text) * (i + 1) // n] for i in range(n)]


class Benchmark:
    """An index of benchmark items: their pieces, and the sampled places of their walks."""

    def __init__(self, items: list[tuple[object, bytes]]) -> None:
        self.short = [item for item in items if 0 < len(item[1]) < SHORT]
        items = [(name, part) for name, text in items if len(text) >= SHORT for part in parts_of(text)]
        items.sort(key=lambda item: len(item[1]))
        self.ids = [i for i, _ in items]
        self.texts = [text for _, text in items]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.pieces = [self._pieces(length) for length in sorted({piece_size(len(t)) for t in self.texts})]
        #: All items in a row, and where each begins.
        self.bytes = np.frombuffer(b"".join(self.texts), np.uint8)
        self.begin = np.cumsum(self.sizes) - self.sizes
        rng = np.random.default_rng(23)
        self.places = rng.random((WALKS, n_samples(), PLACES))
        self.signs = np.zeros((WALKS, len(items), n_samples(), PLACES), np.uint8)
        for i in range(0, len(items), BLOCK_ITEMS):
            block = slice(i, i + BLOCK_ITEMS)
            inside = np.arange(self.sizes[block].max())
            strings = self.bytes[np.minimum(self.begin[block, None] + inside, len(self.bytes) - 1)]
            strings[inside >= self.sizes[block, None]] = 0
            for walk in range(WALKS):
                self.signs[walk, block] = self._signs(strings, self.sizes[block], walk)

    def _pieces(self, length: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Length, sorted runs, their (item, offset, side of the other piece) and sieve of all pieces of ``length``."""
        runs, entries = [], []
        for i, text in enumerate(self.texts):
            if piece_size(len(text)) == length:
                n = edit_limit(len(text)) // 2 + 1
                left = np.arange(n) * len(text) // n
                at = np.concatenate([left, left + length])
                runs.append(_runs(text, length)[at])
                entries.append(np.stack([np.full(2 * n, i), at, np.repeat([1, -1], n)]))
        order = np.argsort(run := np.concatenate(runs), kind="stable")
        # Small enough to stay in a processor's cache when there are few items.
        sieve = np.zeros(1 << (32 * len(run)).bit_length(), bool)
        sieve[_slots(run, sieve)] = True
        return length, run[order], np.concatenate(entries, 1)[:, order], sieve

    def _signs(self, strings: np.ndarray, lengths: np.ndarray, walk: int) -> np.ndarray:
        """Characters at the sampled places of one walk, [string, sample, place]."""
        embedded = walks(strings, lengths, walk)
        at = (self.places[walk][None] * (2 * lengths)[:, None, None]).astype(np.int64)
        return embedded[at, np.arange(len(strings))[:, None, None]]

    def windows(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, start, place of the piece) of the item-sized windows that align with a piece of the item."""
        found = [np.empty((3, 0), np.int64)]
        body = np.frombuffer(text, np.uint8)
        for length, known, entries, sieve in self.pieces:
            for base in range(0, len(text) - length + 1, SLICE):
                runs = _runs(text[base : base + SLICE + length - 1], length)
                hit = np.flatnonzero(sieve.take(_slots(runs, sieve)))
                low, high = (np.searchsorted(known, runs[hit], side) for side in ("left", "right"))
                n = high - low
                item, offset, side = entries[:, np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                place = np.repeat(hit, n) + base
                # The other piece of the pair, read away from this one.
                away = np.where(side > 0, length, -1)[:, None] + side[:, None] * np.arange(length + 1)
                other = self.bytes[((self.begin[item] + offset)[:, None] + away)[:, :-1]]
                near = _one_edit(other, body[np.clip(place[:, None] + away, 0, len(body) - 1)])
                found.append(np.stack([item, place - offset, place])[:, near])
        items, starts, places = np.concatenate(found, 1)
        return items, starts, places

    def search(self, texts: list[bytes]) -> list[tuple[int, object, int, int, int]]:
        """(text, item id, start, end, edits) of the best match of each item in each text."""
        joined = b"\0".join(texts)
        begin = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        item, start, place = self.windows(joined)
        of = np.searchsorted(begin, place, "right") - 1
        # Each window once, and windows of like size together.
        order = np.lexsort((of, start, item, self.sizes[item]))
        item, start, of = item[order], start[order], of[order]
        new = np.ones(len(item), bool)
        new[1:] = (np.diff(item) != 0) | (np.diff(start) != 0) | (np.diff(of) != 0)
        item, start, of = item[new], start[new], of[new]
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        size = self.sizes[item]
        body = np.frombuffer(joined, np.uint8)
        for i in range(0, len(item), 4096):
            part = slice(i, i + 4096)
            inside = start[part, None] + np.arange(size[part].max())
            strings = body[np.clip(inside, 0, len(body) - 1)]
            alike = np.zeros(len(strings), bool)
            for walk in range(WALKS):
                rest = np.flatnonzero(~alike)
                signs = self._signs(strings[rest], size[part][rest], walk)
                alike[rest] = (signs == self.signs[walk][item[part][rest]]).all(2).any(1)
            for k in np.flatnonzero(alike) + i:
                which, where, row = int(item[k]), int(start[k]), int(of[k])
                limit = edit_limit(len(self.texts[which]))
                known = found.get((row, which))
                if known and known[0] == 0:
                    continue
                own = texts[row]
                low = max(0, where - int(begin[row]) - limit)
                high = where - int(begin[row]) + len(self.texts[which]) + limit
                edits, end = edit_distance(self.texts[which], own[low : max(low, high)])
                if edits <= limit and (not known or edits < known[0]):
                    found[row, which] = (edits, max(0, low + end - len(self.texts[which])), low + end)
        best: dict[tuple[int, object], tuple[int, int, int]] = {}
        for (row, which), match in found.items():
            best[row, self.ids[which]] = min(match, best.get((row, self.ids[which]), match))
        out = [(row, name, a, b, edits) for (row, name), (edits, a, b) in best.items()]
        for name, short in self.short:
            out += [(row, name, at, at + len(short), 0) for row, text in enumerate(texts) if (at := text.find(short)) >= 0]
        return out


def _one_edit(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each row of ``items`` is within one edit of the start of its row of ``texts``, which is one longer."""
    n, length = items.shape
    same, longer = items == texts[:, :-1], items == texts[:, 1:]
    shorter = np.ones((n, length), bool)
    shorter[:, :-1] = items[:, 1:] == texts[:, : length - 1]
    before = np.ones((n, length), bool)
    before[:, 1:] = np.logical_and.accumulate(same, 1)[:, :-1]
    rest = np.logical_and.accumulate(np.stack([longer, shorter])[:, :, ::-1], 2)[:, :, ::-1]
    return ((~same).sum(1) <= 1) | (before & rest.any(0)).any(1)


def _runs(text: bytes, length: int) -> np.ndarray:
    """A well-mixed number for every run of ``length`` bytes, 16 at most."""
    n = max(0, len(text) - length + 1)
    words = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    first = words[:n] & np.uint64((1 << 8 * min(length, 8)) - 1)
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    if length > 8:
        mixed ^= words[length - 8 : length - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed


def _slots(runs: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Place of each run in the sieve, by its top bits."""
    return (runs >> np.uint64(65 - len(sieve).bit_length())).view(np.int64)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``end`` and ``edits`` for every item that a document holds.

    A document holds an item when some passage is within ``MAX_EDITS_PERCENT`` of
    the item's length in edits; case and the kind of whitespace don't count.
    ``start`` is counted back from ``end``, both in bytes.  Of an item of over ``PART`` bytes
    the part that matches best counts, with its own edits, start and end.  Items of fewer than
    16 bytes must occur as they are, and null and empty ones are in no document, nor has a null
    or empty text any.  Each row of a repeated document has its own result; of items that share
    an id the best match counts.  The items travel to every task
    in blocks of ``item_bytes`` at most, one scan of the documents for each block.
    """
    items = benchmark.select("item_id", "text").where("octet_length(text) > 0")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(2 * total / item_bytes)) if total > item_bytes else 1
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = Benchmark([(row["item_id"], folded(row["text"])) for row in rows])

        def run(batches: Iterator[pa.RecordBatch], index: Benchmark = index) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                found = index.search([folded(text) for text in batch.column("text").to_pylist()])
                if found:
                    row, item, start, end, edits = zip(*found, strict=True)
                    yield pa.record_batch(
                        [batch.column("doc_id").take(pa.array(row)), pa.array(item), *(pa.array(x, pa.int64()) for x in (start, end, edits))],
                        names=["doc_id", "item_id", "start", "end", "edits"],
                    )

        leaks = docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits long"
        )
        out = leaks if out is None else out.unionByName(leaks)
    return out
