"""Stretches in which a text repeats the same few words over and over, and texts with one copy of them left.

Two suffixes of a text that agree on so many words and start a shorter distance apart
mark a periodic stretch.  To find those pairs, the suffixes are sorted, and
neighbours in that order are united like the edges of a spanning tree, the longest
agreement first.  Each class keeps the ordered positions of its suffixes.  When
two classes unite, some positions become neighbours for the first time.  The two have
exactly this agreement, and nothing between them agrees as far.  If
their distance fits into the agreement often enough, a run starts there, and the distance is its smallest period.

Only suffixes whose first words occur again in the same text can belong to a run,
so only those are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced

LEAST_WORDS = 6
LEAST_COPIES = 4
RUNS = "array<struct<start: long, length: long, period: long>>"


def least_agreement(least_words: int, least_copies: int) -> int:
    """Words that the suffixes at a run's start and one period later share at least."""
    return min(max(least_words - q, (least_copies - 1) * q) for q in range(1, least_words + 1))


def sorted_repeats(words: np.ndarray, least: int) -> np.ndarray:
    """Positions whose first ``least`` words occur elsewhere too, in the order of their suffixes.

    ``words`` are numbers from 1 up.  The order is found by doubling: ranks by so many
    words, taken at a position and so many words later, give the ranks by twice as many.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(least, np.int64)])
    mixed = np.zeros(n, np.uint64)
    for k in range(least):
        mixed = (mixed ^ padded[k : k + n].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    # A sieve drops most positions that stand alone; equal hashes settle the others.
    slot = (mixed & np.uint64((4 << n.bit_length()) - 1)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot)[slot] > 1)
    _, which, uses = np.unique(mixed[maybe], return_inverse=True, return_counts=True)
    repeats = maybe[uses[which] > 1]
    if not len(repeats):
        return repeats
    tied = np.union1d(repeats, repeats + least)
    tied = tied[tied < n]
    keys = [padded[tied + k] for k in range(least)]
    order = np.lexsort(keys[::-1])
    tied = tied[order]
    new = np.ones(len(tied), bool)
    new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    rank = np.zeros(n + 1, np.int64)
    place = np.arange(len(tied))
    rank[tied] = np.maximum.accumulate(np.where(new, place, 0)) + 1
    reach = least
    while len(tied := tied[~(new & np.append(new[1:], True))]):
        old, key = rank[tied], rank[tied + reach]
        order = np.lexsort((key, old))
        tied, old, key = tied[order], old[order], key[order]
        other = np.ones(len(tied), bool)
        other[1:] = old[1:] != old[:-1]
        new = other.copy()
        new[1:] |= key[1:] != key[:-1]
        place = np.arange(len(tied))
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(other, place, 0))
        reach *= 2
    return repeats[np.argsort(rank[repeats])]


def agreements(words: list[int], suffixes: list[int], least: int) -> list[int]:
    """How many words each suffix shares with the one before it in the order; under ``least`` it may say less."""
    before = dict(zip(suffixes[1:], suffixes, strict=False))
    shared = dict.fromkeys(suffixes, 0)
    n, last = 0, -1
    for at in sorted(before):
        # One word on, both suffixes still agree on one word less.
        n = n - 1 if at == last + 1 and n > least else 0
        other = before[at]
        while words[at + n] == words[other + n]:
            n += 1
        shared[at], last = n, at
    return [shared[at] for at in suffixes]


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> list[tuple[int, int, int]]:
    """Sorted (start, length, period) of the longest possible stretches that repeat their first ``period`` words.

    ``words`` are numbers from 1 up, equal for equal words.  A run has at least
    ``least_words`` words and ``least_copies`` (two or more) periods.
    """
    least = least_agreement(least_words, least_copies)
    suffixes = sorted_repeats(words, least).tolist()
    if not suffixes:
        return []
    listed = [*words.tolist(), 0]
    shared = agreements(listed, suffixes, least)
    home = list(range(len(suffixes)))
    classes: list[list[int]] = [[at] for at in suffixes]
    runs = []

    def root(i: int) -> int:
        while home[i] != i:
            home[i] = i = home[home[i]]
        return i

    def seed(a: int, b: int, n: int) -> None:
        period = b - a
        if period * (least_copies - 1) <= n and n + period >= least_words and (a == 0 or listed[a - 1] != listed[b - 1]):
            runs.append((a, n + period, period))

    edges = np.array(shared)
    for edge in np.argsort(-edges, kind="stable")[: int((edges >= least).sum())].tolist():
        large, small = root(edge - 1), root(edge)
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        home[small] = large
        into, added, n = classes[large], classes[small], shared[edge]
        for k, at in enumerate(added):
            i = bisect_left(into, at)
            if i and not (k and added[k - 1] > into[i - 1]):
                seed(into[i - 1], at, n)
            if i < len(into) and not (k + 1 < len(added) and added[k + 1] < into[i]):
                seed(at, into[i], n)
        if len(added) * 16 < len(into):
            for at in added:
                insort(into, at)
        else:
            into += added
            into.sort()
        classes[small] = []
    return sorted(runs)


def without_copies(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when each run keeps its first period only."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> DataFrame:
    """``doc_id``, ``runs`` (start, length, period, in words from 0) and the ``collapsed`` text of every document row.

    Words are separated by ASCII whitespace and compared as they are.  The
    collapsed text keeps one period of each run, its words joined by one space.  Null,
    empty and blank texts have no runs and collapse to an empty text; repeated rows give repeated results.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [(text or "").encode("utf-8", "replace").split() for text in batch.column("text").to_pylist()]
            numbers: list[int] = []
            starts = []
            for words in texts:
                # Numbers of one text mean nothing in another, so no run crosses from text to text.
                starts.append(len(numbers))
                numbers += map({}.setdefault, words, range(len(numbers) + 1, len(numbers) + len(words) + 1))
            found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for start, length, period in find_runs(np.array(numbers, np.int64), least_words, least_copies):
                of = bisect_left(starts, start + 1) - 1
                found[of].append((start - starts[of], length, period))
            runs = [[dict(zip(("start", "length", "period"), x, strict=True)) for x in rows] for rows in found]
            kept = [b" ".join(without_copies(words, rows)).decode() for words, rows in zip(texts, found, strict=True)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(runs, run_type), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs {RUNS}, collapsed string"
    )
