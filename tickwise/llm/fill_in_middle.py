"""Fill-in-the-middle texts: each text is cut twice and its middle moves to the end.

The lines of a text lie in a skip list.  Every tower of its express lanes knows
how many lines and how many code points there are up to the next tower.  Going
down from the top lane by these widths finds the code point at which a given line starts, in
a logarithmic number of steps, so both cuts fall exactly between lines.

Where a text is cut, and in which of two forms it is written, follow from a hash of its
``doc_id``.  They stay the same in every run and on every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
FIM_PERCENT = 100
SPM_PERCENT = 50
#: One tower in so many reaches the next lane.
FAN = 4
OUTPUT = "doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """Units in order, each some code points wide, under express lanes.

    A lane has the units and code points from each of its towers to the next, and
    where each tower stands in the lane below.
    """

    def __init__(self, widths: list[int], coins: np.random.Generator) -> None:
        units, points = np.ones(len(widths), np.int64), np.array(widths, np.int64)
        self.lanes = [(units.tolist(), points.tolist(), None)]
        while len(units) > FAN:
            towers = np.flatnonzero(coins.random(len(units)) * FAN < 1)
            towers = towers if len(towers) and towers[0] == 0 else np.concatenate([[0], towers])
            if len(towers) == len(units):
                continue
            units, points = np.add.reduceat(units, towers), np.add.reduceat(points, towers)
            self.lanes.append((units.tolist(), points.tolist(), towers.tolist()))

    def start(self, rank: int) -> int:
        """Code points before the unit of that rank; the number of units gives the length of the whole."""
        at, passed = 0, 0
        for units, points, below in reversed(self.lanes):
            while rank and units[at] <= rank:
                rank -= units[at]
                passed += points[at]
                at += 1
            if not rank:
                break
            at = below[at]
        return passed


def line_widths(text: str) -> list[int]:
    """Code points of each line, its newline included; a newline at the end starts no further line."""
    parts = text.split("\n")
    last = len(parts.pop())
    return [len(part) + 1 for part in parts] + [last] * (last > 0)


def rearranged(
    doc_id: object, text: str, coins: np.random.Generator, seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT
) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, prefix code points, middle code points, output) of one text."""
    widths = line_widths(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, whether, which = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
    if not text or whether % 100 >= fim_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(widths), "plain", None, None, text
    lines = SkipList(widths, coins)
    a, b = (lines.start(rank) for rank in sorted((first % (len(widths) + 1), second % (len(widths) + 1))))
    if which % 100 < spm_percent:
        return len(widths), "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
    return len(widths), "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"


def fill_in_middle(docs: DataFrame, seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Each document row rewritten: doc_id, n (its lines), form, prefix_chars, middle_chars, output.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.
    Empty texts, nulls among them, and texts that hold one of the marks stay plain,
    as do all but ``fim_percent`` in a hundred others; their two lengths are null.
    Rows without a doc_id are cut as if it were empty.  Repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coins = np.random.default_rng(seed)
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        for batch in sliced(batches):
            pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            rows = [rearranged(i, text or "", coins, seed, fim_percent, spm_percent) for i, text in pairs]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.record_batch([batch.column("doc_id"), *columns], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, OUTPUT.format(kind=kind))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
        .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(F.col(output))
    )
