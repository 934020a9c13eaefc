"""Samples of a known greatest size, whatever the size of the table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_part(rows: DataFrame, n: int, *by: str) -> DataFrame:
    """The rows with the smallest hashes of ``by``: all of them, or slightly more than ``n`` of a larger table."""
    share = (n + 6 * math.sqrt(n)) / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.xxhash64(*by) < F.lit(int((share - 0.5) * 2**64)))
