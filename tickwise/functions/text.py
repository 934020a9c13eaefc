"""Text normalisation and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze_spaces(c: Column) -> Column:
    """Trim outer white space and collapse inner runs of it to one space; NULL stays NULL."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def search_tokens(c: Column) -> Column:
    """Distinct lower-case tokens split on every character that is not an ASCII letter or digit."""
    parts = F.split(F.lower(c), "[^a-z0-9]+")
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def code_point_prefix(c: Column, n: int) -> Column:
    """The first n characters, counted in Unicode code points."""
    return F.substring(c, 1, n)
