"""Numeric, null and time expressions with the semantics the features rely on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
MICROS_PER_DAY = 86_400_000_000


def null_if_nan(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons and aggregates treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither infinite nor NaN."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def is_infinite(c: Column) -> Column:
    return F.coalesce(F.abs(c) == F.lit(INF), F.lit(False))


def div(a: Column, b: Column) -> Column:
    """a / b where nonzero over zero is +-Infinity by sign and 0 / 0 is NULL.

    ANSI division throws on a zero divisor, so the zero case is spelled out.
    """
    return (
        F.when(b != 0, a / b)
        .when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def midnight_utc(d: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant given with an explicit UTC offset."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(value).cast("timestamp")


def date_of(value: str | dt.datetime) -> Column:
    """UTC calendar date of an instant literal."""
    return utc_date(instant(value))
