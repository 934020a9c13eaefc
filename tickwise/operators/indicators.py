"""Technical indicators per ticker, over stored bars in date order.

All windows count rows, not calendar days, and share one partitioning by
ticker: the stored prices table holds one row per (ticker, date), so a
ticker's partition is bounded by the number of trading days in its history,
however many times its bars were delivered.  Everything is expressed with
built-in window functions; nothing leaves the JVM.

Rules:
* ``div(a, b)``: nonzero over zero is +-Infinity, 0 / 0 is NULL.
* A rolling value needs all n inputs non-NULL and finite.
* Percent changes carry the last known value forward first.
* EMAs are the *adjusted* form over the full history.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import div, is_finite

SERIES_KEY = "ticker"
ORDER = "date"


def series() -> Window:
    return Window.partitionBy(SERIES_KEY).orderBy(ORDER)


def last_rows(n: int) -> Window:
    """The row and the n - 1 rows before it."""
    return series().rowsBetween(-(n - 1), 0)


def running() -> Window:
    return series().rowsBetween(Window.unboundedPreceding, 0)


def _guarded_mean(x: Column, n: int) -> Column:
    w = last_rows(n)
    complete = F.count(F.when(is_finite(x), 1)).over(w) == n
    return F.when(complete, F.avg(x).over(w))


def carried(x: Column) -> Column:
    """The last non-NULL value at or before the row."""
    return F.last(x, ignorenulls=True).over(running())


def change(carried_x: Column) -> Column:
    """One-row percent change of an already carried-forward column."""
    return div(carried_x, F.lag(carried_x, 1).over(series())) - F.lit(1.0)


def with_changes(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Add ``{output: input}`` percent changes, carrying missing inputs forward first."""
    carried_cols = {f"_carried_{i}": carried(F.col(i)) for i in spec.values()}
    df = df.withColumns(carried_cols)
    df = df.withColumns({o: change(F.col(f"_carried_{i}")) for o, i in spec.items()})
    return df.drop(*carried_cols)


def moving_average(close: Column, n: int) -> Column:
    return _guarded_mean(close, n)


def volatility(returns: Column, n: int = 7) -> Column:
    """Sample standard deviation of the last n returns; infinities count as missing."""
    w = last_rows(n)
    complete = F.count(F.when(is_finite(returns), 1)).over(w) == n
    return F.when(complete, F.stddev_samp(returns).over(w))


def close_delta(close: Column) -> Column:
    """close minus the previous row's close; NULL on the first row or next to a NULL."""
    return close - F.lag(close, 1).over(series())


def rsi(delta: Column, n: int = 14) -> Column:
    """RSI from simple n-row means of gains and losses (not Wilder smoothing).

    ``delta`` is :func:`close_delta`, materialised as a column; a NULL delta
    counts as neither gain nor loss.
    """
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    w = last_rows(n)
    full = F.count(F.lit(1)).over(w) == n
    g = F.avg(gain).over(w)
    lo = F.avg(loss).over(w)
    return F.when(full & ((g + lo) != 0), F.lit(100.0) * g / (g + lo))


def stochastic(close: Column, high: Column, low: Column, n: int = 14) -> Column:
    """Fast %K over n rows: 100 * div(close - min(low), max(high) - min(low))."""
    w = last_rows(n)
    full = (F.count(low).over(w) == n) & (F.count(high).over(w) == n)
    lo = F.min(low).over(w)
    hi = F.max(high).over(w)
    return F.when(full & close.isNotNull(), F.lit(100.0) * div(close - lo, hi - lo))


def next_day_target(close: Column) -> Column:
    """1 when the next stored bar closes strictly higher; NULLs and the last bar give 0."""
    return F.when(F.lead(close, 1).over(series()) > close, 1).otherwise(0).cast("int")


# --- Adjusted exponential mean -------------------------------------------------
#
# ema_t = sum(q^(t-i) x_i) / sum(q^(t-i)) over non-NULL x_i, i <= t, q = (s-1)/(s+1).
# Summing x_i q^-i directly overflows on long series, so each series is cut into
# blocks of B rows.  Within a block the sums are running windows scaled by q^j
# (j = position in block); the previous block's end sums add the history just
# before the block, with weight q^(j+1).  At a row with a value, that row
# weighs 1, so the older blocks left out weigh below q^B / (1 - q) relative to
# the denominator: under double precision for q^B < 1e-17.  A row without a
# value keeps the ratio of the last row with one (both sums only age), so its
# EMA is carried forward instead of computed from sums that may be tiny.

EMA_PRECISION = 1e-17


def ema_block_rows(spans: tuple[int, ...]) -> int:
    """Smallest power of two B with q^B < 1e-17 for the slowest span."""
    q = max((s - 1) / (s + 1) for s in spans)
    need = math.log(EMA_PRECISION) / math.log(q)
    b = 1
    while b < need:
        b *= 2
    return b


def with_emas(df: DataFrame, value: str, spans: dict[str, int], sums: bool = False) -> DataFrame:
    """Add one adjusted EMA column per ``{name: span}`` over ``value``.

    With ``sums`` also the weighted sum and the weight behind it, as ``<name>_sum`` and ``<name>_weight``.
    """
    block = ema_block_rows(tuple(spans.values()))
    pos = F.row_number().over(series()) - 1
    out = df.withColumn("_ema_pos", pos)
    out = out.withColumns(
        {"_ema_blk": F.floor(F.col("_ema_pos") / block), "_ema_j": (F.col("_ema_pos") % block).cast("double")}
    )
    in_block = Window.partitionBy(SERIES_KEY, "_ema_blk").orderBy(ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    before = running().rowsBetween(Window.unboundedPreceding, -1)
    x = F.col(value)
    present = F.when(x.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    xv = F.coalesce(x, F.lit(0.0))
    j = F.col("_ema_j")
    end_of_block = j == float(block - 1)
    temp = ["_ema_pos", "_ema_blk", "_ema_j"]
    # All spans share one sort by (ticker, block, date) for the in-block sums,
    # then one sort by (ticker, date) for the carries.
    local, raw, totals = {}, {}, {}
    for name, span in spans.items():
        q = (span - 1) / (span + 1)
        qj = F.pow(F.lit(q), j)
        local[f"_{name}_nl"] = qj * F.sum(xv * F.pow(F.lit(q), -j)).over(in_block)
        local[f"_{name}_dl"] = qj * F.sum(present * F.pow(F.lit(q), -j)).over(in_block)
    out = out.withColumns(local)
    for name, span in spans.items():
        q = (span - 1) / (span + 1)
        nl, dl = F.col(f"_{name}_nl"), F.col(f"_{name}_dl")
        carry = F.pow(F.lit(q), j + 1)
        prev_num = F.last(F.when(end_of_block, nl), ignorenulls=True).over(before)
        prev_den = F.last(F.when(end_of_block, dl), ignorenulls=True).over(before)
        num = nl + F.coalesce(carry * prev_num, F.lit(0.0))
        den = dl + F.coalesce(carry * prev_den, F.lit(0.0))
        raw[f"_{name}_raw"] = F.when(x.isNotNull() & (den > 0), num / den)
        if sums:
            totals |= {f"{name}_sum": num, f"{name}_weight": den}
    out = out.withColumns(raw | totals)
    out = out.withColumns({name: F.last(F.col(f"_{name}_raw"), ignorenulls=True).over(running()) for name in spans})
    temp += list(local) + list(raw)
    return out.drop(*temp)


EMA_SPANS = {"ema_12": 12, "ema_26": 26}


def rolling_features(bars: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The price features that look back at most 21 bars: all but macd."""
    close = F.col("close")
    out = with_changes(
        bars.select("ticker", "date", "high", "low", "close", "volume", *keep),
        {"daily_return": "close", "volume_change": "volume"},
    ).withColumn("_delta", close_delta(close))
    out = out.select(
        "*",
        moving_average(close, 7).alias("ma_7"),
        moving_average(close, 21).alias("ma_21"),
        rsi(F.col("_delta")).alias("rsi"),
        stochastic(close, F.col("high"), F.col("low")).alias("stochastic"),
    )
    return out.withColumns(
        {"ma_ratio": div(F.col("ma_7"), F.col("ma_21")), "volatility_7": volatility(F.col("daily_return"))}
    )


def technical_features(bars: DataFrame, keep: tuple[str, ...] = (), target: bool = False) -> DataFrame:
    """All nine price features per (ticker, date), in one pass over the stored bars.

    ``bars`` holds ticker, date, high, low, close and volume as DOUBLE; columns
    named in ``keep`` pass through, and ``target`` adds the next-day label
    computed on the same full series.  No row is dropped and nothing is filled.
    """
    close = F.col("close")
    out = rolling_features(bars, keep)
    out = with_emas(out, "close", EMA_SPANS)
    out = out.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    if target:
        out = out.withColumn("target", next_day_target(close))
    return out.select(
        "ticker",
        "date",
        "close",
        "volume",
        *keep,
        "daily_return",
        "ma_7",
        "ma_21",
        "ma_ratio",
        "rsi",
        "volatility_7",
        "volume_change",
        "macd",
        "stochastic",
        *(["target"] if target else []),
    )


def with_target(bars: DataFrame) -> DataFrame:
    return bars.withColumn("target", next_day_target(F.col("close")))
