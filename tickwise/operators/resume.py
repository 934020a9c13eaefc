"""Price features of new bars from a small saved state per ticker, without its stored history.

Rolling features look back 21 bars at most, so the state keeps each ticker's last
bars.  The exponential means cover the whole past, of which the state keeps the weighted
sums.  Later bars only age these sums, so means of the new bars alone can be joined with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.indicators import EMA_SPANS, carried, rolling_features, running, technical_features, with_emas
from tickwise.session import materialize

PRICE_FEATURES = (
    "daily_return",
    "ma_7",
    "ma_21",
    "ma_ratio",
    "rsi",
    "volatility_7",
    "volume_change",
    "macd",
    "stochastic",
)
#: The longest window has 21 bars, and the first change inside it needs one more.
STATE_BARS = 22
_BAR = ("date", "high", "low", "close", "volume")
_SUMS = tuple(f"{name}{part}" for name in EMA_SPANS for part in ("", "_sum", "_weight"))


def _state_of(rows: DataFrame) -> DataFrame:
    """One state per ticker from its bars with their exponential means and sums.

    The oldest bar kept stands for all before it, so it has the last known close and volume.
    """
    age = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    rows = rows.withColumns({"_close": carried(F.col("close")), "_volume": carried(F.col("volume")), "_age": age})
    oldest = F.col("_age") == STATE_BARS
    last = rows.where(F.col("_age") <= STATE_BARS).withColumns(
        {c: F.when(oldest, F.col(f"_{c}")).otherwise(F.col(c)) for c in ("close", "volume")}
    )
    return last.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.array_sort(F.collect_list(F.struct(*_BAR))).alias("bars"),
        *(F.max(F.when(F.col("_age") == 1, F.col(c))).alias(c) for c in _SUMS),
    )


def price_state(bars: DataFrame) -> DataFrame:
    """The state after all ``bars`` (ticker, date and DOUBLE prices and volume)."""
    return _state_of(with_emas(bars.select("ticker", *_BAR), "close", EMA_SPANS, sums=True))


def extend_from_state(state: DataFrame, new_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Price features of ``new_bars``, and the next state, of tickers whose new bars all follow their state.

    Both are for tickers that have a state and new bars.
    """
    touched = state.join(new_bars.select("ticker").distinct(), "ticker", "left_semi")
    known = touched.select("ticker", *(F.col(c).alias(f"_old_{c}") for c in _SUMS), "last_date", F.explode("bars").alias("bar"))
    last = F.col("bar.date") == F.col("last_date")
    old = known.select(
        "ticker", "bar.*", F.lit(False).alias("is_new"), *(F.when(last, F.col(f"_old_{c}")).alias(f"_old_{c}") for c in _SUMS)
    )
    fresh = new_bars.select("ticker", *_BAR, F.lit(True).alias("is_new"), *(F.lit(None).cast("double").alias(f"_old_{c}") for c in _SUMS))
    both = old.unionByName(fresh.join(touched.select("ticker"), "ticker", "left_semi"))
    rows = both.withColumn("_new_close", F.when(F.col("is_new"), F.col("close")))
    rows = rolling_features(rows, ("is_new", "_new_close", *(f"_old_{c}" for c in _SUMS)))
    rows = with_emas(rows, "_new_close", EMA_SPANS, sums=True)
    # Bars since the state was saved; its sums have aged by as many steps.
    since = F.sum(F.col("is_new").cast("int")).over(running())
    rows = rows.withColumns({"_since": since} | {f"_old_{c}": F.last(f"_old_{c}", ignorenulls=True).over(running()) for c in _SUMS})
    for name, span in EMA_SPANS.items():
        aged = F.pow(F.lit((span - 1) / (span + 1)), F.col("_since"))
        rows = rows.withColumns(
            {f"{name}_{part}": F.col(f"{name}_{part}") + F.coalesce(aged * F.col(f"_old_{name}_{part}"), F.lit(0.0)) for part in ("sum", "weight")}
        )
        here = F.when(F.col("_new_close").isNotNull(), F.col(f"{name}_sum") / F.col(f"{name}_weight"))
        rows = rows.withColumn(f"_{name}", here)
        rows = rows.withColumn(name, F.coalesce(F.last(f"_{name}", ignorenulls=True).over(running()), F.col(f"_old_{name}")))
    rows = materialize(rows.withColumn("macd", F.col("ema_12") - F.col("ema_26")))
    return rows.where("is_new").select("ticker", "date", *PRICE_FEATURES), _state_of(rows)


def compute_in_full(stored: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Price features of ``new_bars`` from the whole history of their tickers."""
    history = stored.join(new_bars.select("ticker").distinct(), "ticker", "left_semi")
    both = history.select("ticker", *_BAR, F.lit(False).alias("is_new")).unionByName(
        new_bars.select("ticker", *_BAR, F.lit(True).alias("is_new"))
    )
    return technical_features(both, keep=("is_new",)).where("is_new").select("ticker", "date", *PRICE_FEATURES)
