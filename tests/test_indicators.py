"""Indicator windows on hand-built series: a golden series and edge cases."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators.indicators import technical_features, with_changes, with_emas, with_target

BARS = "ticker string, date date, high double, low double, close double, volume double"


def bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def series(spark, closes, ticker="T", volumes=None, highs=None, lows=None, start=dt.date(2024, 1, 1)):
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 1000.0
        h = highs[i] if highs else (None if c is None else c + 1)
        lo = lows[i] if lows else (None if c is None else c - 1)
        rows.append((ticker, start + dt.timedelta(days=i), h, lo, c, v))
    return bars(spark, rows)


def by_date(df, col):
    return [r[col] for r in df.orderBy("ticker", "date").collect()]


def golden(spark):
    rows = []
    for n in range(25):
        close = 100.0 + n + 3 * (n % 3)
        rows.append(("G", dt.date(2024, 1, 1) + dt.timedelta(days=n), close + 2, close - 1, close, 1000.0 + 100 * (n % 4)))
    return bars(spark, rows)


# n -> (daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic, target)
GOLDEN = {
    0: (None, None, None, None, None, None, None, 0.0, None, 1),
    1: (0.04, None, None, None, None, None, 0.1, 0.089744, None, 1),
    6: (-0.045045, 105.571429, None, None, None, None, 0.090909, 0.342856, None, 1),
    7: (0.037736, 107.0, None, None, None, 0.041073, 0.083333, 0.466339, None, 1),
    12: (-0.042735, 111.571429, None, None, None, 0.043002, -0.230769, 1.082214, None, 1),
    13: (0.035714, 113.0, None, None, 64.285714, 0.038888, 0.1, 1.254720, 85.0, 1),
    20: (0.032787, 120.428571, 113.0, 1.065740, 66.666667, 0.036638, -0.230769, 2.621256, 90.0, 0),
    23: (0.032, 123.428571, 116.0, 1.064039, 66.666667, 0.035743, 0.083333, 3.128961, 90.0, 0),
    24: (-0.038760, 123.571429, 117.0, 1.056166, 59.016393, 0.038832, -0.230769, 3.046881, 65.0, 0),
}
COLS = ("daily_return", "ma_7", "ma_21", "ma_ratio", "rsi", "volatility_7", "volume_change", "macd", "stochastic", "target")


def test_golden_series(spark):
    out = technical_features(golden(spark), target=True).orderBy("date").collect()
    for n, expected in GOLDEN.items():
        row = out[n]
        for col, want in zip(COLS, expected):
            got = row[col]
            if want is None:
                assert got is None, (n, col, got)
            else:
                assert got == pytest.approx(want, abs=1e-6), (n, col, got, want)


def test_return_carries_missing_close(spark):
    df = with_changes(series(spark, [10.0, None, 12.0]).select("ticker", "date", "close"), {"r": "close"})
    got = by_date(df, "r")
    assert got[0] is None and got[1] == 0.0 and got[2] == pytest.approx(0.2)


def test_volume_change_keeps_infinity(spark):
    df = with_changes(
        series(spark, [1.0] * 4, volumes=[10.0, 0.0, 0.0, 5.0]).select("ticker", "date", "volume"),
        {"vc": "volume"},
    )
    got = by_date(df, "vc")
    assert got[0] is None and got[1] == -1.0 and got[2] is None and got[3] == math.inf


def test_flat_series_has_no_rsi_or_stochastic(spark):
    flat = series(spark, [50.0] * 25, highs=[50.0] * 25, lows=[50.0] * 25)
    out = technical_features(flat).collect()
    assert all(r["rsi"] is None and r["stochastic"] is None for r in out)


def test_rsi_extremes(spark):
    up = technical_features(series(spark, [float(i) for i in range(1, 20)]))
    down = technical_features(series(spark, [float(20 - i) for i in range(19)]))
    assert by_date(up, "rsi")[13:] == [100.0] * 6
    assert by_date(down, "rsi")[13:] == [0.0] * 6


def test_ema_examples(spark):
    a = with_emas(series(spark, [1.0, 2.0, 3.0]).select("ticker", "date", "close"), "close", {"e": 3})
    assert by_date(a, "e") == pytest.approx([1.0, 1.666667, 2.428571], abs=1e-6)
    b = with_emas(series(spark, [10.0, None, 12.0]).select("ticker", "date", "close"), "close", {"e": 3})
    assert by_date(b, "e") == pytest.approx([10.0, 10.0, 11.6], abs=1e-9)


def exact_ema(xs, span):
    q = (span - 1) / (span + 1)
    out, num, den = [], 0.0, 0.0
    for x in xs:
        num *= q
        den *= q
        if x is not None:
            num += x
            den += 1.0
        out.append(num / den if den > 0 else None)
    return out


def test_ema_long_series_with_long_gaps(spark):
    """Blocks of missing values longer than the EMA block size carry the last value."""
    rng = np.random.default_rng(7)
    xs = [float(v) for v in rng.uniform(1, 1e5, 2300)]
    for i in list(range(100, 160)) + list(range(700, 1400)) + [2299]:
        xs[i] = None
    df = with_emas(
        series(spark, xs).select("ticker", "date", "close"), "close", {"e12": 12, "e26": 26}
    )
    got12, got26 = by_date(df, "e12"), by_date(df, "e26")
    for got, span in ((got12, 12), (got26, 26)):
        want = exact_ema(xs, span)
        for g, w in zip(got, want):
            assert g == pytest.approx(w, rel=1e-8)


def test_target(spark):
    df = with_target(series(spark, [5.0, 5.0, 6.0]).select("ticker", "date", "close"))
    assert by_date(df, "target") == [0, 1, 0]


def test_tickers_do_not_affect_each_other(spark):
    a = series(spark, [float(10 + (i % 5)) for i in range(30)], ticker="A")
    b = series(spark, [float(50 - (i % 7)) for i in range(30)], ticker="B")
    alone = technical_features(a).orderBy("date").collect()
    both = technical_features(a.unionByName(b)).where(F.col("ticker") == "A").orderBy("date").collect()
    assert alone == both


def test_appending_future_bars_changes_no_past_row(spark):
    closes = [float(100 + (i * 37 % 11)) for i in range(60)]
    short = technical_features(series(spark, closes[:40])).orderBy("date").collect()
    long = technical_features(series(spark, closes)).orderBy("date").collect()[:40]
    assert short == long


def test_input_order_and_partitioning_do_not_matter(spark):
    closes = [float(100 + (i * 13 % 17)) for i in range(50)]
    df = series(spark, closes)
    a = technical_features(df).orderBy("date").collect()
    b = technical_features(df.repartition(7).orderBy(F.rand(3))).orderBy("date").collect()
    assert a == b
