"""tickwise: daily market signals on Spark.

Loads landed price bars and news-search responses into deduplicated stores,
derives technical indicators and headline sentiment for any number of tickers,
builds a chronologically split training set, fits a boosted-tree classifier of
next-day direction, and scores every ticker in one batch job.

Every operator is a ``DataFrame -> DataFrame`` function; the query wrappers in
:mod:`tickwise.plans.queries` read the landed tables from a folder.
"""

__all__ = ["FEATURES", "DRIFT_FEATURES"]

# The ten model features, in the fixed order the model expects.
FEATURES = (
    "daily_return",
    "ma_7",
    "ma_21",
    "ma_ratio",
    "rsi",
    "volatility_7",
    "volume_change",
    "sentiment_score",
    "macd",
    "stochastic",
)

# Drift checks compare the nine price features (no sentiment).
DRIFT_FEATURES = tuple(f for f in FEATURES if f != "sentiment_score")
