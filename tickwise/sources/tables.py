"""Explicit schemas and readers for the landed tables and the stored tables.

Landed tables are read with a fixed schema, never inferred, so a drifting
provider cannot silently change column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_DECIMAL = T.DecimalType(18, 6)

TICKERS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("search_phrase", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

BAR_LANDINGS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

NEWS_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_from", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)

WIRE_ARTICLES = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("published", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
    ]
)

# Stored tables.  Keys are NOT NULL; prices keep six decimals.
PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("open", PRICE_DECIMAL),
        T.StructField("high", PRICE_DECIMAL),
        T.StructField("low", PRICE_DECIMAL),
        T.StructField("close", PRICE_DECIMAL),
        T.StructField("volume", PRICE_DECIMAL),
        T.StructField("landing_id", T.LongType()),
    ]
)

NEWS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("published", T.TimestampType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

FEATURE_ROWS = T.StructType(
    [T.StructField("ticker", T.StringType(), False), T.StructField("date", T.DateType(), False)]
    + [
        T.StructField(name, T.DoubleType())
        for name in (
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
    ]
    + [T.StructField("target", T.IntegerType())]
)

PRICE_REJECTS = T.StructType(
    [
        T.StructField("landing_id", T.LongType(), False),
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)

NEWS_REJECTS = T.StructType(
    [
        T.StructField("response_id", T.LongType(), False),
        T.StructField("ticker", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

WIDE_BAR_REJECTS = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("reject_reason", T.StringType()),
    ]
)

# One score per title and version of the scorer, whatever the tickers that share the title.
TITLE_SCORES = T.StructType(
    [
        T.StructField("title", T.StringType(), False),
        T.StructField("scorer", T.StringType(), False),
        T.StructField("label", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("signed_score", T.DoubleType()),
    ]
)

# What a ticker's price features need of its past; the newest batch of a ticker is the one in use.
_STATE_BARS = [("date", T.DateType())] + [(c, T.DoubleType()) for c in ("high", "low", "close", "volume")]
INDICATOR_STATE = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("last_date", T.DateType(), False),
        T.StructField("bars", T.ArrayType(T.StructType([T.StructField(*f) for f in _STATE_BARS]))),
    ]
    + [T.StructField(f"{ema}{part}", T.DoubleType()) for ema in ("ema_12", "ema_26") for part in ("", "_sum", "_weight")]
)

# Folder of each version of the stored features; the highest version is the one in use.
FEATURE_VERSIONS = T.StructType(
    [T.StructField("version", T.LongType(), False), T.StructField("folder", T.StringType(), False)]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("experiment", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table ``<folder>/<name>.parquet`` with its fixed schema."""
    schemas = {
        "tickers": TICKERS,
        "bar_landings": BAR_LANDINGS,
        "news_responses": NEWS_RESPONSES,
        "wire_articles": WIRE_ARTICLES,
        "score_requests": SCORE_REQUESTS,
    }
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas[name])


def files_digest(spark: SparkSession, folder: str, *names: str) -> str:
    """A digest of the files behind landed tables; it changes when one is added, removed or rewritten."""
    parts = []
    for name in names:
        files = (
            spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
            .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            .distinct()
        )
        mixed = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38, 0)")
        parts += files.agg(F.count("*"), F.sum(mixed)).first()
    return ":".join(map(str, parts))
