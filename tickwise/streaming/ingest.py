"""Ingest landed files as restartable streams.

Each stream reads a landing folder (or file pattern) with an explicit schema,
processes what is available and stops (``availableNow``), and keeps its
progress in a checkpoint.  Micro-batches run the same batch operators as the
batch jobs through ``foreachBatch``; the stored table is the deduplication
state, so a key never expires.  Every micro-batch writes its own ``batch``
partition and replaces only that partition, so a batch retried after a
failure rewrites its output instead of adding it twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.sentiment import score_headlines
from tickwise.plans.jobs import Store, ingest_news_batch, ingest_price_batch
from tickwise.sources.store import BATCH_COLUMN, STREAM_BATCH_BASE, STREAM_BATCHES, STREAMS, StoredTable
from tickwise.sources.tables import BAR_LANDINGS, NEWS_RESPONSES

SENTIMENT_DELTAS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("score_sum", T.DoubleType()),
        T.StructField("n_headlines", T.LongType()),
    ]
)

LATEST_BARS = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("close", T.DecimalType(18, 6)),
        T.StructField("volume", T.DecimalType(18, 6)),
    ]
)


def _file_stream(
    spark: SparkSession, folder: str, pattern: str, schema: T.StructType, max_files: int | None
) -> DataFrame:
    """Parquet files of ``folder`` whose name matches ``pattern``, oldest first.

    Where the pattern names a folder, a table of part files, those parts are streamed.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(table.toString())
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def _first_batch_id(spark: SparkSession, checkpoint: str) -> int:
    """Start of the batch ids of the stream that owns ``checkpoint``.

    A new checkpoint has a new stream id, so its batches never replace those of another.
    """
    stream = uuid.UUID(json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"])
    return STREAM_BATCH_BASE + stream.int % STREAMS * STREAM_BATCHES


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` on what is available, then stop."""
    first: list[int] = []

    def numbered(batch: DataFrame, epoch: int) -> None:
        if not first:
            first.append(_first_batch_id(stream.sparkSession, checkpoint))
        handler(batch, first[0] + epoch)

    q = stream.writeStream.foreachBatch(numbered).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_prices(
    spark: SparkSession,
    folder: str,
    pattern: str,
    store: Store,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Append every new (ticker, date) of the landed bar files to the store, then stop."""
    store.prices.create_if_absent()
    store.price_rejects.create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_price_batch(store, batch, batch_id)

    _run(_file_stream(spark, folder, pattern, BAR_LANDINGS, max_files), handle, checkpoint)


def stream_news(
    spark: SparkSession,
    folder: str,
    pattern: str,
    store: Store,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Append every new (ticker, title) of the landed response files, quarantining rejects."""
    store.news.create_if_absent()
    store.news_rejects.create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_news_batch(store, batch, batch_id)

    _run(_file_stream(spark, folder, pattern, NEWS_RESPONSES, max_files), handle, checkpoint)


def _deltas(store: Store) -> StoredTable:
    return StoredTable(store.spark, f"{store.root}/sentiment_deltas", SENTIMENT_DELTAS, ("ticker", "date"))


def stream_daily_sentiment(
    spark: SparkSession,
    folder: str,
    pattern: str,
    store: Store,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Store new headlines and the per-day score sums they add.

    Only headlines stored by a micro-batch (first arrivals) contribute, so a
    headline repeated later never counts twice.
    """
    store.news.create_if_absent()
    store.news_rejects.create_if_absent()
    deltas = _deltas(store).create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_news_batch(store, batch, batch_id)
        added = store.news.read(with_batch=True).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        per_day = (
            score_headlines(added)
            .groupBy("ticker", "date")
            .agg(F.sum("signed_score").alias("score_sum"), F.count("*").alias("n_headlines"))
        )
        deltas.append_all(per_day, batch_id)

    _run(_file_stream(spark, folder, pattern, NEWS_RESPONSES, max_files), handle, checkpoint)


def daily_sentiment_view(store: Store) -> DataFrame:
    """Current daily sentiment from the accumulated per-batch sums."""
    return (
        _deltas(store)
        .read()
        .groupBy("ticker", "date")
        .agg(F.sum("score_sum").alias("_s"), F.sum("n_headlines").alias("n_headlines"))
        .select("ticker", "date", (F.col("_s") / F.col("n_headlines")).alias("sentiment_score"), "n_headlines")
    )


def _latest(store: Store) -> StoredTable:
    return StoredTable(store.spark, f"{store.root}/latest_bar", LATEST_BARS, ("ticker",))


def _newest_per_ticker(df: DataFrame) -> DataFrame:
    pick = F.max(F.struct("date", "close", "volume")).alias("_b")
    return df.groupBy("ticker").agg(pick).select("ticker", "_b.date", "_b.close", "_b.volume")


def stream_latest_bar(
    spark: SparkSession,
    folder: str,
    pattern: str,
    store: Store,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Store new bars and keep each ticker's newest one at hand.

    Each micro-batch adds the newest of the bars it stored, one row per ticker
    it touched, so late or corrected bars change nothing.
    """
    store.prices.create_if_absent()
    store.price_rejects.create_if_absent()
    latest = _latest(store).create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_price_batch(store, batch, batch_id)
        added = store.prices.read(with_batch=True).where(F.col(BATCH_COLUMN) == batch_id)
        latest.append_all(_newest_per_ticker(added.select("ticker", "date", "close", "volume")), batch_id)

    _run(_file_stream(spark, folder, pattern, BAR_LANDINGS, max_files), handle, checkpoint)


def latest_bar_view(store: Store) -> DataFrame:
    """The newest bar of each ticker over all that :func:`stream_latest_bar` has stored."""
    return _newest_per_ticker(_latest(store).read())


__all__ = [
    "stream_prices",
    "stream_news",
    "stream_daily_sentiment",
    "daily_sentiment_view",
    "stream_latest_bar",
    "latest_bar_view",
]
