"""Restartable ingest streams end with the same stored tables as the batch ingest."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators import news, prices
from tickwise.operators.sentiment import daily_sentiment, score_headlines
from tickwise.plans.jobs import Store, ingest_price_batch
from tickwise.session import scratch_dir
from tickwise.sources.store import STREAM_BATCH_BASE
from tickwise.sources.tables import landed
from tickwise.streaming import ingest as streams


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def land_in_chunks(df, folder, prefix, n_chunks):
    """Write landed rows as files in arrival order, one file per chunk of runs."""
    runs = sorted(r.run_id for r in df.select("run_id").distinct().collect())
    size = max(1, -(-len(runs) // n_chunks))
    paths = []
    for i in range(0, len(runs), size):
        chunk = runs[i : i + size]
        out = tempfile.mkdtemp(prefix="tickwise-chunk-")
        df.where(F.col("run_id").isin(chunk)).coalesce(1).write.mode("overwrite").parquet(out)
        (part,) = [f for f in os.listdir(out) if f.startswith("part-") and f.endswith(".parquet")]
        path = os.path.join(folder, f"{prefix}-{i:05d}.parquet")
        os.rename(os.path.join(out, part), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landings(spark, data_dir):
    return landed(spark, f"{data_dir}/sf0.001", "bar_landings")


@pytest.fixture(scope="module")
def responses(spark, data_dir):
    return landed(spark, f"{data_dir}/sf0.001", "news_responses")


def two_phase(spark, run, df, prefix, n_chunks=6):
    """Land the first half of the runs, stream, stop; land the rest, restart."""
    src = tempfile.mkdtemp(prefix="tickwise-landing-")
    staged = tempfile.mkdtemp(prefix="tickwise-staged-")
    files = land_in_chunks(df, staged, prefix, n_chunks)
    store = Store(spark, scratch_dir(spark, "stream-test"))
    ckpt = f"{store.root}/_streams/test"
    half = len(files) // 2
    for f in files[:half]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    run(spark, src, f"{prefix}-*", store, ckpt, 1)
    for f in files[half:]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    run(spark, src, f"{prefix}-*", store, ckpt, 1)
    run(spark, src, f"{prefix}-*", store, ckpt, 1)
    return store


def test_price_stream_equals_batch(spark, landings):
    store = two_phase(spark, streams.stream_prices, landings, "bars")
    cols = ["ticker", "date", "close", "volume", "landing_id"]
    assert rows_of(store.prices.read(), cols) == rows_of(prices.first_valid_arrivals(landings), cols)


def test_news_stream_equals_batch(spark, responses):
    store = two_phase(spark, streams.stream_news, responses, "news")
    cols = ["ticker", "title", "published", "response_id", "position"]
    assert rows_of(store.news.read(), cols) == rows_of(news.first_arrivals(responses), cols)
    assert store.news_rejects.read().count() == news.reject_bad_articles(responses).count()


def test_sentiment_stream_counts_each_headline_once(spark, responses):
    store = two_phase(spark, streams.stream_daily_sentiment, responses, "sent")
    got = {(r.ticker, r.date): (r.sentiment_score, r.n_headlines) for r in streams.daily_sentiment_view(store).collect()}
    want = {
        (r.ticker, r.date): (r.sentiment_score, r.n_headlines)
        for r in daily_sentiment(score_headlines(news.first_arrivals(responses))).collect()
    }
    assert got.keys() == want.keys()
    for k, (s, n) in want.items():
        assert got[k][1] == n and got[k][0] == pytest.approx(s, abs=1e-12)


def test_latest_bar_stream(spark, landings):
    store = two_phase(spark, streams.stream_latest_bar, landings, "latest")
    stored = prices.first_valid_arrivals(landings)
    newest = stored.groupBy("ticker").agg(F.max("date").alias("date")).join(stored, ["ticker", "date"])
    cols = ["ticker", "date", "close", "volume"]
    assert rows_of(streams.latest_bar_view(store), cols) == rows_of(newest, cols)


def test_retried_batch_rewrites_its_own_output(spark, landings):
    """A micro-batch replayed after a failure replaces its partition instead of adding rows."""
    store = Store(spark, scratch_dir(spark, "retry-test"))
    first = ingest_price_batch(store, landings, STREAM_BATCH_BASE + 3)
    again = ingest_price_batch(store, landings, STREAM_BATCH_BASE + 3)
    assert first == again == store.prices.read().count()
