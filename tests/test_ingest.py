"""Ingest rules on small hand-built landings, including odd rows."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tickwise.operators import news, prices
from tickwise.plans.jobs import Store, ingest_news_batch, ingest_price_batch
from tickwise.session import scratch_dir
from tickwise.sources.tables import BAR_LANDINGS, NEWS_RESPONSES

T0 = dt.datetime(2026, 1, 2, 23, 0, tzinfo=dt.timezone.utc)


def landing(i, ticker, day, close, fetched_h=0, run=1, volume=100.0, high=None):
    return (
        i,
        run,
        T0 + dt.timedelta(hours=fetched_h),
        ticker,
        dt.date(2026, 1, day),
        close,
        high if high is not None else close,
        close,
        close,
        volume,
    )


def landings(spark, rows):
    return spark.createDataFrame(rows, BAR_LANDINGS)


def test_first_valid_arrival_wins(spark):
    rows = [
        landing(1, "AA", 1, 10.0, fetched_h=0),
        landing(1, "AA", 1, 10.0, fetched_h=0),  # identical copy
        landing(2, "AA", 1, 11.0, fetched_h=5),  # later correction: ignored
        landing(3, "AA", 2, 2e12, fetched_h=0),  # overflow: rejected
        landing(4, "AA", 2, 12.0, fetched_h=1),  # first valid arrival of day 2
        landing(5, "AA", 3, float("nan"), fetched_h=0),  # NaN close is NULL, still valid
        landing(6, "aa", 1, 99.0, fetched_h=0),  # tickers are case-sensitive
        landing(8, "BB", 1, 7.0, fetched_h=3),
        landing(7, "BB", 1, 8.0, fetched_h=3),  # same time: lower landing_id wins
    ]
    out = {(r.ticker, r.date.day): r for r in prices.first_valid_arrivals(landings(spark, rows)).collect()}
    assert set(out) == {("AA", 1), ("AA", 2), ("AA", 3), ("aa", 1), ("BB", 1)}
    assert float(out[("AA", 1)].close) == 10.0 and out[("AA", 1)].landing_id == 1
    assert float(out[("AA", 2)].close) == 12.0 and out[("AA", 2)].landing_id == 4
    assert out[("AA", 3)].close is None
    assert out[("BB", 1)].landing_id == 7


def test_conform_flags_overflow_and_keeps_copies_once(spark):
    rows = [landing(1, "AA", 1, 10.0), landing(1, "AA", 1, 10.0), landing(3, "AA", 2, -1e12)]
    out = {r.landing_id: r for r in prices.conform_price_rows(landings(spark, rows)).collect()}
    assert len(out) == 2
    assert out[1].reject_reason is None and float(out[1].close) == 10.0
    assert out[3].reject_reason == "overflow" and out[3].close is None


def test_stored_close_is_never_replaced(spark):
    stored = prices.first_valid_arrivals(landings(spark, [landing(1, "AA", 1, 10.0)]))
    incoming = landings(spark, [landing(2, "AA", 1, 11.0, fetched_h=9), landing(3, "AA", 2, 5.0, fetched_h=9)])
    out = prices.bars_to_append(stored, incoming).collect()
    assert [(r.ticker, r.date.day) for r in out] == [("AA", 2)]


def test_store_rerun_adds_nothing(spark):
    store = Store(spark, scratch_dir(spark, "test-store"))
    df = landings(spark, [landing(1, "AA", 1, 10.0), landing(2, "AA", 2, 3e12), landing(3, "AA", 3, 11.0)])
    assert ingest_price_batch(store, df) == 2
    assert ingest_price_batch(store, df) == 0
    assert store.prices.read().count() == 2
    assert store.price_rejects.read().count() == 1


def article(title="Headline", source="Wire", url="https://example.test/a", published="2026-01-02T10:00:00Z", drop=()):
    a = {"source": {"id": None, "name": source}, "title": title, "url": url, "publishedAt": published}
    for k in drop:
        a.pop(k)
    return a


def response(i, ticker, payload, fetched_h=0, run=1):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return (i, run, ticker, dt.date(2026, 1, 1), T0 + dt.timedelta(hours=fetched_h), 200, body)


def responses(spark, rows):
    return spark.createDataFrame(rows, NEWS_RESPONSES)


def ok(*articles):
    return {"status": "ok", "totalResults": len(articles), "articles": list(articles)}


def sample_responses(spark):
    # Made-up provider responses for the test, covering each rejection reason.
    return responses(
        spark,
        [
            response(1, "AA", ok(article("Profit surges"), article("  Spaced title  "), article(None))),
            response(1, "AA", ok(article("Profit surges"), article("  Spaced title  "), article(None))),
            response(2, "AA", '{"status": "ok", "articles": [{"title": "cut'),
            response(3, "AA", {"status": "error", "code": "rateLimited"}),
            response(4, "AA", {"status": "ok"}),
            response(
                5,
                "AA",
                ok(
                    article("No title", drop=("title",)),
                    article("No source", drop=("source",)),
                    article("No url", drop=("url",)),
                    article("No time", drop=("publishedAt",)),
                    article("Bad time", published="02/01/2026 10:00"),
                    article("Offset time", published="2026-01-02T12:00:00.250+02:00", source=None, url=None),
                ),
                fetched_h=1,
            ),
            response(6, "BB", ok(article("Profit surges")), fetched_h=2),
            response(7, "AA", ok(article("Profit surges", published="2026-01-05T00:00:00Z")), fetched_h=3),
            response(8, "AA", ok(article("profit surges")), fetched_h=3),
        ],
    )


def test_reject_reasons(spark):
    got = {(r.response_id, r.position): r.reason for r in news.reject_bad_articles(sample_responses(spark)).collect()}
    assert got == {
        (1, 2): "null_title",
        (2, None): "unparsable",
        (3, None): "error_response",
        (4, None): "error_response",
        (5, 0): "missing_title",
        (5, 1): "missing_source",
        (5, 2): "missing_url",
        (5, 3): "missing_published",
        (5, 4): "bad_published",
    }


def test_flatten_counts_copies_once(spark):
    flat = news.flatten_news_articles(sample_responses(spark))
    assert flat.where("response_id = 1").count() == 3
    rejects = news.reject_bad_articles(sample_responses(spark)).where(F.col("position").isNotNull()).count()
    accepted = news.accepted_articles(sample_responses(spark)).dropDuplicates(["response_id", "position"]).count()
    assert rejects + accepted == flat.count()


def test_first_arrival_per_ticker_and_exact_title(spark):
    out = {(r.ticker, r.title): r for r in news.first_arrivals(sample_responses(spark)).collect()}
    assert set(out) == {
        ("AA", "Profit surges"),
        ("AA", "  Spaced title  "),
        ("AA", "Offset time"),
        ("BB", "Profit surges"),
        ("AA", "profit surges"),
    }
    assert out[("AA", "Profit surges")].response_id == 1
    offset = out[("AA", "Offset time")]
    assert offset.source is None and offset.url is None
    assert offset.published.replace(tzinfo=None) == dt.datetime(2026, 1, 2, 10, 0, 0, 250000)


def test_news_store_rerun_adds_nothing(spark):
    store = Store(spark, scratch_dir(spark, "test-news"))
    df = sample_responses(spark)
    assert ingest_news_batch(store, df) == 5
    assert ingest_news_batch(store, df) == 0
    assert store.news_rejects.read().count() == 9


def test_approx_distinct_headlines_normalises(spark):
    out = {r.ticker: r for r in news.approx_distinct_headlines(sample_responses(spark)).collect()}
    assert out["AA"].n_articles == 5
    assert out["AA"].n_distinct == 3
    assert not math.isnan(out["BB"].n_distinct)


def test_hot_key_keeps_one_row_and_every_other_key(spark):
    """One (ticker, date) delivered thousands of times, spread over all partitions."""
    hot = spark.range(6000).select(
        (F.col("id") + 10000).alias("landing_id"),
        F.lit(1).cast("long").alias("run_id"),
        # The last two copies tie on the earliest instant; the lower landing id wins.
        (F.lit(T0) + F.make_interval(secs=F.greatest(F.lit(5998) - F.col("id"), F.lit(0)))).alias("fetched_at"),
        F.lit("HOT").alias("ticker"),
        F.lit(dt.date(2026, 1, 5)).alias("date"),
        *[(F.lit(50.0) + F.col("id") % 7).alias(c) for c in ("open", "high", "low", "close")],
        F.lit(100.0).alias("volume"),
    )
    others = spark.createDataFrame(
        [
            landing(10 * (t * 20 + d) + copy, f"K{t}", d + 1, 10.0 + copy, fetched_h=copy)
            for t in range(10)
            for d in range(20)
            for copy in (0, 1)
        ],
        BAR_LANDINGS,
    )
    rows = hot.select(*BAR_LANDINGS.fieldNames()).unionByName(others).repartition(8)
    kept = prices.first_valid_arrivals(rows)
    expected = rows.groupBy("ticker", "date").agg(
        F.min(F.struct("fetched_at", "landing_id"))["landing_id"].alias("landing_id")
    )
    got = {(r.ticker, r.date, r.landing_id) for r in kept.select("ticker", "date", "landing_id").collect()}
    want = {(r.ticker, r.date, r.landing_id) for r in expected.collect()}
    assert kept.count() == 201
    assert got == want
    assert ("HOT", dt.date(2026, 1, 5), 15998) in got


def test_hot_headline_keeps_one_row_and_every_other_title(spark):
    """One (ticker, title) returned by thousands of responses, spread over all partitions."""
    # Made-up provider payload for the test.
    body = json.dumps(ok(article("Hot story", url="https://example.test/hot"), article("Once only")))
    hot = spark.range(5000).select(
        (F.col("id") + 10000).alias("response_id"),
        F.lit(1).cast("long").alias("run_id"),
        F.lit("HOT").alias("ticker"),
        F.lit(dt.date(2026, 1, 1)).alias("requested_from"),
        # The last two responses tie on the earliest instant; the lower response id wins.
        (F.lit(T0) + F.make_interval(secs=F.greatest(F.lit(4998) - F.col("id"), F.lit(0)))).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit(body).alias("payload"),
    )
    others = responses(
        spark, [response(i, f"K{i % 5}", ok(article(f"Story {i}")), fetched_h=i % 3) for i in range(100)]
    )
    rows = hot.unionByName(others).repartition(8)
    kept = news.first_arrivals(rows)
    got = {(r.ticker, r.title): r.response_id for r in kept.select("ticker", "title", "response_id").collect()}
    assert kept.count() == 102
    assert got[("HOT", "Hot story")] == 14998 and got[("HOT", "Once only")] == 14998
    assert all(got[(f"K{i % 5}", f"Story {i}")] == i for i in range(100))
