"""Stored rows survive new checkpoints and later batches; tables of part files stream like single files."""

import datetime as dt

from tickwise.operators import news
from tickwise.plans.jobs import Store, ingest_price_batch
from tickwise.session import scratch_dir
from tickwise.sources.tables import BAR_LANDINGS, NEWS_RESPONSES, files_digest
from tickwise.streaming.ingest import stream_prices

NOW = dt.datetime(2026, 1, 2, 23)


def bars(spark, *found):
    """Made-up bars of (landing_id, day, close)."""
    rows = [(i, 1, NOW, "ABCD", dt.date(2026, 1, day), close, close, close, close, 5.0) for i, day, close in found]
    return spark.createDataFrame(rows, BAR_LANDINGS)


def test_a_new_checkpoint_keeps_stored_bars_and_folders_are_streamed(spark):
    root = scratch_dir(spark, "new-checkpoint")
    store = Store(spark, f"{root}/store")
    for k, day in enumerate((5, 6)):
        bars(spark, (k, day, 1.0), (k + 10, day + 10, 1.0)).repartition(2).write.parquet(f"{root}/in{k}/bars.parquet")
        stream_prices(spark, f"{root}/in{k}", "bars.parquet", store, f"{root}/checkpoint{k}")
    assert store.prices.read().count() == 4


def test_each_batch_keeps_the_rejects_before_it(spark):
    store = Store(spark, scratch_dir(spark, "rejects"))
    for k in range(3):
        ingest_price_batch(store, bars(spark, (k, 5 + k, 1e13)))
    assert store.price_rejects.read().count() == 3


def test_text_after_the_object_and_short_iso_times(spark):
    # Made-up payloads.
    article = '{"title": "t%d", "source": {"name": "s"}, "url": "u", "publishedAt": "%s"}'
    times = ["2026-01-02T10:15:00+02", "2026-01-02T10:15Z", "2026-01-02"]
    body = '{"status": "ok", "articles": [' + ", ".join(article % x for x in enumerate(times)) + "]}"
    table = spark.createDataFrame(
        [(i, 1, "ABCD", NOW.date(), NOW, 200, p) for i, p in enumerate([body, body + " trailing", "[1]"])], NEWS_RESPONSES
    )
    parsed = {r["response_id"]: r["response_reason"] for r in news.parse_responses(table).collect()}
    assert parsed == {0: None, 1: "unparsable", 2: "unparsable"}
    assert sorted(r["title"] for r in news.first_arrivals(table).collect()) == ["t0", "t1"]


def test_files_digest_follows_the_files(spark, tmp_path):
    path = str(tmp_path / "bars.parquet")
    spark.range(3).write.parquet(path)
    first = files_digest(spark, str(tmp_path), "bars")
    assert files_digest(spark, str(tmp_path), "bars") == first
    spark.range(3).write.mode("append").parquet(path)
    assert files_digest(spark, str(tmp_path), "bars") != first
