"""Cleaning, cutoff, split and metric rules on hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise import FEATURES
from tickwise.functions.columns import date_of
from tickwise.operators import dataset, sentiment, universe
from tickwise.operators.indicators import technical_features

FEATURE_ROWS = "ticker string, date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", target int"


def rows_on(spark, days, ticker="T"):
    rows = [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=d)) + tuple(1.0 for _ in FEATURES) + (d % 2,) for d in days]
    return spark.createDataFrame(rows, FEATURE_ROWS)


@pytest.mark.parametrize("n,train,test", [(10, 9, 1), (5, 5, 0), (1, 1, 0)])
def test_cutoff_and_split(spark, n, train, test):
    split = dataset.training_set(rows_on(spark, range(n)))
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    cut = dataset.split_cutoff(dataset.complete_rows(rows_on(spark, range(n)))).first()
    assert cut.n_dates == n and cut.n_train_dates == train


def test_no_dates_gives_no_cutoff(spark):
    empty = rows_on(spark, []).where("false")
    assert dataset.split_cutoff(empty).count() == 0
    assert [r.n_inf_cells for r in dataset.infinity_audit(dataset.training_set(empty)).collect()] == [0, 0]


def test_warm_up_drops_first_twenty_rows(spark):
    def closes(n):
        return [("T", dt.date(2024, 1, 1) + dt.timedelta(days=i), 11.0 + (i % 3), 9.0 - (i % 2), 10.0 + (i % 5) * 0.1, 100.0 + i)
                for i in range(n)]

    schema = "ticker string, date date, high double, low double, close double, volume double"
    for n, expected in ((20, 0), (21, 1)):
        bars = spark.createDataFrame(closes(n), schema).withColumn("sentiment_score", F.lit(0.0))
        feats = technical_features(bars, keep=("sentiment_score",), target=True)
        assert dataset.complete_rows(feats).count() == expected


def test_daily_sentiment_mean_counts_neutral(spark):
    scored = spark.createDataFrame(
        [("T", "a", dt.date(2024, 1, 1), 0.75), ("T", "b", dt.date(2024, 1, 1), -0.625), ("T", "c", dt.date(2024, 1, 1), 0.0)],
        "ticker string, title string, date date, signed_score double",
    )
    assert sentiment.daily_sentiment(scored).first().sentiment_score == pytest.approx(0.041667, abs=1e-6)


def test_weekend_headline_is_lost(spark):
    bars = spark.createDataFrame([("T", dt.date(2024, 1, 8))], "ticker string, date date")
    daily = spark.createDataFrame([("T", dt.date(2024, 1, 6), 0.5)], "ticker string, date date, sentiment_score double")
    out = sentiment.join_sentiment(bars, daily).collect()
    assert len(out) == 1 and out[0].sentiment_score == 0.0


def test_fetch_windows_without_history(spark):
    tickers = spark.createDataFrame([("NEW0",)], "ticker string")
    bars = spark.createDataFrame([], "ticker string, date date")
    news_rows = spark.createDataFrame([], "ticker string, published timestamp")
    p = universe.price_fetch_window(tickers, bars, "2024-03-01T00:00:00Z").first()
    n = universe.news_fetch_window(tickers, news_rows, "2024-03-01T00:00:00Z").first()
    assert p.start_date == dt.date(2022, 3, 2) and n.start_date == dt.date(2024, 1, 31)


def test_drift_boundary_keeps_time_of_day(spark):
    from tickwise.operators.diagnostics import drift_split

    rows = rows_on(spark, [30, 31])  # 2024-01-31 and 2024-02-01
    out = {r.date: r.period for r in drift_split(rows, "2024-03-01T12:00:00Z").collect()}
    assert out == {dt.date(2024, 1, 31): "reference", dt.date(2024, 2, 1): "current"}


def test_date_of_is_utc(spark):
    assert spark.range(1).select(date_of("2024-03-01T23:30:00-05:00").alias("d")).first().d == dt.date(2024, 3, 2)
