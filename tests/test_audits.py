"""Audits of the training set and of stored tables, with answers worked out by hand."""

import datetime as dt
import math

import pytest

from tickwise import FEATURES
from tickwise.operators import dataset, diagnostics, prices

SPLIT_ROWS = "ticker string, date date, " + ", ".join(f"{c} double" for c in FEATURES) + ", target int, split string"


def row(ticker, day, target, split, **features):
    return (ticker, dt.date(2024, 1, day), *(features.get(c, 1.0) for c in FEATURES), target, split)


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(
        [
            row("A", 1, 0, "train", volume_change=math.inf, daily_return=-math.inf),
            row("A", 2, 0, "train", sentiment_score=0.0),
            row("B", 2, 0, "train"),
            row("B", 3, 1, "train", volume_change=math.inf),
            row("B", 4, 1, "test", sentiment_score=0.0),
        ],
        SPLIT_ROWS,
    )


def test_class_weight_and_balance(training):
    assert tuple(dataset.class_weight(training).first()) == (3, 1, 3.0)
    balance = {(r.split, r.target): (r.n, r.share) for r in dataset.class_balance(training).collect()}
    assert balance == {("train", 0): (3, 0.75), ("train", 1): (1, 0.25), ("test", 1): (1, 1.0)}
    assert dataset.class_weight(training.where("target = 0")).first().scale_pos_weight is None


def test_infinite_cells_and_split_order(training):
    cells = {r.split: (r.n_inf_cells, r.n_inf_rows) for r in dataset.infinity_audit(training).collect()}
    assert cells == {"train": (3, 2), "test": (0, 0)}
    assert tuple(dataset.split_audit(training).first()) == (4, 1, dt.date(2024, 1, 3), dt.date(2024, 1, 4), True)


def test_zero_sentiment_share(training):
    assert tuple(dataset.sentiment_coverage(training).first()) == (2, 5, 40.0)
    assert dataset.sentiment_coverage(training.where("false")).first().pct_zero is None


def test_feature_matrix_keeps_the_order_of_features(spark):
    values = {c: float(i) for i, c in enumerate(FEATURES)}
    got = dataset.feature_matrix(spark.createDataFrame([row("A", 1, 1, "test", **values)], SPLIT_ROWS)).first()
    assert (got.features, got.label, got.split) == ([float(i) for i in range(10)], 1, "test")


def test_newest_bars_and_table_profile(spark, training):
    bars = spark.createDataFrame(
        [(t, dt.date(2024, 1, d), 1.0, 1.0, 1.0, 1.0, 1.0) for t, d in (("B", 3), ("A", 3), ("C", 2), ("A", 1))],
        "ticker string, date date, open double, high double, low double, close double, volume double",
    )
    assert [(r.ticker, r.date.day) for r in prices.ordered_slice(bars, 3).collect()] == [("A", 3), ("B", 3), ("C", 2)]
    assert [(r.ticker, r.date.day) for r in prices.ordered_slice(bars, 2, newest=False).collect()] == [("A", 1), ("C", 2)]
    news = spark.createDataFrame([], "ticker string, published timestamp")
    profile = {r.table_name: tuple(r)[1:3] for r in diagnostics.table_profile(bars, news, training).collect()}
    assert profile == {"prices": (4, 3), "news": (0, 0), "features": (5, 2)}


def test_bars_without_a_next_close_can_be_left_unlabelled(spark):
    closes = [1.0, 2.0, None, 1.0]
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 1, i + 1), 1.0, 1.0, 1.0, c, 1.0) for i, c in enumerate(closes)],
        "ticker string, date date, open double, high double, low double, close double, volume double",
    )
    scored = spark.createDataFrame([], "ticker string, title string, date date, signed_score double")

    def labels(**options):
        rows = dataset.feature_rows(bars, None, scored, **options)
        return [r.target for r in rows.orderBy("date").collect()]

    assert labels() == [1, 0, 0, 0]
    assert labels(known_outcomes_only=True) == [1, None, 0, None]
