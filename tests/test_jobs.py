"""Scheduled jobs over a store: a rerun with nothing new appends nothing, and a
retrain that cannot fit writes no run."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tickwise.operators import news, prices
from tickwise.plans import jobs
from tickwise.session import scratch_dir
from tickwise.sources.tables import landed


@pytest.fixture(scope="module")
def landing(data_dir):
    """A landing folder holding copies of the smallest landed tables."""
    folder = tempfile.mkdtemp(prefix="tickwise-landing-")
    for name in ("bar_landings", "news_responses"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_weekly_refresh_rerun_adds_nothing(spark, landing):
    store = jobs.Store(spark, scratch_dir(spark, "weekly-test"))
    bars = (landing, "bar_landings.parquet")
    heads = (landing, "news_responses.parquet")
    first = jobs.weekly_refresh(store, bars, heads, n_estimators=3).first()
    n_prices, n_news, n_features = (store.prices.read().count(), store.news.read().count(), store.features.read().count())
    assert first.new_bars == prices.first_valid_arrivals(landed(spark, landing, "bar_landings")).count() == n_prices
    assert first.new_headlines == news.first_arrivals(landed(spark, landing, "news_responses")).count() == n_news
    second = jobs.weekly_refresh(store, bars, heads, n_estimators=3).first()
    assert (second.new_bars, second.new_headlines) == (0, 0)
    assert store.prices.read().count() == n_prices and store.news.read().count() == n_news
    assert store.features.read().count() == n_features
    assert store.runs.read().count() == 2
    assert jobs.latest_model_path(store) == second.model_path
