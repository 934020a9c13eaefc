"""Physical plan shape: the feature pass shuffles the stored bars once by
ticker, runs without Python, and scans read only the needed columns."""

import re

from pyspark.sql import functions as F

from tickwise.operators import dataset, prices
from tickwise.operators.indicators import technical_features
from tickwise.operators.prices import as_doubles
from tickwise.sources.tables import landed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_shuffle_once_by_ticker_after_ingest(spark, data_dir):
    bars = prices.first_valid_arrivals(landed(spark, f"{data_dir}/sf0.001", "bar_landings"))
    p = plan(technical_features(as_doubles(bars), target=True))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    # One exchange for the first-arrival rule on (ticker, date), one for the windows on ticker.
    assert len(exchanges) == 2, exchanges
    assert any(e.startswith("ticker#") and "date" not in e for e in exchanges)
    assert "Python" not in p and "ArrowEval" not in p


def test_first_arrival_is_limited_before_the_shuffle(spark, data_dir):
    bars = prices.first_valid_arrivals(landed(spark, f"{data_dir}/sf0.001", "bar_landings"))
    p = plan(bars)
    assert "WindowGroupLimit" in p


def test_feature_rows_join_sentiment_without_extra_exchange(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from tickwise.operators import news

    rows = dataset.feature_rows(
        prices.first_valid_arrivals(landed(spark, folder, "bar_landings")),
        news.first_arrivals(landed(spark, folder, "news_responses")),
    )
    p = plan(rows)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    # bars by (ticker, date), news by (ticker, title), daily sentiment by (ticker, date), windows by ticker
    assert len(exchanges) == 4, exchanges


def test_scan_prunes_columns(spark, data_dir):
    df = landed(spark, f"{data_dir}/sf0.001", "bar_landings").select("ticker", "date", "close")
    p = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert schema == "ticker:string,date:date,close:double"


def test_split_compares_with_a_scalar_cutoff(spark, data_dir):
    bars = prices.first_valid_arrivals(landed(spark, f"{data_dir}/sf0.001", "bar_landings"))
    features = technical_features(as_doubles(bars), target=True).withColumn("sentiment_score", F.lit(0.0))
    clean = dataset.complete_rows(features)
    df = dataset.chrono_split(clean)
    df.count()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
