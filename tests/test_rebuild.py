"""Replacing the stored features, and filling headlines from the untagged feed."""

import datetime as dt

from tickwise import FEATURES
from tickwise.operators import universe
from tickwise.plans import jobs
from tickwise.session import scratch_dir
from tickwise.sources.tables import FEATURE_ROWS


def features(spark, *rows):
    return spark.createDataFrame(
        [("A", dt.date(2024, 1, day), *(value for _ in FEATURES), target) for day, value, target in rows], FEATURE_ROWS
    )


def stored_days(store):
    return sorted((r.date.day, r.rsi, r.target) for r in store.features.read().collect())


def test_a_rebuild_replaces_the_stored_rows(spark):
    store = jobs.Store(spark, scratch_dir(spark, "rebuild"))
    jobs.append_features(store, features(spark, (1, 1.0, 0), (2, 1.0, 0), (3, 1.0, 0)))
    fresh = features(spark, (1, 1.0, 0), (2, 1.0, 1), (4, 2.0, 1))
    touched = {r.date.day: (r.action, r.stored_target, r.rsi, r.target) for r in jobs.rebuild_features(store, fresh).collect()}
    assert touched == {2: ("changed", 0, 1.0, 1), 3: ("removed", 0, None, None), 4: ("added", None, 2.0, 1)}
    assert stored_days(store) == [(1, 1.0, 0), (2, 1.0, 1), (4, 2.0, 1)]
    assert jobs.rebuild_features(store, fresh).count() == 0
    # Later appends go to the rebuilt table.
    assert jobs.append_features(store, features(spark, (4, 9.0, 0), (5, 3.0, 0))) == 1
    assert stored_days(store) == [(1, 1.0, 0), (2, 1.0, 1), (4, 2.0, 1), (5, 3.0, 0)]


def test_backfill_takes_the_earliest_article_of_each_missing_title(spark):
    def at(day):
        return dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc)

    articles = spark.createDataFrame(
        [
            (1, at(5), "Acme opens", None, "en", "late copy"),
            (3, at(4), "Acme opens", None, "en", "first, higher id"),
            (2, at(4), "Acme opens", None, "en", "first"),
            (4, at(4), "acme opens", None, "en", "another case"),
            (5, at(4), "Acme known", None, "en", "stored already"),
            (6, at(4), None, "Acme", "en", "no title"),
            (7, at(4), "Acme and Birch", None, "en", "two tickers"),
        ],
        "article_id long, published timestamp, title string, summary string, lang string, source string",
    ).selectExpr("*", "'u' as url")
    phrases = spark.createDataFrame([("A", "acme"), ("B", "birch"), ("C", None)], "ticker string, search_phrase string")
    stored = spark.createDataFrame([("A", "Acme known")], "ticker string, title string")
    got = universe.backfill_news(articles, phrases, stored).collect()
    assert sorted((r.ticker, r.article_id) for r in got) == [("A", 2), ("A", 4), ("A", 7), ("B", 7)]
