"""Watermarks, fetch windows, incremental selection and article matching on hand-built rows."""

import datetime as dt

from tickwise.operators import universe

AS_OF = "2024-03-01T00:00:00Z"
BARS = "ticker string, date date, open double, high double, low double, close double, volume double"
NEWS = "ticker string, published timestamp, title string"
ARTICLES = "article_id long, published timestamp, title string, summary string, lang string"


def at(day, hour=12, month=2):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


def tickers(spark):
    return spark.createDataFrame([("A",), ("B",)], "ticker string")


def bars(spark, *days):
    return spark.createDataFrame([("A", dt.date(2024, 2, d), 1.0, 1.0, 1.0, 1.0, 1.0) for d in days], BARS)


def headlines(spark, *rows):
    return spark.createDataFrame([("A", when, title) for when, title in rows], NEWS)


def test_the_universe_has_clean_phrases_and_knows_weekend_traders(spark):
    rows = [("A", "stock", "  acme   motors "), ("B-USD", "crypto", "bcoin"), ("C", "stock", "  "), ("D", None, None)]
    table = spark.createDataFrame(rows, "ticker string, asset_class string, search_phrase string")
    assert sorted(map(tuple, universe.asset_universe(table).collect())) == [
        ("A", "stock", "acme motors", True, False),
        ("B-USD", "crypto", "bcoin", True, True),
        ("C", "stock", "", False, False),
        ("D", None, None, False, None),
    ]


def test_watermarks_are_the_newest_rows_and_null_without_any(spark):
    got = universe.high_watermark(tickers(spark), bars(spark, 3, 9, 5), headlines(spark, (at(4), "x"), (at(6), "y")))
    rows = {r.ticker: r for r in got.selectExpr("ticker", "last_date", "date_format(last_published, 'MM-dd HH') as p").collect()}
    assert (rows["A"].last_date, rows["A"].p) == (dt.date(2024, 2, 9), "02-06 12")
    assert (rows["B"].last_date, rows["B"].p) == (None, None)


def test_fetch_windows_follow_the_newest_row_or_backfill(spark):
    price = {r.ticker: (r.start_date, r.end_before) for r in universe.price_fetch_window(tickers(spark), bars(spark, 9), AS_OF).collect()}
    assert price == {
        "A": (dt.date(2024, 2, 10), dt.date(2024, 3, 1)),
        "B": (dt.date(2022, 3, 2), dt.date(2024, 3, 1)),
    }
    by_bars = {r.ticker: r.start_date for r in universe.news_fetch_window_by_bars(tickers(spark), bars(spark, 9), AS_OF).collect()}
    assert by_bars == {"A": dt.date(2024, 2, 10), "B": dt.date(2024, 1, 31)}
    for overlap, start in ((0, 7), (1, 6), (3, 4)):
        window = universe.news_fetch_window(tickers(spark), headlines(spark, (at(6, 23), "x")), AS_OF, overlap)
        assert {r.ticker: r.start_date for r in window.collect()} == {"A": dt.date(2024, 2, start), "B": dt.date(2024, 1, 31)}


def test_incremental_prices_start_inclusive_end_exclusive(spark):
    windows = spark.createDataFrame([("A", dt.date(2024, 2, 4), dt.date(2024, 2, 6))], "ticker string, start_date date, end_before date")
    assert sorted(r.date.day for r in universe.incremental_prices(bars(spark, 3, 4, 5, 6), windows).collect()) == [4, 5]


def test_overlap_brings_the_rest_of_the_newest_day(spark):
    stored = headlines(spark, (at(6, 9), "known"))
    available = headlines(
        spark, (at(6, 9), "known"), (at(6, 20), "later that day"), (at(7), "next day"), (at(5), "older"), (at(1, 0, 3), "at the end")
    )
    found = {}
    for overlap in (0, 1):
        windows = universe.news_fetch_window(tickers(spark), stored, AS_OF, overlap)
        found[overlap] = {r.title for r in universe.incremental_news(available, stored, windows, AS_OF).collect()}
    assert found == {0: {"next day"}, 1: {"next day", "later that day"}}


def test_articles_match_when_all_phrase_words_occur(spark):
    articles = spark.createDataFrame(
        [
            (1, at(5), "Acme opens", "new motors plant", "en"),  # words from title and summary
            (2, at(5), "Acme closes", None, "en"),  # a word is missing
            (3, at(5), "Acme motors", None, "de"),  # another language
            (4, at(3), "Acme motors", None, "en"),  # before the start date
            (5, None, "Acme motors", None, "en"),  # no time
            (6, at(5), "Motors of Acme and Birch", None, "EN"),  # two tickers
        ],
        ARTICLES,
    )
    phrases = spark.createDataFrame([("A", "acme motors"), ("B", "Birch"), ("C", "")], "ticker string, search_phrase string")
    starts = spark.createDataFrame([(t, dt.date(2024, 2, 4)) for t in "ABC"], "ticker string, start_date date")
    got = universe.match_news_to_tickers(articles, phrases, starts)
    assert sorted((r.ticker, r.article_id) for r in got.collect()) == [("A", 1), ("A", 6), ("B", 6)]
