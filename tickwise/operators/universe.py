"""The ticker universe and what drives the next ingest: watermarks, fetch
windows, incremental selection and matching untagged news to tickers.

The universe is a dimension with one row per ticker.  It is joined to the
per-ticker aggregates (one row per ticker as well), so these joins are
dimension-sized; AQE turns them into broadcasts from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import date_of, instant, midnight_utc, utc_date
from tickwise.functions.text import search_tokens, squeeze_spaces
from tickwise.operators.prices import earliest

PRICE_BACKFILL_DAYS = 730
NEWS_BACKFILL_DAYS = 30


def asset_universe(tickers: DataFrame) -> DataFrame:
    """Tickers with asset class and the normalised search phrase that drives both ingests."""
    phrase = squeeze_spaces(F.col("search_phrase"))
    return tickers.select(
        "ticker",
        "asset_class",
        phrase.alias("search_phrase"),
        F.coalesce(F.length(phrase) > 0, F.lit(False)).alias("has_phrase"),
        (F.col("asset_class") == "crypto").alias("trades_weekends"),
    )


def bar_marks(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker").agg(F.max("date").alias("last_date"))


def news_marks(news: DataFrame) -> DataFrame:
    return news.groupBy("ticker").agg(F.max("published").alias("last_published"))


def high_watermark(tickers: DataFrame, bars: DataFrame, news: DataFrame) -> DataFrame:
    """Newest stored bar date and headline time per universe ticker (NULL when none)."""
    return (
        tickers.select("ticker")
        .join(bar_marks(bars), "ticker", "left")
        .join(news_marks(news), "ticker", "left")
        .select("ticker", "last_date", "last_published")
    )


def price_fetch_window(tickers: DataFrame, bars: DataFrame, as_of: str) -> DataFrame:
    """Next price request per ticker: day after the newest stored bar, else a two-year backfill."""
    marks = tickers.select("ticker").join(bar_marks(bars), "ticker", "left")
    end = date_of(as_of)
    return marks.select(
        "ticker",
        "last_date",
        F.coalesce(F.date_add("last_date", 1), F.date_sub(end, PRICE_BACKFILL_DAYS)).alias("start_date"),
        end.alias("end_before"),
    )


def news_fetch_window_by_bars(tickers: DataFrame, bars: DataFrame, as_of: str) -> DataFrame:
    """Next news request per ticker marked by the newest stored *bar*, else a 30-day backfill.

    Prices load first, so a ticker with bars never gets the backfill.
    """
    marks = tickers.select("ticker").join(bar_marks(bars), "ticker", "left")
    return marks.select(
        "ticker",
        "last_date",
        F.coalesce(F.date_add("last_date", 1), F.date_sub(date_of(as_of), NEWS_BACKFILL_DAYS)).alias("start_date"),
    )


def news_fetch_window(tickers: DataFrame, news: DataFrame, as_of: str, overlap_days: int = 0) -> DataFrame:
    """Next news request per ticker marked by the newest stored headline, else a 30-day backfill.

    The start is the UTC day after that headline, so the rest of its day is
    skipped.  ``overlap_days`` moves it back, for headlines published later that day.
    """
    marks = tickers.select("ticker").join(news_marks(news), "ticker", "left")
    return marks.select(
        "ticker",
        "last_published",
        F.coalesce(
            F.date_add(utc_date(F.col("last_published")), 1 - overlap_days), F.date_sub(date_of(as_of), NEWS_BACKFILL_DAYS)
        ).alias("start_date"),
    )


def incremental_prices(available: DataFrame, windows: DataFrame) -> DataFrame:
    """Available bars of each ticker from its start date up to (not including) its end date."""
    w = windows.select("ticker", "start_date", "end_before")
    return (
        available.join(w, "ticker")
        .where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.col("end_before")))
        .select("ticker", "date", "open", "high", "low", "close", "volume")
    )


def incremental_news(available: DataFrame, stored: DataFrame, windows: DataFrame, as_of: str) -> DataFrame:
    """Available headlines not stored yet, from each ticker's start date up to (not including) ``as_of``."""
    starts = windows.select("ticker", "start_date").distinct()
    return (
        available.join(starts, "ticker")
        .where((F.col("published") >= midnight_utc(F.col("start_date"))) & (F.col("published") < instant(as_of)))
        .drop("start_date")
        .join(stored.select("ticker", "title"), ["ticker", "title"], "left_anti")
        .select(*available.columns)
    )


def match_news_to_tickers(articles: DataFrame, universe: DataFrame, start_dates: DataFrame) -> DataFrame:
    """English feed articles published from each ticker's start date on that contain its search phrase."""
    matched = matching_articles(articles, universe.join(start_dates.select("ticker", "start_date"), "ticker"))
    return matched.where(utc_date(F.col("published")) >= F.col("start_date")).select(
        "ticker", "article_id", "published", "title"
    )


def backfill_news(articles: DataFrame, universe: DataFrame, stored: DataFrame) -> DataFrame:
    """Headlines that the feed has for a ticker and the store lacks: the earliest article of each exact title."""
    phrases = universe.withColumn("start_date", F.lit(None).cast("date"))
    matched = matching_articles(articles, phrases).where(F.col("title").isNotNull())
    new = matched.join(stored.select("ticker", "title"), ["ticker", "title"], "left_anti")
    return earliest(new, ("ticker", "title"), ("published", "article_id")).select(
        "ticker", "published", "title", "source", "url", "article_id"
    )


def matching_articles(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """Assign English feed articles to every ticker whose search phrase they contain.

    Returns the articles' columns with the ticker and its ``start_date``.

    A match needs every phrase token among the article's title and summary
    tokens.  Instead of pairing every article with every ticker, each phrase is
    indexed by its rarest token (fewest articles carrying it).  Article ids are
    joined to phrases on that one anchor token; only for those candidates is the
    text fetched and checked for the remaining tokens.  The result is exact; the
    candidate count is bounded by the anchor's posting list, not by articles x tickers.
    """
    english = articles.where(
        (F.lower(F.trim(F.col("lang"))) == "en") & F.col("published").isNotNull()
    ).select(
        "*",
        search_tokens(F.concat_ws(" ", F.col("title"), F.col("summary"))).alias("tokens"),
    )
    phrases = (
        universe.select("ticker", "start_date", search_tokens(F.col("search_phrase")).alias("phrase_tokens"))
        .where(F.size("phrase_tokens") > 0)
    )
    phrase_vocab = phrases.select(F.explode("phrase_tokens").alias("token")).distinct()
    postings = english.select("article_id", F.explode("tokens").alias("token"))
    doc_freq = postings.join(phrase_vocab, "token", "left_semi").groupBy("token").agg(
        F.count("*").alias("df")
    )
    anchors = (
        phrases.select("ticker", "phrase_tokens", F.explode("phrase_tokens").alias("token"))
        .join(doc_freq, "token")
        .groupBy("ticker")
        .agg(F.min(F.struct("df", "token")).alias("_a"), F.first("phrase_tokens").alias("phrase_tokens"))
        .select("ticker", "phrase_tokens", F.col("_a.token").alias("anchor"))
        .join(phrases.select("ticker", "start_date"), "ticker")
    )
    candidates = (
        postings.withColumnRenamed("token", "anchor")
        .join(anchors, "anchor")
        .select(F.col("article_id").alias("_id"), "ticker", "phrase_tokens", "start_date")
        .distinct()
    )
    return (
        english.join(candidates, F.col("article_id").eqNullSafe(F.col("_id")))
        .where(F.forall("phrase_tokens", lambda t: F.array_contains(F.col("tokens"), t)))
        .select("ticker", "start_date", *articles.columns)
    )


def freshness_report(tickers: DataFrame, bars: DataFrame, news: DataFrame, as_of: str) -> DataFrame:
    """Per ticker: stored counts, newest bar and headline, and days since the newest bar."""
    b = bars.groupBy("ticker").agg(F.count("*").alias("n_bars"), F.max("date").alias("last_date"))
    n = news.groupBy("ticker").agg(F.count("*").alias("n_headlines"), F.max("published").alias("last_published"))
    out = tickers.select("ticker").join(b, "ticker", "left").join(n, "ticker", "left")
    days = F.datediff(date_of(as_of), F.col("last_date"))
    return out.select(
        "ticker",
        F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"),
        F.coalesce("n_headlines", F.lit(0)).cast("long").alias("n_headlines"),
        "last_date",
        "last_published",
        days.cast("int").alias("days_since_bar"),
        F.coalesce(days > 7, F.lit(True)).alias("stale"),
    )


def short_history_tickers(tickers: DataFrame, bars: DataFrame, warmup: int = 21) -> DataFrame:
    """Universe tickers with fewer stored bars than the warm-up needs for one training row."""
    b = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    out = tickers.select("ticker", "listed_on").join(b, "ticker", "left")
    n = F.coalesce("n_bars", F.lit(0)).cast("long")
    return out.where(n < warmup).select("ticker", n.alias("n_bars"), "first_date", "last_date", "listed_on")
