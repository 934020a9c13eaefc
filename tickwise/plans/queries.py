"""Named queries: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the landed tables as ``<name>.parquet``.  Stored tables
(prices, news, features) are derived from the landings with the ingest rules,
so every query's work grows with the landed data.  Parameters that a
scheduled run would pass (as-of time, the store cut for incremental runs) are
module constants here and plain arguments in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import DRIFT_FEATURES
from tickwise.operators import dataset, diagnostics, news, prices, sentiment, universe
from tickwise.operators.indicators import technical_features as _technical_features
from tickwise.operators.indicators import with_changes, with_emas, with_target
from tickwise.operators.prices import as_doubles
from tickwise.plans import jobs
from tickwise.session import materialize, scratch_dir
from tickwise.sources.store import BATCH_COLUMN, StoredTable
from tickwise.sources.tables import files_digest, landed
from tickwise.streaming import ingest as streams

# The run is "now" at this instant; stores hold what was fetched before STORE_CUT.
AS_OF = "2027-01-01T00:00:00Z"
STORE_CUT = "2026-07-01T00:00:00Z"


# --- shared building blocks ------------------------------------------------------


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "bar_landings")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "news_responses")


def _tickers(spark: SparkSession, folder: str) -> DataFrame:
    return landed(spark, folder, "tickers")


def stored_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prices.first_valid_arrivals(_landings(spark, folder))


def stored_news(spark: SparkSession, folder: str) -> DataFrame:
    return news.first_arrivals(_responses(spark, folder))


def _feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.feature_rows(stored_prices(spark, folder), stored_news(spark, folder))


def _split_once(features: DataFrame) -> DataFrame:
    """Training set from feature rows, computing the windows once.

    The cutoff and the split both read the clean rows, so those are
    materialised in the shared checkpoint folder first.
    """
    return dataset.chrono_split(materialize(dataset.complete_rows(features)))


def _training_set(spark: SparkSession, folder: str) -> DataFrame:
    return _split_once(_feature_rows(spark, folder))


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return as_doubles(stored_prices(spark, folder))


# --- ingest -----------------------------------------------------------------------


def conform_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return prices.conform_price_rows(_landings(spark, folder))


def _appended(table: StoredTable, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Store ``stored``, append the rows of ``fresh`` with new keys, and return those."""
    table.append_new(stored)
    batch = table.next_batch_id()
    table.append_new(fresh, batch)
    return table.read(with_batch=True).where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)


def append_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Store the bars landed before the store cut, append those with new keys landed after it, and return these."""
    before, after = prices.split_landings(_landings(spark, folder), STORE_CUT)
    table = _fresh_store(spark, "append-prices").prices
    return _appended(table, prices.first_valid_arrivals(before), prices.first_valid_arrivals(after))


def flatten_news_articles(spark: SparkSession, folder: str) -> DataFrame:
    return news.flatten_news_articles(_responses(spark, folder))


def reject_bad_articles(spark: SparkSession, folder: str) -> DataFrame:
    return news.reject_bad_articles(_responses(spark, folder))


def append_news(spark: SparkSession, folder: str) -> DataFrame:
    before, after = news.split_responses(_responses(spark, folder), STORE_CUT)
    table = _fresh_store(spark, "append-news").news
    return _appended(table, news.first_arrivals(before), news.first_arrivals(after))


def corrected_bar_audit(spark: SparkSession, folder: str) -> DataFrame:
    return prices.corrected_bar_audit(_landings(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return prices.late_arrivals(_landings(spark, folder))


def landing_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prices.landing_quality_summary(_landings(spark, folder))


def news_landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return news.news_landing_summary(_responses(spark, folder))


def approx_distinct_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return news.approx_distinct_headlines(_responses(spark, folder))


# --- universe and fetch windows -----------------------------------------------------


def asset_universe(spark: SparkSession, folder: str) -> DataFrame:
    return universe.asset_universe(_tickers(spark, folder))


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return universe.high_watermark(_tickers(spark, folder), stored_prices(spark, folder), stored_news(spark, folder))


def _stored_before_cut(spark: SparkSession, folder: str) -> DataFrame:
    before, _ = prices.split_landings(_landings(spark, folder), STORE_CUT)
    return prices.first_valid_arrivals(before)


def price_fetch_window(spark: SparkSession, folder: str) -> DataFrame:
    return universe.price_fetch_window(_tickers(spark, folder), _stored_before_cut(spark, folder), AS_OF)


def news_fetch_window(spark: SparkSession, folder: str) -> DataFrame:
    return universe.news_fetch_window_by_bars(_tickers(spark, folder), _stored_before_cut(spark, folder), AS_OF)


def _news_window_by_news(spark: SparkSession, folder: str) -> DataFrame:
    before, _ = news.split_responses(_responses(spark, folder), STORE_CUT)
    return universe.news_fetch_window(_tickers(spark, folder), news.first_arrivals(before), AS_OF)


def news_fetch_window_news_mark(spark: SparkSession, folder: str) -> DataFrame:
    return _news_window_by_news(spark, folder)


def incremental_prices(spark: SparkSession, folder: str) -> DataFrame:
    windows = price_fetch_window(spark, folder)
    return universe.incremental_prices(stored_prices(spark, folder), windows)


def incremental_news(spark: SparkSession, folder: str) -> DataFrame:
    """Store the headlines known at the store cut, append each ticker's new ones, and return these.

    Windows overlap the newest stored headline's day, so none published later that day is lost.
    """
    before, _ = news.split_responses(_responses(spark, folder), STORE_CUT)
    stored = materialize(news.first_arrivals(before))
    windows = materialize(universe.news_fetch_window(_tickers(spark, folder), stored, AS_OF, overlap_days=1))
    fresh = universe.incremental_news(stored_news(spark, folder), stored, windows, AS_OF)
    added = _appended(_fresh_store(spark, "incremental-news").news, stored, fresh)
    return added.join(windows.select("ticker", "start_date").distinct(), "ticker").select(
        "ticker", "published", "title", "source", "url", "start_date"
    )


def match_news_to_tickers(spark: SparkSession, folder: str) -> DataFrame:
    articles = landed(spark, folder, "wire_articles")
    uni = universe.asset_universe(_tickers(spark, folder))
    return universe.match_news_to_tickers(articles, uni, _news_window_by_news(spark, folder))


def backfill_news_from_wire(spark: SparkSession, folder: str) -> DataFrame:
    """Add to the stored headlines those that only the untagged feed has, and return these."""
    stored = materialize(stored_news(spark, folder))
    uni = universe.asset_universe(_tickers(spark, folder))
    found = materialize(universe.backfill_news(landed(spark, folder, "wire_articles"), uni, stored))
    table = _fresh_store(spark, "news-backfill").news
    table.append_new(stored)
    table.append_new(found.withColumns({"response_id": F.lit(None), "position": F.lit(None)}))
    return found


def freshness_report(spark: SparkSession, folder: str) -> DataFrame:
    return universe.freshness_report(
        _tickers(spark, folder), stored_prices(spark, folder), stored_news(spark, folder), AS_OF
    )


def short_history_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return universe.short_history_tickers(_tickers(spark, folder), stored_prices(spark, folder))


# --- indicators -----------------------------------------------------------------------


def technical_features(spark: SparkSession, folder: str) -> DataFrame:
    return _technical_features(_series(spark, folder))


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    s = _series(spark, folder).select("ticker", "date", "close")
    return with_changes(s, {"daily_return": "close"})


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "ma_7", "ma_21", "ma_ratio")


def volatility_7(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "daily_return", "volatility_7")


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    s = _series(spark, folder).select("ticker", "date", "volume")
    return with_changes(s, {"volume_change": "volume"})


def rsi(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "rsi")


def ema(spark: SparkSession, folder: str) -> DataFrame:
    s = _series(spark, folder).select("ticker", "date", "close")
    return with_emas(s, "close", {"ema_12": 12, "ema_26": 26})


def macd(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "macd")


def stochastic(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "stochastic")


def next_day_target(spark: SparkSession, folder: str) -> DataFrame:
    return with_target(_series(spark, folder).select("ticker", "date", "close"))


def recent_bars(spark: SparkSession, folder: str) -> DataFrame:
    return prices.recent_bars(stored_prices(spark, folder))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.approx_return_quantiles(_series(spark, folder), _tickers(spark, folder))


# --- sentiment -----------------------------------------------------------------------


def prepare_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.prepare_headlines(stored_news(spark, folder))


def score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.score_headlines(stored_news(spark, folder))


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.daily_sentiment(sentiment.score_headlines(stored_news(spark, folder)))


def join_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    daily = sentiment.daily_sentiment(sentiment.score_headlines(stored_news(spark, folder)))
    bars = stored_prices(spark, folder).select("ticker", "date")
    return sentiment.join_sentiment(bars, daily)


def orphan_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.orphan_headlines(stored_prices(spark, folder), stored_news(spark, folder))


# --- training data ----------------------------------------------------------------------


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.complete_rows(_feature_rows(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The split training set, whose rows are also appended to a stored features table."""
    training = _training_set(spark, folder)
    jobs.append_features(_fresh_store(spark, "training-set"), training)
    return training


def split_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.split_cutoff(complete_rows(spark, folder))


def chrono_split(spark: SparkSession, folder: str) -> DataFrame:
    return _training_set(spark, folder).select("ticker", "date", "split")


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.class_weight(_training_set(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.class_balance(_training_set(spark, folder))


def infinity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.infinity_audit(_training_set(spark, folder))


def infinite_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.infinite_feature_rows(_training_set(spark, folder))


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.split_audit(_training_set(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.feature_matrix(_training_set(spark, folder))


def sentiment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.sentiment_coverage(complete_rows(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.table_profile(
        stored_prices(spark, folder), stored_news(spark, folder), _training_set(spark, folder)
    )


def _stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature rows a run stores: every complete row of the whole history.

    Serving, drift and audits of stored rows do not need the train/test tag, so
    this skips the cutoff and the materialised copy the training set needs.
    """
    return dataset.complete_rows(_feature_rows(spark, folder))


def _features_before_and_after(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Complete feature rows from what was fetched before the store cut, and from everything.

    The landings are parsed and deduplicated once: the first arrival of a key is
    also its first before the cut, when it came before the cut at all.
    """
    bars = materialize(prices.first_valid_arrivals(_landings(spark, folder), keep_arrival=True))
    headlines = materialize(news.first_arrivals(_responses(spark, folder), keep_arrival=True))
    old_bars, _ = prices.split_landings(bars, STORE_CUT)
    old_headlines, _ = news.split_responses(headlines, STORE_CUT)
    return (
        dataset.complete_rows(dataset.feature_rows(old_bars, old_headlines)),
        dataset.complete_rows(dataset.feature_rows(bars, headlines)),
    )


def drift_split(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.drift_split(_stored_features(spark, folder), AS_OF)


def drift_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.drift_feature_profile(drift_split(spark, folder))


def drift_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Stability index and distribution distance of each drift feature, current against reference window."""
    return diagnostics.drift_statistics(drift_split(spark, folder))


def stale_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dataset.stale_feature_rows(*_features_before_and_after(spark, folder))


# --- serving with the stand-in classifier -------------------------------------------------


def missing_bar_days(spark: SparkSession, folder: str) -> DataFrame:
    uni = universe.asset_universe(_tickers(spark, folder))
    return diagnostics.missing_bar_days(uni, stored_prices(spark, folder))


def feature_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.feature_target_correlation(_training_set(spark, folder))


def scan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """All stored bars with prices and volume as DOUBLE (NaN already NULL)."""
    return _series(spark, folder)


def scan_news(spark: SparkSession, folder: str) -> DataFrame:
    """All stored headlines."""
    return stored_news(spark, folder).select("ticker", "published", "title", "source", "url")


def scan_drift_features(spark: SparkSession, folder: str) -> DataFrame:
    """The date and the nine drift features of every stored feature row."""
    return _stored_features(spark, folder).select("date", *DRIFT_FEATURES)


def ma_7(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "ma_7")


def ma_21(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "close", "ma_21")


def ma_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return technical_features(spark, folder).select("ticker", "date", "ma_7", "ma_21", "ma_ratio")


def ordered_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest stored bars of the whole table."""
    return prices.ordered_slice(stored_prices(spark, folder), 10)


def signed_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.score_headlines(stored_news(spark, folder)).select("ticker", "title", "label", "signed_score")


# --- stored tables written by the jobs ------------------------------------------------------


def _fresh_store(spark: SparkSession, name: str) -> jobs.Store:
    """A new, empty store; its tables are created by the first write to each."""
    return jobs.Store(spark, scratch_dir(spark, name))


def ingest_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landings into a new prices table (quarantining overflow rows) and read it back."""
    store = _fresh_store(spark, "prices-store")
    jobs.ingest_price_batch(store, _landings(spark, folder))
    return store.prices.read()


def ingest_news_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Load all responses into a new news table (quarantining rejects) and read it back."""
    store = _fresh_store(spark, "news-store")
    jobs.ingest_news_batch(store, _responses(spark, folder))
    return store.news.read()


def append_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh feature rows whose key is absent from the features stored before the store cut."""
    stored, fresh = _features_before_and_after(spark, folder)
    table = _fresh_store(spark, "append-features").features
    return _appended(table, stored, fresh).select(*dataset.FEATURE_ROW_COLUMNS)


def rebuild_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the features known at the store cut, replace them by a fresh build, and return what changed."""
    stored, fresh = _features_before_and_after(spark, folder)
    store = _fresh_store(spark, "rebuild-features")
    store.features.append_new(stored)
    return jobs.rebuild_features(store, fresh)


def _store_at_cut(spark: SparkSession, folder: str, name: str) -> tuple[jobs.Store, DataFrame, DataFrame]:
    """A store of the bars and headlines known at the store cut, and those that arrived since (repeats included)."""
    store = _fresh_store(spark, name)
    old_bars, bars = prices.split_landings(_landings(spark, folder), STORE_CUT)
    old_responses, responses = news.split_responses(_responses(spark, folder), STORE_CUT)
    store.prices.append_new(prices.first_valid_arrivals(old_bars))
    store.news.append_new(news.first_arrivals(old_responses))
    return store, prices.first_valid_arrivals(bars), news.first_arrivals(responses)


def score_new_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Score the titles known at the store cut, then only the unseen ones of the headlines added since."""
    store, _, headlines = _store_at_cut(spark, folder, "score-store")
    jobs.score_new_titles(store, store.news.read())
    return jobs.score_new_titles(store, store.news.absent(headlines))


def extend_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save each ticker's state at the store cut, and extend its price features by the bars landed since."""
    before, after = prices.split_landings(_landings(spark, folder), STORE_CUT)
    store = _fresh_store(spark, "extend-features")
    jobs.extend_price_features(store, prices.first_valid_arrivals(before))
    return jobs.extend_price_features(store, prices.first_valid_arrivals(after))


def repair_affected_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build features at the store cut, then repair those of the tickers with bars or headlines added since."""
    store, bars, headlines = _store_at_cut(spark, folder, "repair-features")
    store.features.append_new(dataset.complete_rows(dataset.feature_rows(store.prices.read(), store.news.read())))
    return jobs.repair_affected_features(store, bars, headlines)


# --- the direction model -------------------------------------------------------------------

# Saved model per (application, folder, state of its files): fitted by the first
# query that needs it, loaded from its saved folder by the others.
_SAVED_MODELS: dict[tuple[str, str, str],] = {}


def retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest everything into a new store, then run the weekly retraining job on it."""
    store = _fresh_store(spark, "retrain-store")
    jobs.ingest_price_batch(store, _landings(spark, folder))
    jobs.ingest_news_batch(store, _responses(spark, folder))
    return jobs.retrain(store)


def _full_store(spark: SparkSession, folder: str, name: str) -> jobs.Store:
    store = _fresh_store(spark, name)
    jobs.ingest_price_batch(store, _landings(spark, folder))
    jobs.ingest_news_batch(store, _responses(spark, folder))
    return store


def forecast_open_days(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the bars whose next close is unknown, by a model fitted and tested on all others."""
    return jobs.forecast_open_days(_full_store(spark, folder, "open-days"))


def walk_forward_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of models fitted at four successive dates, each on the period after it."""
    return jobs.walk_forward_evaluation(materialize(_stored_features(spark, folder)))


# --- streams ---------------------------------------------------------------------------------


def _stream_checkpoint(store: jobs.Store, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def stream_ingest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed bar files into a new store twice: the restart must add nothing."""
    store = _fresh_store(spark, "stream-prices")
    for _ in range(2):
        streams.stream_prices(spark, folder, "bar_landings.parquet", store, _stream_checkpoint(store, "prices"))
    return store.prices.read()


def stream_ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, "stream-news")
    for _ in range(2):
        streams.stream_news(spark, folder, "news_responses.parquet", store, _stream_checkpoint(store, "news"))
    return store.news.read()


def stream_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, "stream-sentiment")
    for _ in range(2):
        streams.stream_daily_sentiment(
            spark, folder, "news_responses.parquet", store, _stream_checkpoint(store, "sentiment")
        )
    return streams.daily_sentiment_view(store)


def stream_latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    store = _fresh_store(spark, "stream-latest")
    for _ in range(2):
        streams.stream_latest_bar(spark, folder, "bar_landings.parquet", store, _stream_checkpoint(store, "latest"))
    return streams.latest_bar_view(store)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bars, then headlines, into a new store twice; report what each run appended."""
    store = _fresh_store(spark, "incremental-store")
    rows = []
    for run in (1, 2):
        counts = jobs.ingest_landed(store, (folder, "bar_landings.parquet"), (folder, "news_responses.parquet"))
        rows.append((run, counts[0], counts[1]))
    return spark.createDataFrame(rows, "run int, new_bars bigint, new_headlines bigint")


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new bars, then new headlines, into a new store, then retrain on it."""
    store = _fresh_store(spark, "weekly-store")
    return jobs.weekly_refresh(store, (folder, "bar_landings.parquet"), (folder, "news_responses.parquet"))
