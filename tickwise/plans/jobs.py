"""Scheduled jobs over a store folder: ingest, feature refresh and retraining.

A :class:`Store` is the folder of one deployment's stored tables.  Jobs read
landed data, append only what is new (so a rerun adds nothing), and write run
records.  The store folder must be shared storage on a cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import FEATURES
from tickwise.functions.columns import utc_date
from tickwise.functions.decision import direction, predicted_class
from tickwise.operators import dataset, model, news, prices, resume, sentiment, wide_bars
from tickwise.session import materialize
from tickwise.sources.store import BATCH_COLUMN, StoredTable
from tickwise.sources.tables import (
    FEATURE_ROWS,
    FEATURE_VERSIONS,
    INDICATOR_STATE,
    NEWS,
    NEWS_REJECTS,
    PRICE_REJECTS,
    PRICES,
    RUNS,
    TITLE_SCORES,
    WIDE_BAR_REJECTS,
)

EXPERIMENT = "next_day_direction"


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def _t(self, name, schema, keys) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, keys)

    @property
    def prices(self) -> StoredTable:
        return self._t("prices", PRICES, ("ticker", "date"))

    @property
    def news(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/news", NEWS, ("ticker", "title"), by_digest=True)

    @property
    def title_scores(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/title_scores", TITLE_SCORES, ("title", "scorer"), by_digest=True)

    @property
    def indicator_state(self) -> StoredTable:
        return self._t("indicator_state", INDICATOR_STATE, ("ticker",))

    @property
    def wide_bar_rejects(self) -> StoredTable:
        return self._t("wide_bar_rejects", WIDE_BAR_REJECTS, ("run_id", "ticker", "date"))

    @property
    def features(self) -> StoredTable:
        """The version in use: the last rebuild, or the first table when there was none."""
        last = None
        if self.feature_versions.exists():
            last = self.feature_versions.read().orderBy(F.col("version").desc()).first()
        return self._t(last["folder"] if last else "features", FEATURE_ROWS, ("ticker", "date"))

    @property
    def feature_versions(self) -> StoredTable:
        return self._t("feature_versions", FEATURE_VERSIONS, ("version",))

    def replace_features(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new version of the features table, then put it in use.

        A failure before the last step leaves the old version in use.  Folders of
        old versions stay, so running readers are not disturbed.
        """
        folder = f"features-{uuid.uuid4().hex[:12]}"
        self._t(folder, FEATURE_ROWS, ("ticker", "date")).append_all(rows)
        versions = self.feature_versions.create_if_absent()
        number = (versions.read().agg(F.max("version")).first()[0] or 0) + 1
        versions.append_all(self.spark.createDataFrame([(number, folder)], FEATURE_VERSIONS))

    @property
    def price_rejects(self) -> StoredTable:
        return self._t("price_rejects", PRICE_REJECTS, ("landing_id",))

    @property
    def news_rejects(self) -> StoredTable:
        return self._t("news_rejects", NEWS_REJECTS, ("response_id", "position"))

    @property
    def runs(self) -> StoredTable:
        return self._t("runs", RUNS, ("run_id",))

    def model_path(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"

    def create_if_absent(self) -> "Store":
        for t in (self.prices, self.news, self.features, self.price_rejects, self.news_rejects, self.runs):
            t.create_if_absent()
        return self


def ingest_price_batch(store: Store, landings: DataFrame, batch_id: int | None = None) -> int:
    """Quarantine overflow rows and append the first valid arrival of every new key.

    Returns the number of bars appended.  Replaying the same landings adds nothing.
    Without a ``batch_id`` each table numbers its own batches, since one may get
    rows when the other gets none.
    """
    rejects = (
        prices.type_landings(landings)
        .where(F.col("reject_reason").isNotNull())
        .select("landing_id", "run_id", "fetched_at", "ticker", "date", "reject_reason")
        .dropDuplicates(["landing_id"])
    )
    store.price_rejects.append_new(rejects, batch_id)
    # A batch's bars can only collide with stored bars of its own date range.
    low, high = landings.agg(F.min("date"), F.max("date")).first()
    if low is None:
        return 0
    return store.prices.append_new(prices.first_valid_arrivals(landings), batch_id, within=("date", low, high))


def ingest_news_batch(store: Store, responses: DataFrame, batch_id: int | None = None) -> int:
    """Quarantine rejected responses and articles and append every new (ticker, title).

    Payloads are parsed once; the narrow article rows are materialised and
    feed both the quarantine and the first-arrival rule.
    """
    rows = materialize(news.article_rows(responses))
    store.news_rejects.append_new(news.rejects_of(rows), batch_id)
    return store.news.append_new(news.first_arrivals_of(rows), batch_id)


def ingest_wide_bars(store: Store, deliveries: str) -> DataFrame:
    """Load wide deliveries, one folder ``run_id=<n>`` each, and return the bars added with their run.

    Bars too large to store go to a quarantine.  A delivery that is loaded again adds nothing.
    """
    lines = store.spark.read.schema("value string, run_id long").text(deliveries)
    typed = materialize(wide_bars.typed_wide_bars(lines))
    store.wide_bar_rejects.append_new(typed.where("reject_reason is not null"))
    table = store.prices.create_if_absent()
    added = materialize(table.absent(wide_bars.first_deliveries(typed)))
    table.append_new(added)
    return added.select("ticker", "date", *prices.PRICE_FIELDS, "run_id")


def score_new_titles(store: Store, headlines: DataFrame, scorer: str = sentiment.WORD_LIST_SCORER) -> DataFrame:
    """Score the titles that have no score by this scorer yet, keep the scores, and return them.

    ``n_tickers`` counts the given headlines with that title, which are unique by ticker and title.
    """
    table = store.title_scores.create_if_absent()
    titles = headlines.groupBy("title").agg(F.count("*").alias("n_tickers")).withColumn("scorer", F.lit(scorer))
    scored = materialize(sentiment.with_scores(table.absent(titles)))
    table.append_all(scored)
    return scored.select("title", "label", "score", "signed_score", "n_tickers")


def save_price_state(store: Store, state: DataFrame) -> int:
    return store.indicator_state.append_all(state)


def latest_price_state(store: Store) -> DataFrame:
    """The newest saved state of each ticker."""
    rows = store.indicator_state.create_if_absent().read(with_batch=True)
    newest = F.max_by(F.struct(*INDICATOR_STATE.fieldNames()), BATCH_COLUMN).alias("s")
    return rows.groupBy("ticker").agg(newest).select("s.*")


def extend_price_features(store: Store, bars: DataFrame) -> DataFrame:
    """Store the new ones of ``bars``, and return their price features; the next run resumes from there.

    Tickers whose new bars all follow their stored ones are extended from their saved state.  New tickers,
    and those with late bars, are computed from their whole history.
    """
    table = store.prices.create_if_absent()
    new = materialize(table.absent(bars))
    state = materialize(latest_price_state(store))
    firsts = new.groupBy("ticker").agg(F.min("date").alias("first_date"))
    resumed = materialize(firsts.join(state.select("ticker", "last_date"), "ticker").where("first_date > last_date").select("ticker"))
    values = prices.as_doubles(new)
    parts, next_states = [], []
    if not resumed.isEmpty():
        features, states = resume.extend_from_state(state, values.join(resumed, "ticker", "left_semi"))
        parts, next_states = [features.withColumn("resumed", F.lit(True))], [states]
    others = materialize(values.join(resumed, "ticker", "left_anti"))
    if not others.isEmpty() or not parts:
        stored = materialize(prices.as_doubles(table.read().join(others.select("ticker").distinct(), "ticker", "left_semi")))
        parts.append(resume.compute_in_full(stored, others).withColumn("resumed", F.lit(False)))
        next_states.append(resume.price_state(stored.unionByName(others)))
    out = materialize(reduce(DataFrame.unionByName, parts))
    save_price_state(store, reduce(DataFrame.unionByName, next_states))
    table.append_new(new)
    return out.select("ticker", "date", "resumed", *resume.PRICE_FEATURES)


def build_training_set(store: Store, known_outcomes_only: bool = False) -> DataFrame:
    """Fresh training set from the stored prices and news, checkpointed to cut lineage.

    ``known_outcomes_only`` leaves out bars whose next close is unknown.
    """
    rows = dataset.feature_rows(store.prices.read(), store.news.read(), known_outcomes_only=known_outcomes_only)
    clean = materialize(dataset.complete_rows(rows))
    return materialize(dataset.chrono_split(clean))


def append_features(store: Store, training: DataFrame) -> int:
    """Append rows whose (ticker, date) is not stored yet; stored rows are never updated."""
    return store.features.append_new(training.select("ticker", "date", *FEATURES, "target"))


def rebuild_features(store: Store, fresh: DataFrame) -> DataFrame:
    """Replace the stored feature rows by ``fresh``; returns the keys added, removed or changed."""
    fresh = materialize(fresh)
    touched = materialize(dataset.rebuild_changes(store.features.create_if_absent().read(), fresh))
    store.replace_features(fresh)
    return touched


def repair_affected_features(store: Store, bars: DataFrame, headlines: DataFrame) -> DataFrame:
    """Store new bars and headlines, and rebuild the stored features of their tickers only.

    Returns one row per such ticker with what was new and what changed.  The rows of all
    other tickers are carried over as they are.
    """
    new_bars = materialize(store.prices.create_if_absent().absent(bars))
    new_headlines = materialize(store.news.create_if_absent().absent(headlines))
    store.prices.append_new(new_bars)
    store.news.append_new(new_headlines)
    news = new_bars.select("ticker", "date", F.lit(1).alias("bar")).unionByName(
        new_headlines.select("ticker", utc_date(F.col("published")).alias("date"), F.lit(0).alias("bar"))
    )
    affected = materialize(
        news.groupBy("ticker").agg(
            F.sum("bar").alias("n_new_bars"), F.sum(1 - F.col("bar")).alias("n_new_headlines"), F.min("date").alias("first_date")
        )
    )
    theirs = lambda rows: rows.join(affected.select("ticker"), "ticker", "left_semi")
    fresh = materialize(dataset.complete_rows(dataset.feature_rows(theirs(store.prices.read()), theirs(store.news.read()))))
    stored = store.features.create_if_absent().read()
    changes = materialize(dataset.rebuild_changes(theirs(stored), fresh).select("ticker", "action"))
    if not changes.isEmpty():
        others = stored.join(affected.select("ticker"), "ticker", "left_anti")
        store.replace_features(others.unionByName(fresh.select(*others.columns)))
    counts = changes.groupBy("ticker").agg(*(F.count_if(F.col("action") == a).alias(f"n_{a}") for a in ("added", "changed", "removed")))
    zero = F.lit(0).cast("long")
    return affected.join(counts, "ticker", "left").select(
        *affected.columns, *(F.coalesce(f"n_{a}", zero).alias(f"n_{a}") for a in ("added", "changed", "removed"))
    )


def forecast_open_days(store: Store, n_estimators: int = model.N_ESTIMATORS) -> DataFrame:
    """Fit and evaluate on bars whose outcome is known, log the run, and score the test rows and the open bars."""
    rows = materialize(dataset.feature_rows(store.prices.read(), store.news.read(), known_outcomes_only=True))
    labelled = materialize(dataset.chrono_split(dataset.complete_rows(rows)))
    fitted, fit = model.fit_direction_model(labelled.where("split = 'train'"), n_estimators=n_estimators)
    log_run(store, fitted, fit, labelled)
    tested = model.p_up(fitted, labelled.where("split = 'test'"))
    forecast = model.p_up(fitted, dataset.open_rows(rows).withColumn("split", F.lit("open")), finite_only=False)
    return tested.unionByName(forecast).select("ticker", "date", "split", "target", "p_up", direction(F.col("p_up")).alias("direction"))


def walk_forward_evaluation(training: DataFrame, n_estimators: int = model.N_ESTIMATORS) -> DataFrame:
    """Fit a model at successive dates and test each on the rows up to the next; one row per fold.

    ``training`` has the complete feature rows.  Folds without test rows or positive train rows are left out.
    """
    cuts = dataset.fold_dates(training)
    rows = training.where(model.all_finite())
    folds = {}
    for k, start in enumerate(cuts, 1):
        test = rows.where(F.col("date") > F.lit(start))
        folds[k] = rows.where(F.col("date") <= F.lit(start)), test if k == len(cuts) else test.where(F.col("date") <= F.lit(cuts[k]))
    usable = {k: f for k, f in folds.items() if not f[1].isEmpty() and not f[0].where("target = 1").isEmpty()}
    fits = model.fit_direction_models({k: train for k, (train, _) in usable.items()}, n_estimators)
    out = training.sparkSession.createDataFrame([], FOLD_COLUMNS)
    for k, (fitted, fit) in fits.items():
        scored = model.p_up(fitted, usable[k][1]).withColumn("prediction", predicted_class(F.col("p_up")))
        facts = [F.lit(k).alias("fold"), F.lit(cuts[k - 1]).alias("train_end"), F.lit(fit.n_rows).cast("long").alias("n_train")]
        out = out.unionByName(
            model.classification_metrics(scored).select(*facts, F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1")
        )
    return out


FOLD_COLUMNS = "fold int, train_end date, n_train long, n_test long, accuracy double, precision double, recall double, f1 double"


def multi_horizon_forecast(
    store: Store, training: DataFrame, latest: DataFrame, horizons: tuple[int, ...] = (1, 7, 21), n_estimators: int = model.N_ESTIMATORS
) -> DataFrame:
    """Fit and save one model per horizon, and score each ticker's newest features with all of them.

    A horizon whose train rows have no positive label raises :class:`~tickwise.operators.model.TrainingError`.
    """
    labels = dataset.horizon_labels(prices.as_doubles(store.prices.read()), horizons)
    train = materialize(training.where("split = 'train'").drop("target").join(labels, ["ticker", "date"]))
    rows = {h: train.where(F.col(f"up_{h}").isNotNull()).withColumn("target", F.col(f"up_{h}")) for h in horizons}
    run_id, out = new_run_id(), []
    for h, (fitted, fit) in model.fit_direction_models(rows, n_estimators).items():
        saved = model.load_model(model.save_model(fitted, store.model_path(f"{run_id}/horizon={h}")))
        facts = [F.lit(h).alias("horizon"), "feature_date", F.lit(fit.n_rows).cast("long").alias("n_train")]
        out.append(model.p_up(saved, latest, finite_only=False).select("ticker", *facts, "p_up", direction(F.col("p_up")).alias("direction")))
    return reduce(DataFrame.unionByName, out)


def run_record(
    spark: SparkSession,
    run_id: str,
    fit: model.FitSummary,
    metrics_row,
    model_path: str,
) -> DataFrame:
    row = (
        run_id,
        EXPERIMENT,
        fit.n_trees,
        fit.max_depth,
        fit.learning_rate,
        float(metrics_row["accuracy"]) if metrics_row else 0.0,
        float(metrics_row["precision"]) if metrics_row else 0.0,
        float(metrics_row["recall"]) if metrics_row else 0.0,
        float(metrics_row["f1"]) if metrics_row else 0.0,
        model_path,
    )
    return spark.createDataFrame([row], RUNS)


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def log_run(store: Store, fitted, fit: model.FitSummary, training: DataFrame) -> DataFrame:
    """Save a fitted model, score the holdout and append the run record; returns the record."""
    run_id = new_run_id()
    path = model.save_model(fitted, store.model_path(run_id))
    holdout = model.predict_holdout(fitted, training)
    metrics_row = model.classification_metrics(holdout).first()
    store.runs.append_all(run_record(store.spark, run_id, fit, metrics_row, path))
    return store.runs.read().where(F.col("run_id") == run_id)


def train_and_log(store: Store, training: DataFrame, n_estimators: int = model.N_ESTIMATORS) -> DataFrame:
    """Fit on the train split, score the test split, save the model and append the run record."""
    fitted, fit = model.fit_direction_model(training.where(F.col("split") == "train"), n_estimators=n_estimators)
    return log_run(store, fitted, fit, training)


def retrain(store: Store, n_estimators: int = model.N_ESTIMATORS) -> DataFrame:
    """Weekly retraining: build and store features, fit, evaluate, log and save.

    Returns the run record with the split sizes.  Raises
    :class:`~tickwise.operators.model.TrainingError`, writing no run, when the
    train split is empty or has no positive label.
    """
    training = build_training_set(store)
    append_features(store, training)
    sizes = training.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    record = train_and_log(store, training, n_estimators)
    return record.withColumns(
        {
            "n_train": F.lit(int(sizes["n_train"])).cast("bigint"),
            "n_test": F.lit(int(sizes["n_test"])).cast("bigint"),
        }
    )


def latest_model_path(store: Store) -> str:
    """Model of the most recent run (run ids sort by their UTC start time)."""
    row = store.runs.read().orderBy(F.col("run_id").desc()).select("model_path").first()
    if row is None:
        raise model.TrainingError("no training run is recorded in this store")
    return row["model_path"]


def ingest_landed(store: Store, bar_source: tuple[str, str], news_source: tuple[str, str]) -> tuple[int, int]:
    """Stream what has landed since the last run: bars first, then headlines.

    Returns the numbers of bars and headlines appended.  Each source is a
    (landing folder, file-name pattern) pair; progress lives in checkpoints
    under the store.
    """
    from tickwise.streaming.ingest import stream_news, stream_prices

    spark = store.spark
    bars_before = store.prices.create_if_absent().read().count()
    stream_prices(spark, *bar_source, store, f"{store.root}/_streams/prices")
    new_bars = store.prices.read().count() - bars_before
    news_before = store.news.create_if_absent().read().count()
    stream_news(spark, *news_source, store, f"{store.root}/_streams/news")
    new_headlines = store.news.read().count() - news_before
    return new_bars, new_headlines


def weekly_refresh(
    store: Store,
    bar_source: tuple[str, str],
    news_source: tuple[str, str],
    n_estimators: int = model.N_ESTIMATORS,
) -> DataFrame:
    """The scheduled job: stream in new bars, then new headlines, then retrain.

    Each source is a (landing folder, file-name pattern) pair.  Streams resume from their checkpoints under the store, so a run only
    processes files landed since the previous one; with nothing new it appends
    nothing (and the retrain refits on unchanged data).
    """
    new_bars, new_headlines = ingest_landed(store, bar_source, news_source)
    record = retrain(store, n_estimators)
    return record.select(
        "run_id",
        F.lit(new_bars).cast("long").alias("new_bars"),
        F.lit(new_headlines).cast("long").alias("new_headlines"),
        "n_train",
        "n_test",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "model_path",
    )
