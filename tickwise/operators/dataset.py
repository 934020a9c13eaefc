"""Training data: feature rows, cleaning, the global date cutoff and split audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import FEATURES
from tickwise.functions.columns import is_infinite
from tickwise.operators.indicators import technical_features
from tickwise.operators.prices import as_doubles
from tickwise.operators.sentiment import daily_sentiment, join_sentiment, score_headlines

TRAIN_SHARE = 0.8
FEATURE_ROW_COLUMNS = ("ticker", "date") + FEATURES + ("target",)


def feature_rows(
    bars: DataFrame, news: DataFrame, scored: DataFrame | None = None, known_outcomes_only: bool = False
) -> DataFrame:
    """Ten features and the next-day label for every stored bar.

    Daily sentiment is joined to the bars *before* the windows: both sides are
    then clustered on (ticker, date) by their own aggregations, so the join
    needs no extra exchange, and the windows shuffle the joined bars once by
    ticker.  The label is computed on the full series, before any cleaning.
    A bar without a next close is labelled 0, or NULL with ``known_outcomes_only``,
    which keeps it out of the training set.
    """
    scored = score_headlines(news) if scored is None else scored
    daily = daily_sentiment(scored)
    with_sent = join_sentiment(as_doubles(bars), daily)
    feats = technical_features(with_sent, keep=("sentiment_score",), target=True)
    if known_outcomes_only:
        following = F.lead("close").over(Window.partitionBy("ticker").orderBy("date"))
        feats = feats.withColumn("target", F.when(following.isNotNull(), F.col("target")))
    return feats.select(*FEATURE_ROW_COLUMNS)


def all_present(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(features: DataFrame) -> DataFrame:
    """Rows with all ten features and the label present; infinities are kept."""
    return features.where(all_present(FEATURES + ("target",))).select(*FEATURE_ROW_COLUMNS)


def open_rows(features: DataFrame) -> DataFrame:
    """Rows with all ten features whose outcome is not known yet."""
    return features.where(all_present(FEATURES) & F.col("target").isNull()).select(*FEATURE_ROW_COLUMNS)


def horizon_labels(bars: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """For each bar and horizon h, whether the close h bars later is strictly higher (``up_<h>``).

    It is NULL when that bar doesn't exist yet or has no close, and 0 when only the bar's own close is missing.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    later = {h: F.lead("close", h).over(by_date) for h in horizons}
    labels = [F.when(c.isNotNull(), F.when(c > F.col("close"), 1).otherwise(0)).alias(f"up_{h}") for h, c in later.items()]
    return bars.select("ticker", "date", *labels)


def fold_dates(clean: DataFrame, n_folds: int = 5) -> list:
    """The dates at 0-based indexes floor(k n / n_folds) of the sorted distinct clean dates, for k from 1."""
    dates = clean.select("date").distinct()
    ranked = dates.withColumns(
        {"_idx": F.row_number().over(Window.orderBy("date")) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy())}
    )
    cuts = ranked.where(F.array_contains(F.transform(F.sequence(F.lit(1), F.lit(n_folds - 1)), lambda k: F.floor(k * F.col("_n") / n_folds)), F.col("_idx").cast("long")))
    by_index = {r["_idx"]: (r["date"], r["_n"]) for r in cuts.collect()}
    n = next(iter(by_index.values()))[1] if by_index else 0
    return [by_index[k * n // n_folds][0] for k in range(1, n_folds)] if n else []


def split_cutoff(clean: DataFrame) -> DataFrame:
    """The date at 0-based index floor(0.8 n) of the sorted distinct clean dates.

    The distinct-date set is bounded by the calendar (one row per day of
    history), so ranking it in one partition is safe at any data volume.
    """
    dates = clean.select("date").distinct()
    ranked = dates.withColumn("_idx", F.row_number().over(Window.orderBy("date")) - 1).withColumn(
        "n_dates", F.count(F.lit(1)).over(Window.partitionBy())
    )
    k = F.floor(F.col("n_dates") * F.lit(TRAIN_SHARE)).cast("long")
    return ranked.where(F.col("_idx") == k).select(
        F.col("n_dates").cast("long").alias("n_dates"),
        k.alias("cutoff_index"),
        F.col("date").alias("cutoff_date"),
        (k + 1).alias("n_train_dates"),
    )


def chrono_split(clean: DataFrame) -> DataFrame:
    """Tag each clean row "train" (date <= cutoff) or "test"; one cutoff for all tickers.

    The cutoff is a scalar subquery: Spark computes it once and compares each
    row against the resulting value inside the same codegen stage.
    """
    cutoff = split_cutoff(clean).select("cutoff_date").scalar()
    return clean.withColumn("split", F.when(F.col("date") <= cutoff, "train").otherwise("test"))


def training_set(features: DataFrame) -> DataFrame:
    return chrono_split(complete_rows(features))


def class_weight(train_set: DataFrame) -> DataFrame:
    """Negatives over positives in the train split; NULL without positives."""
    train = train_set.where(F.col("split") == "train")
    agg = train.agg(
        F.count_if(F.col("target") == 0).alias("n_neg"), F.count_if(F.col("target") == 1).alias("n_pos")
    )
    return agg.select(
        "n_neg",
        "n_pos",
        F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")).alias("scale_pos_weight"),
    )


def class_balance(train_set: DataFrame) -> DataFrame:
    """Count and share of each label within each split."""
    counts = train_set.groupBy("split", "target").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def n_infinite(cols=FEATURES) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + is_infinite(F.col(c)).cast("int")
    return total


def infinity_audit(train_set: DataFrame) -> DataFrame:
    """Infinite feature cells and rows with one, for "train" and "test" (zeros when empty)."""
    inf = n_infinite()
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    agg = train_set.withColumn("_inf", inf).agg(
        F.coalesce(F.sum(F.when(is_train, F.col("_inf"))), F.lit(0)).cast("long").alias("train_cells"),
        F.count_if(is_train & (F.col("_inf") > 0)).alias("train_rows"),
        F.coalesce(F.sum(F.when(is_test, F.col("_inf"))), F.lit(0)).cast("long").alias("test_cells"),
        F.count_if(is_test & (F.col("_inf") > 0)).alias("test_rows"),
    )
    return agg.select(
        F.expr("stack(2, 'train', train_cells, train_rows, 'test', test_cells, test_rows)").alias(
            "split", "n_inf_cells", "n_inf_rows"
        )
    )


def infinite_feature_rows(train_set: DataFrame) -> DataFrame:
    """Clean rows holding an infinite feature, which model fitting drops."""
    return (
        train_set.withColumn("n_inf_cells", n_infinite().cast("int"))
        .where(F.col("n_inf_cells") > 0)
        .select("ticker", "date", "split", "n_inf_cells", "volume_change")
    )


def split_audit(train_set: DataFrame) -> DataFrame:
    """Split sizes and whether training ends strictly before testing starts."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    agg = train_set.agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.max(F.when(is_train, F.col("date"))).alias("train_max_date"),
        F.min(F.when(is_test, F.col("date"))).alias("test_min_date"),
    )
    return agg.withColumn("ordered", F.col("train_max_date") < F.col("test_min_date"))


def feature_matrix(train_set: DataFrame) -> DataFrame:
    """The ten features as an ordered array, with the label and split."""
    return train_set.select(
        "ticker",
        "date",
        F.array(*[F.col(c) for c in FEATURES]).alias("features"),
        F.col("target").alias("label"),
        "split",
    )


def sentiment_coverage(clean: DataFrame) -> DataFrame:
    """How many clean rows carry exactly zero sentiment."""
    agg = clean.agg(
        F.count_if(F.col("sentiment_score") == 0).alias("n_zero"), F.count("*").alias("n_total")
    )
    return agg.withColumn(
        "pct_zero", F.when(F.col("n_total") > 0, F.lit(100.0) * F.col("n_zero") / F.col("n_total"))
    )


RELATIVE_TOLERANCE = 1e-9


def differs(a: Column, b: Column, rel: float = RELATIVE_TOLERANCE) -> Column:
    """NULL-aware difference: NULL vs a value differs, equal infinities are equal."""
    return (
        F.when(a.isNull() & b.isNull(), F.lit(False))
        .when(a.isNull() | b.isNull(), F.lit(True))
        .when(a == b, F.lit(False))
        .when(is_infinite(a) | is_infinite(b), F.lit(True))
        .otherwise(F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    )


def _side_by_side(stored: DataFrame, fresh: DataFrame, how: str) -> DataFrame:
    """Stored (``s_``) and fresh (``f_``) values per key, with the number that differ."""
    cols = FEATURES + ("target",)
    s = stored.select("ticker", "date", F.lit(True).alias("in_stored"), *[F.col(c).alias(f"s_{c}") for c in cols])
    f = fresh.select("ticker", "date", F.lit(True).alias("in_fresh"), *[F.col(c).alias(f"f_{c}") for c in cols])
    flags = [differs(F.col(f"s_{c}").cast("double"), F.col(f"f_{c}").cast("double")).cast("int") for c in cols]
    n_changed = flags[0]
    for x in flags[1:]:
        n_changed = n_changed + x
    return s.join(f, ["ticker", "date"], how).withColumn("n_changed", n_changed.cast("int"))


def rebuild_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """What replacing the stored feature rows by the fresh ones does: keys added, removed or changed.

    Features and target are the fresh values, NULL for a removed key.
    """
    action = (
        F.when(F.col("in_stored").isNull(), "added")
        .when(F.col("in_fresh").isNull(), "removed")
        .when(F.col("n_changed") > 0, "changed")
    )
    return (
        _side_by_side(stored, fresh, "full")
        .withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select(
            "ticker",
            "date",
            "action",
            F.col("s_target").alias("stored_target"),
            *[F.col(f"f_{c}").alias(c) for c in FEATURES + ("target",)],
        )
    )


def stale_feature_rows(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored feature rows that a fresh rebuild would change (label, sentiment or any feature)."""
    return (
        _side_by_side(stored, fresh, "inner")
        .where(F.col("n_changed") > 0)
        .select(
            "ticker",
            "date",
            F.col("s_target").alias("stored_target"),
            F.col("f_target").alias("fresh_target"),
            F.col("s_sentiment_score").alias("stored_sentiment"),
            F.col("f_sentiment_score").alias("fresh_sentiment"),
            "n_changed",
        )
    )
