"""Diagnostics over stored tables: drift windows and profiles, table profiles
and approximate distribution summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise import DRIFT_FEATURES
from tickwise.functions.columns import instant, is_finite, is_infinite, midnight_utc, utc_date
from tickwise.operators.indicators import with_changes
from tickwise.session import materialize

DRIFT_WINDOW_DAYS = 30
#: Stands in for an empty bin's share, so that the stability index stays finite.
LEAST_SHARE = 0.0001


def drift_split(stored_features: DataFrame, as_of: str, days: int = DRIFT_WINDOW_DAYS) -> DataFrame:
    """Tag stored feature rows "current" (date at midnight UTC >= as_of - days) or "reference"."""
    cutoff = instant(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    period = F.when(midnight_utc(F.col("date")) >= cutoff, "current").otherwise("reference")
    return stored_features.select("ticker", "date", *DRIFT_FEATURES, period.alias("period"))


def _unpivoted(drift: DataFrame) -> DataFrame:
    """The nine drift features as (period, feature, value) rows."""
    return drift.select(
        "period",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in DRIFT_FEATURES])
        ).alias("_kv"),
    ).select("period", "_kv.feature", "_kv.value")


def drift_statistics(drift: DataFrame) -> DataFrame:
    """How far each drift feature's current window has moved from the reference window.

    ``psi`` is the population stability index over bins cut at the reference
    deciles, ``ks`` the two-sample Kolmogorov-Smirnov distance.  Only finite values
    count; both are NULL when a window has none.  Always one row per feature.

    Distinct values are ranged over partitions by (feature, value).  Running counts
    are taken within a partition and lifted by the totals of those before it, so no
    feature has to fit in one task.
    """
    values = _unpivoted(drift).where(is_finite(F.col("value")))
    counts = values.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == "current").alias("c"), F.count_if(F.col("period") == "reference").alias("r")
    )
    placed = materialize(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    parts = placed.groupBy("feature", "part").agg(F.sum("c").alias("part_c"), F.sum("r").alias("part_r"))
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    lifts = parts.select(
        "feature",
        "part",
        *(F.coalesce(F.sum(f"part_{x}").over(earlier), F.lit(0)).alias(f"before_{x}") for x in "cr"),
        *(F.sum(f"part_{x}").over(whole).alias(f"n_{x}") for x in "cr"),
    )
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        placed.select("feature", "part", "r", *(F.sum(x).over(upto).alias(f"in_{x}") for x in "cr"))
        .join(lifts, ["feature", "part"])
        .where("n_c > 0 and n_r > 0")
        .select("feature", "r", "n_c", "n_r", *((F.col(f"in_{x}") + F.col(f"before_{x}")).alias(f"upto_{x}") for x in "cr"))
    )
    distance = running.groupBy("feature").agg(F.max(F.abs(F.expr("upto_c / n_c - upto_r / n_r"))).alias("ks"))
    # A bin ends at each value that holds a decile's rank, and the last one at the end of both windows.
    is_cut = F.expr("exists(sequence(1, 9), k -> (k * n_r + 9) div 10 between upto_r - r + 1 and upto_r)")
    ends = running.where(is_cut).select("feature", "n_c", "n_r", "upto_c", "upto_r")
    totals = lifts.groupBy("feature").agg(F.max("n_c").alias("n_c"), F.max("n_r").alias("n_r"))
    last = totals.where("n_c > 0 and n_r > 0").select("feature", "n_c", "n_r", F.col("n_c").alias("upto_c"), F.col("n_r").alias("upto_r"))
    by_end = Window.partitionBy("feature").orderBy("upto_r", "upto_c")

    def share(x: str):
        n = F.col(f"upto_{x}") - F.lag(f"upto_{x}", 1, 0).over(by_end)
        return F.when(n > 0, n / F.col(f"n_{x}")).otherwise(F.lit(LEAST_SHARE))

    shares = ends.unionByName(last).select("feature", share("c").alias("c"), share("r").alias("r"))
    index = shares.groupBy("feature").agg(F.sum(F.expr("(c - r) * ln(c / r)")).alias("psi"))
    features = drift.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"))
    return (
        features.join(totals, "feature", "left")
        .join(index, "feature", "left")
        .join(distance, "feature", "left")
        .select(
            "feature",
            F.coalesce("n_c", F.lit(0)).cast("long").alias("n_current"),
            F.coalesce("n_r", F.lit(0)).cast("long").alias("n_reference"),
            "psi",
            "ks",
        )
    )


def drift_feature_profile(drift: DataFrame) -> DataFrame:
    """Per period and drift feature: finite count, infinite count, mean, stddev, min, max.

    The nine features are unpivoted into (period, feature, value) rows so a
    single grouped aggregate computes every summary.
    """
    long = _unpivoted(drift)
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    return long.groupBy("period", "feature").agg(
        F.count(finite_value).alias("n"),
        F.count_if(is_infinite(F.col("value"))).alias("n_inf"),
        F.avg(finite_value).alias("mean"),
        F.stddev_samp(finite_value).alias("stddev"),
        F.min(finite_value).alias("min"),
        F.max(finite_value).alias("max"),
    )


def table_profile(prices: DataFrame, news: DataFrame, features: DataFrame) -> DataFrame:
    """Rows, distinct tickers and date span of the stored prices, news and features tables."""

    def profile(name: str, df: DataFrame, day) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct("ticker").alias("n_tickers"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )

    return (
        profile("prices", prices, F.col("date"))
        .unionByName(profile("news", news, utc_date(F.col("published"))))
        .unionByName(profile("features", features, F.col("date")))
    )


def approx_return_quantiles(bars: DataFrame, universe: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of finite daily returns per asset class and year.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (relative
    rank error 1 / accuracy), so partial sketches combine map-side.
    """
    returns = with_changes(bars.select("ticker", "date", "close"), {"daily_return": "close"})
    vals = returns.where(is_finite(F.col("daily_return"))).join(
        universe.select("ticker", "asset_class"), "ticker"
    )
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    agg = vals.groupBy("asset_class", F.year("date").alias("year")).agg(
        F.count("*").alias("n"), q.alias("_q")
    )
    return agg.select(
        "asset_class",
        "year",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


REFERENCE_MONDAY = "1970-01-05"


def _weekdays_through(d) -> F.Column:
    """Weekdays from the reference Monday through d (a running count, also before it)."""
    m = F.datediff(d, F.lit(REFERENCE_MONDAY).cast("date"))
    return F.lit(5) * F.floor(m / 7) + F.least(F.pmod(m, F.lit(7)) + 1, F.lit(5))


def missing_bar_days(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker with stored bars: expected trading days without a bar, and the longest hole.

    Expected days lie between the first and last stored bar: every day for
    assets that trade on weekends, Monday to Friday otherwise (exchange
    holidays are not known, so they count as missing for stocks).  The gap is
    the largest number of calendar days between two consecutive stored bars,
    minus one.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("ticker").orderBy("date")
    gaps = bars.select("ticker", "date").withColumn(
        "_gap", F.datediff("date", F.lag("date").over(w)) - 1
    )
    weekday = F.dayofweek("date").between(2, 6)
    per_ticker = gaps.join(universe.select("ticker", "trades_weekends"), "ticker").groupBy(
        "ticker", "trades_weekends"
    ).agg(
        F.count("*").alias("n_bars"),
        F.count_if(F.col("trades_weekends") | weekday).alias("_on_expected"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap_days"),
    )
    expected = F.when(
        F.col("trades_weekends"), F.datediff("last_date", "first_date") + 1
    ).otherwise(_weekdays_through(F.col("last_date")) - _weekdays_through(F.date_sub("first_date", 1)))
    return per_ticker.select(
        "ticker",
        "first_date",
        "last_date",
        "n_bars",
        expected.cast("long").alias("expected_days"),
        (expected - F.col("_on_expected")).cast("long").alias("n_missing"),
        F.col("longest_gap_days").cast("int").alias("longest_gap_days"),
    )


def feature_target_correlation(train_set: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with the next-day label over finite train rows."""
    from tickwise import FEATURES

    train = train_set.where(F.col("split") == "train")
    long = train.select(
        F.col("target").cast("double").alias("target"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES])).alias(
            "_kv"
        ),
    ).select("_kv.feature", "_kv.value", "target")
    finite = long.where(is_finite(F.col("value")))
    return finite.groupBy("feature").agg(
        F.count("*").alias("n"), F.corr("value", "target").alias("correlation")
    )


def ticker_holdout_accuracy(scored: DataFrame) -> DataFrame:
    """Per ticker: test rows, share of up days, and accuracy of the predictions."""
    return scored.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.avg(F.col("target").cast("double")).alias("share_up"),
        F.avg((F.col("target") == F.col("prediction")).cast("double")).alias("accuracy"),
    )
