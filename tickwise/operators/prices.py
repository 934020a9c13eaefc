"""Price-bar ingest: typing, quarantine and first-valid-arrival deduplication.

Landed bars may repeat (same landing_id), be corrected or re-delivered in later
runs, carry NaN or NULL prices, or hold values too large for DECIMAL(18,6).
The stored ``prices`` table keeps one row per (ticker, date): the earliest
valid arrival by (fetched_at, landing_id).  Later arrivals never replace it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.calendar import due_run
from tickwise.functions.columns import instant, null_if_nan
from tickwise.sources.tables import PRICE_DECIMAL

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
BAR_KEY = ("ticker", "date")
# Largest magnitude a DECIMAL(18,6) column can hold is just below 10^12.
DECIMAL_LIMIT = 1e12
ARRIVAL_ORDER = ("fetched_at", "landing_id")
STORED_COLUMNS = ("ticker", "date") + PRICE_FIELDS + ("landing_id",)


def _overflow(df: DataFrame) -> Column:
    checks = [F.coalesce(F.abs(null_if_nan(c)) >= DECIMAL_LIMIT, F.lit(False)) for c in PRICE_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def type_landings(landings: DataFrame) -> DataFrame:
    """Type every landed row to the stored schema and attach a reject reason.

    NaN becomes NULL; a row with any value of magnitude 10^12 or more is an
    "overflow" reject and keeps no typed values.  Copies are not removed here.
    """
    bad = _overflow(landings)
    typed = [
        F.when(~bad, null_if_nan(c).try_cast(PRICE_DECIMAL)).otherwise(F.lit(None).cast(PRICE_DECIMAL)).alias(c)
        for c in PRICE_FIELDS
    ]
    return landings.select(
        "landing_id",
        "run_id",
        "fetched_at",
        "ticker",
        "date",
        *typed,
        F.when(bad, F.lit("overflow")).alias("reject_reason"),
    )


def conform_price_rows(landings: DataFrame) -> DataFrame:
    """One typed row per distinct landing_id, with its reject reason (NULL when storable)."""
    return type_landings(landings).dropDuplicates(["landing_id"])


def earliest(df: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    A row_number filter of 1 lets Spark insert a partial group limit before the
    shuffle, so repeated deliveries of a hot key are cut map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_arrival_rank", F.row_number().over(w)).where("_arrival_rank = 1").drop("_arrival_rank")


def valid_typed(landings: DataFrame) -> DataFrame:
    return type_landings(landings).where(F.col("reject_reason").isNull())


def first_valid_arrivals(landings: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The stored bars: the earliest valid arrival of every (ticker, date)."""
    kept = earliest(valid_typed(landings), BAR_KEY, ARRIVAL_ORDER)
    cols = list(STORED_COLUMNS) + (["run_id", "fetched_at"] if keep_arrival else [])
    return kept.select(*cols)


def bars_to_append(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bars of an incoming batch whose key is not stored yet: first valid incoming arrival."""
    fresh = first_valid_arrivals(incoming)
    return fresh.join(stored.select(*BAR_KEY), list(BAR_KEY), "left_anti").select(*fresh.columns)


def split_landings(landings: DataFrame, at: str) -> tuple[DataFrame, DataFrame]:
    """Landings fetched before ``at`` and at or after it."""
    cut = instant(at)
    return landings.where(F.col("fetched_at") < cut), landings.where(F.col("fetched_at") >= cut)


def as_doubles(bars: DataFrame) -> DataFrame:
    """Stored bars with their decimal values as DOUBLE, for computation."""
    return bars.select(
        "ticker", "date", *[F.col(c).cast("double").alias(c) for c in PRICE_FIELDS if c in bars.columns]
    )


def corrected_bar_audit(landings: DataFrame) -> DataFrame:
    """Keys whose later valid landings disagree with the stored first arrival.

    One aggregate per key: the kept (earliest) and last tuples come from
    min/max over (fetched_at, landing_id) structs, and disagreement is detected
    by counting distinct value tuples, so no per-key list is collected.
    """
    valid = valid_typed(landings).select(
        "ticker", "date", "landing_id", "fetched_at", *PRICE_FIELDS
    ).dropDuplicates(["landing_id"])
    vals = F.struct(*[F.col(c) for c in PRICE_FIELDS])
    by_arrival = F.struct("fetched_at", "landing_id", vals.alias("v"))
    close = F.col("close").cast("double")
    agg = valid.groupBy(*BAR_KEY).agg(
        F.min(by_arrival).alias("first"),
        F.max(by_arrival).alias("last"),
        F.count("*").alias("n_landings"),
        F.count_distinct(F.to_json(vals)).alias("n_versions"),
        F.min(close).alias("lo"),
        F.max(close).alias("hi"),
    )
    kept_close = F.col("first.v.close").cast("double")
    # The largest |close - kept_close| is reached at the smallest or the largest close.
    return agg.where("n_versions > 1").select(
        *BAR_KEY,
        F.col("first.landing_id").alias("kept_landing_id"),
        "n_landings",
        "n_versions",
        kept_close.alias("kept_close"),
        F.col("last.v.close").cast("double").alias("last_close"),
        F.greatest(F.abs(F.col("hi") - kept_close), F.abs(F.col("lo") - kept_close)).alias("max_close_diff"),
    )


def late_arrivals(landings: DataFrame) -> DataFrame:
    """Stored bars whose winning landing came in a later run than the one due for their date."""
    kept = first_valid_arrivals(landings, keep_arrival=True)
    return (
        kept.select("ticker", "date", "landing_id", "run_id", due_run(F.col("date")).alias("due_run_id"))
        .withColumn("runs_late", F.col("run_id") - F.col("due_run_id"))
        .where(F.col("runs_late") > 0)
    )


def landing_quality_summary(landings: DataFrame) -> DataFrame:
    """Per collection run: rows, copies, rejects, newly stored keys and ignored re-deliveries."""
    per_run_rows = landings.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("landing_id").alias("n_landings")
    )
    rejected = (
        type_landings(landings)
        .where(F.col("reject_reason").isNotNull())
        .select("run_id", "landing_id")
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("n_rejected"))
    )
    stored = first_valid_arrivals(landings, keep_arrival=True).groupBy("run_id").agg(
        F.count("*").alias("n_stored")
    )
    out = per_run_rows.join(rejected, "run_id", "left").join(stored, "run_id", "left")
    return out.select(
        "run_id",
        "n_rows",
        "n_landings",
        (F.col("n_rows") - F.col("n_landings")).alias("n_copies"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        F.coalesce("n_stored", F.lit(0)).cast("long").alias("n_stored"),
        (F.col("n_landings") - F.coalesce("n_rejected", F.lit(0)) - F.coalesce("n_stored", F.lit(0)))
        .cast("long")
        .alias("n_ignored"),
    )


def recent_bars(bars: DataFrame, n: int = 5) -> DataFrame:
    """The n newest stored bars of every ticker, ranked newest first (values as DOUBLE)."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (
        as_doubles(bars)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("ticker", "rank", "date", "open", "high", "low", "close", "volume")
    )


def ordered_slice(bars: DataFrame, n: int = 10, newest: bool = True) -> DataFrame:
    """The n newest (or oldest) stored bars of the whole table, ties broken by ticker.

    A global top-n: each partition keeps its own n best rows, and one task
    merges those candidates, so no partition is sorted or moved whole.
    """
    order = [F.col("date").desc() if newest else F.col("date").asc(), F.col("ticker").asc()]
    return as_doubles(bars).orderBy(*order).limit(n)
