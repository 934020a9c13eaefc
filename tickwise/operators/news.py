"""News ingest: parse landed search responses, reject bad articles, store each
(ticker, title) once by first arrival.

Payloads are parsed once, in the scan stage, into a narrow projection (no
descriptions or contents), so the shuffles that follow move small rows.
Identical copies of a response (same response_id) need no separate pass for
the stored table: the first-arrival rule picks one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import instant
from tickwise.operators.prices import earliest

RESPONSE_SCHEMA = "status string, articles array<string>"
# Every field as text: a type mismatch in one field must not blank the others.
ARTICLE_SCHEMA = "title string, source string, url string, publishedAt string"
# ISO-8601 date-time with optional seconds and fraction, and a Z or numeric offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
NEWS_KEY = ("ticker", "title")
ARRIVAL_ORDER = ("fetched_at", "response_id", "position")
STORED_COLUMNS = ("ticker", "published", "title", "source", "url", "response_id", "position")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Response-level parse: status, the article texts and a response reason.

    ``response_reason`` is "unparsable" when the payload is not a JSON object,
    "error_response" when its status is not "ok" or articles is not an array,
    and NULL for a usable response.
    """
    parsed = F.from_json("payload", RESPONSE_SCHEMA)
    out = responses.select(
        "response_id", "run_id", "ticker", "fetched_at", parsed.alias("_p"), "payload"
    )
    status = F.col("_p.status")
    articles = F.col("_p.articles")
    # Inside brackets an object is an array of one, and as a field's value it leaves the outer object valid.
    # Text after it breaks one or the other, whatever bracket it starts with.
    alone = (F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"a":'), F.col("payload"), F.lit("}"))
    ).isNotNull()
    # Only a payload without a status needs the object check.
    not_object = (
        F.col("_p").isNull()
        | ~F.coalesce(alone, F.lit(False))
        | (status.isNull() & F.json_object_keys("payload").isNull())
    )
    reason = (
        F.when(not_object, "unparsable")
        .when(F.coalesce(status != "ok", F.lit(True)) | articles.isNull(), "error_response")
    )
    return out.select(
        "response_id", "run_id", "ticker", "fetched_at", reason.alias("response_reason"), articles.alias("articles")
    )


def _has(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, name), F.lit(False))


def explode_articles(parsed: DataFrame, with_unusable: bool = False) -> DataFrame:
    """One row per article of every usable response, with its 0-based position and fields.

    Fields are exactly as in the JSON; ``has_*`` flags tell an absent key from
    a NULL value.  With ``with_unusable``, every unusable response also
    yields one row (position NULL) carrying its ``response_reason``, so that
    response-level and article-level results come from one parse.  A usable
    response with an empty article list yields one row with NULL position and
    reason, so every response is represented.
    """
    source = parsed if with_unusable else parsed.where(F.col("response_reason").isNull())
    articles = F.when(F.col("response_reason").isNull(), F.col("articles"))
    explode = F.posexplode_outer(articles) if with_unusable else F.posexplode(articles)
    exploded = source.select(
        "response_id", "run_id", "ticker", "fetched_at", "response_reason", explode.alias("position", "_article")
    )
    f = F.from_json("_article", ARTICLE_SCHEMA)
    fields = exploded.select(
        "response_id",
        "run_id",
        F.col("position").cast("int").alias("position"),
        "ticker",
        "fetched_at",
        "response_reason",
        "_article",
        f["title"].alias("title"),
        f["source"].alias("_source"),
        f["url"].alias("url"),
        f["publishedAt"].alias("published_text"),
    )
    # A non-NULL value proves its key; only a NULL field needs the key list,
    # which is then parsed for that (rare) article alone.
    keys = F.json_object_keys("_article")

    def present(value: str, key: str) -> Column:
        return F.when(F.col(value).isNotNull(), F.lit(True)).otherwise(_has(keys, key))

    return fields.select(
        "response_id",
        "run_id",
        "position",
        "ticker",
        "fetched_at",
        "response_reason",
        "title",
        F.get_json_object("_source", "$.name").alias("source_name"),
        "url",
        "published_text",
        present("title", "title").alias("has_title"),
        present("_source", "source").alias("has_source"),
        present("url", "url").alias("has_url"),
        present("published_text", "publishedAt").alias("has_published"),
    )


def published_instant(text: Column) -> Column:
    """The instant of an ISO-8601 text with an explicit offset; NULL when not one."""
    # A cast wants seconds; a time without them means the full minute.
    full = F.regexp_replace(text, r"^(.{10}T\d{2}:\d{2})(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(ISO_INSTANT), full.try_cast("timestamp"))


def with_article_verdict(articles: DataFrame) -> DataFrame:
    """Add ``published`` and ``reason`` (the first failed check, NULL when accepted)."""
    published = published_instant(F.col("published_text"))
    reason = (
        F.when(F.col("response_reason").isNotNull(), F.col("response_reason"))
        .when(F.col("position").isNull(), F.lit(None))
        .when(~F.col("has_title"), "missing_title")
        .when(F.col("title").isNull(), "null_title")
        .when(~F.col("has_source"), "missing_source")
        .when(~F.col("has_url"), "missing_url")
        .when(~F.col("has_published") | F.col("published_text").isNull(), "missing_published")
        .when(published.isNull(), "bad_published")
    )
    return articles.withColumn("published", published).withColumn("reason", reason)


def flatten_news_articles(responses: DataFrame) -> DataFrame:
    """One row per article of each distinct usable response, before validation."""
    return (
        explode_articles(parse_responses(responses))
        .select(
            "response_id", "position", "ticker", "fetched_at", "title", "source_name", "url", "published_text"
        )
        .dropDuplicates(["response_id", "position"])
    )


def article_rows(responses: DataFrame) -> DataFrame:
    """One row per article and per unusable response, with its verdict, from one parse.

    ``reason`` is the response-level reason (position NULL) or the first
    failed article check; NULL marks an accepted article.
    """
    return with_article_verdict(explode_articles(parse_responses(responses), with_unusable=True)).select(
        "response_id",
        "run_id",
        "position",
        "ticker",
        "fetched_at",
        "title",
        "source_name",
        "url",
        "published",
        "reason",
    )


def rejects_of(rows: DataFrame) -> DataFrame:
    """Rejected responses and articles among :func:`article_rows`, once per (response_id, position)."""
    return (
        rows.where(F.col("reason").isNotNull())
        .select("response_id", "ticker", "position", "reason")
        .dropDuplicates(["response_id", "position"])
    )


def reject_bad_articles(responses: DataFrame) -> DataFrame:
    """Every response or article that cannot be stored, with the reason."""
    return rejects_of(article_rows(responses))


def accepted_of(rows: DataFrame) -> DataFrame:
    """Accepted articles among :func:`article_rows` (copies of a response included)."""
    return rows.where(F.col("position").isNotNull() & F.col("reason").isNull()).select(
        "response_id",
        "run_id",
        "position",
        "ticker",
        "fetched_at",
        "published",
        "title",
        F.col("source_name").alias("source"),
        "url",
    )


def accepted_articles(responses: DataFrame) -> DataFrame:
    """Every accepted article of every landed row (copies of a response included)."""
    return accepted_of(article_rows(responses))


def first_arrivals_of(rows: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The stored headlines from :func:`article_rows`: earliest accepted arrival per (ticker, title)."""
    kept = earliest(accepted_of(rows), NEWS_KEY, ARRIVAL_ORDER)
    cols = list(STORED_COLUMNS) + (["run_id", "fetched_at"] if keep_arrival else [])
    return kept.select(*cols)


def first_arrivals(responses: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """The stored headlines: earliest accepted arrival of every (ticker, title)."""
    return first_arrivals_of(article_rows(responses), keep_arrival)


def headlines_to_append(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Headlines of an incoming batch with a (ticker, title) not stored yet."""
    fresh = first_arrivals(incoming)
    return fresh.join(stored.select(*NEWS_KEY), list(NEWS_KEY), "left_anti").select(*fresh.columns)


def split_responses(responses: DataFrame, at: str) -> tuple[DataFrame, DataFrame]:
    cut = instant(at)
    return responses.where(F.col("fetched_at") < cut), responses.where(F.col("fetched_at") >= cut)


def news_landing_summary(responses: DataFrame) -> DataFrame:
    """Per collection run: responses, failures, articles, rejects and newly stored headlines.

    The payloads are parsed once into narrow article rows, which are
    materialised; the per-run counts and the first-arrival rule both read them.
    """
    from tickwise.session import materialize

    rows = materialize(article_rows(responses))
    per_response = (
        rows.select("run_id", "response_id", F.when(F.col("position").isNull(), F.col("reason")).alias("r"))
        .groupBy("run_id", "response_id")
        .agg(F.max("r").alias("response_reason"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("response_reason") == "unparsable").alias("n_unparsable"),
            F.count_if(F.col("response_reason") == "error_response").alias("n_error"),
        )
    )
    articles = rows.where(F.col("position").isNotNull())
    per_article = (
        articles.select("run_id", "response_id", "position", "reason")
        .dropDuplicates(["response_id", "position"])
        .groupBy("run_id")
        .agg(F.count("*").alias("n_articles"), F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
    )
    stored = first_arrivals_of(rows, keep_arrival=True).groupBy("run_id").agg(F.count("*").alias("n_stored"))
    out = per_response.join(per_article, "run_id", "left").join(stored, "run_id", "left")
    zero = F.lit(0).cast("long")
    n_articles = F.coalesce("n_articles", zero)
    n_rejected = F.coalesce("n_rejected", zero)
    n_stored = F.coalesce("n_stored", zero)
    return out.select(
        "run_id",
        "n_responses",
        "n_unparsable",
        "n_error",
        n_articles.alias("n_articles"),
        n_rejected.alias("n_rejected"),
        n_stored.alias("n_stored"),
        (n_articles - n_rejected - n_stored).alias("n_repeated"),
    )


def approx_distinct_headlines(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Accepted articles per ticker (exact) and distinct normalised titles (HyperLogLog++).

    Titles are trimmed of outer white space and lower-cased.  Copies of a
    response count once.  The estimate is mergeable across partitions, so a hot
    ticker is pre-aggregated map-side instead of collected in one task.
    """
    acc = accepted_articles(responses).select("ticker", "response_id", "position", "title").dropDuplicates(
        ["response_id", "position"]
    )
    norm = F.lower(F.regexp_replace(F.col("title"), r"^\s+|\s+$", ""))
    return acc.groupBy("ticker").agg(
        F.count("*").alias("n_articles"), F.approx_count_distinct(norm, rsd).alias("n_distinct")
    )
