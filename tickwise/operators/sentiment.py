"""Headline sentiment: prepare, score, average per day, attach to bars.

Scoring is pluggable.  The default scorer is the deterministic word list in
:mod:`tickwise.functions.scoring`, which runs as built-in expressions;
:func:`score_with_model` runs any batch text classifier in Arrow batches over
the distinct titles and joins the scores back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions import scoring
from tickwise.functions.columns import utc_date
from tickwise.functions.text import code_point_prefix


def prepare_headlines(news: DataFrame) -> DataFrame:
    """Cut each title to 512 code points and attach the UTC day of publication."""
    return news.select(
        "ticker",
        "title",
        code_point_prefix(F.col("title"), scoring.TITLE_CHARS).alias("title_512"),
        utc_date(F.col("published")).alias("date"),
    )


#: Version of the word-list scorer, under which its scores are kept.
WORD_LIST_SCORER = "word-list-1"


def with_scores(titles: DataFrame) -> DataFrame:
    """Add label, score and signed score of each ``title``, by the word-list scorer over its first 512 characters."""
    text = code_point_prefix(F.col("title"), scoring.TITLE_CHARS)
    label, score = scoring.label_of(F.col("_m")), scoring.score_of(F.col("_m"))
    scored = titles.withColumn("_m", scoring.word_balance(scoring.word_tokens(text)))
    return scored.withColumns({"label": label, "score": score, "signed_score": scoring.signed(label, score)}).drop("_m")


def score_headlines(news: DataFrame) -> DataFrame:
    """Label, score and signed score of every stored headline with the word-list scorer."""
    return with_scores(prepare_headlines(news).drop("title_512")).select(
        "ticker", "title", "date", "label", "score", "signed_score"
    )


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean signed score and headline count per (ticker, UTC day); neutral scores count as 0."""
    return scored.groupBy("ticker", "date").agg(
        F.avg("signed_score").alias("sentiment_score"), F.count("*").alias("n_headlines")
    )


def join_sentiment(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach each bar's daily sentiment, 0 when its day has no headline.

    Headlines on a day without a bar for that ticker are dropped by the left join.
    """
    return bars.join(daily.select("ticker", "date", "sentiment_score"), ["ticker", "date"], "left").withColumn(
        "sentiment_score", F.coalesce(F.col("sentiment_score"), F.lit(0.0))
    )


def orphan_headlines(bars: DataFrame, news: DataFrame) -> DataFrame:
    """(ticker, day) pairs with stored headlines but no stored bar: their sentiment is lost."""
    days = prepare_headlines(news).groupBy("ticker", "date").agg(F.count("*").alias("n_headlines"))
    return days.join(bars.select("ticker", "date"), ["ticker", "date"], "left_anti")


# --- Model-backed scoring --------------------------------------------------------

ScorerFactory = Callable[[], Callable[[list[str]], list[tuple[str, float]]]]

SCORE_STRUCT = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("failed", T.BooleanType()),
    ]
)


def _batch_scorer(factory: ScorerFactory):
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Load the model once per Python worker; a load failure fails the job.
        model = factory()
        for texts in batches:
            items = texts.tolist()
            try:
                results = model(items)
                rows = [(lab, float(sc), False) for lab, sc in results]
            except Exception:
                # Retry one by one so that only the bad text scores 0.
                rows = []
                for text in items:
                    try:
                        lab, sc = model([text])[0]
                        rows.append((lab, float(sc), False))
                    except Exception:
                        rows.append(("neutral", 0.0, True))
            yield pd.DataFrame(rows, columns=["label", "score", "failed"])

    return F.pandas_udf(score_batches, SCORE_STRUCT)


def score_with_model(news: DataFrame, factory: ScorerFactory) -> DataFrame:
    """Score stored headlines with a batch classifier over distinct 512-character titles.

    ``factory()`` returns a callable mapping a list of texts to (label, score)
    pairs, labels being positive, negative or neutral.  Each distinct text is
    scored once, then joined back to every headline that carries it.
    """
    prepared = prepare_headlines(news)
    texts = prepared.select("title_512").distinct()
    scored = texts.withColumn("_s", _batch_scorer(factory)(F.col("title_512"))).select(
        "title_512", "_s.label", "_s.score", "_s.failed"
    )
    out = prepared.join(scored, "title_512", "left")
    return out.select(
        "ticker",
        "title",
        "date",
        "label",
        "score",
        scoring.signed(F.col("label"), F.col("score")).alias("signed_score"),
        "failed",
    )
