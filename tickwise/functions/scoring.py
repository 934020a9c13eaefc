"""Deterministic word-list headline scorer.

It stands in for a financial-sentiment network so that sentiment, and
everything downstream of it, is reproducible.  Its scores are not those of any
trained model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that count toward a positive and toward a negative headline.
POSITIVE_WORDS = ("beats", "surges", "profit")
NEGATIVE_WORDS = ("recall", "loss", "plunge")

TITLE_CHARS = 512


def word_tokens(title_512: Column) -> Column:
    """Lower-cased tokens split on every run of characters outside a-z (repeats kept)."""
    parts = F.split(F.lower(title_512), "[^a-z]+")
    return F.filter(parts, lambda t: t != "")


def word_balance(tokens: Column) -> Column:
    """Positive-word count minus negative-word count, repeats counted."""
    pos = F.size(F.filter(tokens, lambda t: t.isin(*POSITIVE_WORDS)))
    neg = F.size(F.filter(tokens, lambda t: t.isin(*NEGATIVE_WORDS)))
    return pos - neg


def label_of(m: Column) -> Column:
    return F.when(m > 0, "positive").when(m < 0, "negative").otherwise("neutral")


def score_of(m: Column) -> Column:
    """min(1, 0.5 + 0.125 |m|); exact binary fractions."""
    return F.least(F.lit(1.0), F.lit(0.5) + F.lit(0.125) * F.abs(m).cast("double"))


def signed(label: Column, score: Column) -> Column:
    """+score for positive, -score for negative and 0 for anything else."""
    return (
        F.when(label == "positive", score)
        .when(label == "negative", -score)
        .otherwise(F.lit(0.0))
    )
