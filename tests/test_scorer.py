"""The batch scorer hook: distinct titles scored in Arrow batches, a failing
title scores 0 without spoiling the others."""

import datetime as dt

from tickwise.operators.sentiment import score_headlines, score_with_model

NEWS = "ticker string, published timestamp, title string, source string, url string, response_id long, position int"


def word_model():
    """A toy classifier; it refuses any batch holding the word 'boom'."""

    def classify(texts):
        if any("boom" in t for t in texts):
            raise ValueError("cannot score")
        out = []
        for t in texts:
            if "beats" in t:
                out.append(("positive", 0.9))
            elif "loss" in t:
                out.append(("negative", 0.8))
            else:
                out.append(("neutral", 0.6))
        return out

    return classify


def test_failed_title_scores_zero_and_others_are_kept(spark):
    ts = dt.datetime(2024, 1, 2, 10, tzinfo=dt.timezone.utc)
    rows = [
        ("A", ts, "Firm beats estimates", None, None, 1, 0),
        ("B", ts, "Firm beats estimates", None, None, 2, 0),
        ("A", ts, "Quarterly loss", None, None, 1, 1),
        ("A", ts, "boom", None, None, 1, 2),
        ("A", ts, "Quiet day", None, None, 1, 3),
    ]
    news = spark.createDataFrame(rows, NEWS).repartition(1)
    out = {(r.ticker, r.title): r for r in score_with_model(news, word_model).collect()}
    assert out[("A", "Firm beats estimates")].signed_score == 0.9
    assert out[("B", "Firm beats estimates")].signed_score == 0.9
    assert out[("A", "Quarterly loss")].signed_score == -0.8
    assert out[("A", "Quiet day")].signed_score == 0.0
    assert out[("A", "boom")].signed_score == 0.0 and out[("A", "boom")].failed
    assert not out[("A", "Quiet day")].failed


def test_word_list_scores(spark):
    ts = dt.datetime(2024, 1, 2, 10, tzinfo=dt.timezone.utc)
    # Made-up word sequences, one for each part of the scoring rule.
    expected = {
        "profit and profit": 0.75,  # repeats count
        "plunge, PLUNGE or Plunge": -0.875,  # in any case
        "profit loss": 0.0,  # a tie
        "surges " * 6: 1.0,  # no more than 1
        "profits lossless": 0.0,  # whole words only
        "x" * 510 + " profit": 0.0,  # the word starts after character 512
        "Profit\u00e9surges": 0.75,  # an accented letter splits words
    }
    rows = [("A", ts, title, None, None, 1, i) for i, title in enumerate(expected)]
    got = {r.title: r.signed_score for r in score_headlines(spark.createDataFrame(rows, NEWS)).collect()}
    assert got == expected
