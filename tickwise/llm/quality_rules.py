"""Rules for text quality: plain counts, and how much a text's wording resembles trusted texts.

The words of a text, and its pairs of neighbouring words, fall into buckets by
hash.  Two multinomials over the buckets are counted, one from the whole corpus
and one from trusted texts.  A text's score is its log-likelihood ratio under the
two, divided by its number of words and pairs, so that length doesn't matter.
Every text is judged by one threshold, below which only few trusted texts lie.

Everything runs as DataFrame functions.  The corpus and the trusted texts are
counted whole.  All trusted texts together set the threshold.  For it, each half of
them is scored by the counts of the other half, since a text resembles itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize

BUCKETS = 1 << 16
#: Added to the count of every bucket, so that rare ones say little.
SMOOTHING = 10.0
#: Share of the trusted texts that may fall below the threshold.
TRUSTED_BELOW = 0.005
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Words of a repeated window; hashes of 2, 4 and then 8 words build on each other.
WINDOW = 8
SPACES = " \\t\\n\\u000B\\u000C\\r"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to a value that is computed once for each row."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _joined(hashes: str, step: int) -> str:
    """SQL that joins the hash at each place with the one ``step`` places on; past the end nothing is joined."""
    return f"transform({hashes}, (x, i) -> xxhash64(x, get({hashes}, i + {step})))"


def with_words(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the text as ``body``, its ``words`` and their ``hashes``; a null text counts as empty."""
    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = docs.select("doc_id", *keep, body.alias("body"), F.btrim(body, F.expr(f"'{SPACES}'")).alias("_trimmed"))
    words = F.when(F.col("_trimmed") == "", F.expr("cast(array() as array<string>)")).otherwise(F.split("_trimmed", r"[\x20\x09-\x0D]+"))
    texts = trimmed.select("doc_id", *keep, "body", words.alias("words"))
    return texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def repeated_words(hashes: str = "hashes") -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more, the first occurrence included.

    Windows are compared by 64-bit hashes.
    """
    windows = f"if(size(p) < {WINDOW}, array(), slice({_joined('q', 4)}, 1, size(p) - {WINDOW - 1}))"
    # Sorted by hash, a window that occurs again stands next to its equal.
    ordered = "sort_array(transform(h, (x, i) -> named_struct('h', x, 'i', i)))"
    again = "filter(s, (x, i) -> x.h = get(s, i - 1).h or x.h = get(s, i + 1).h)"
    places = f"sort_array(transform({again}, x -> x.i))"
    covered = (
        f"aggregate(places, named_struct('n', 0L, 'end', 0), (a, i) ->"
        f" named_struct('n', a.n + i + {WINDOW} - greatest(a.end, i), 'end', i + {WINDOW}), a -> a.n)"
    )
    counted = _let("s", ordered, _let("places", places, covered))
    hashed = _let("h", windows, f"if(size(array_distinct(h)) = size(h), 0L, {counted})")
    return F.expr(_let("w", hashes, _let("p", _joined("w", 1), _let("q", _joined("p", 2), hashed))))


def rule_counts(texts: DataFrame) -> DataFrame:
    """``texts`` with the plain counts of each: words, their code points, symbols, repeated lines and repeated words."""
    lines = r"filter(split(body, '\n'), x -> rlike(x, '[^\\x20\\x09-\\x0D]'))"
    return texts.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": F.expr(_let("l", lines, "cast(size(l) - size(array_distinct(l)) as long)")),
            "n_repeat_words": repeated_words(),
        }
    )


def trusted_ids(labels: DataFrame) -> DataFrame:
    """``id`` of every trusted document: those of good quality that nobody called toxic."""
    bad = F.coalesce(F.col("quality") <= 0, F.lit(True)) | F.coalesce(F.col("toxic") > 0, F.lit(False))
    good = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(F.max(bad).alias("bad")).where("not bad")
    return materialize(good.select("id"))


def half_of(doc_id: str) -> Column:
    """0 or 1, by which the trusted texts are halved."""
    return F.pmod(F.xxhash64(doc_id), F.lit(2))


def _grams() -> Column:
    """Hashes of all words, and of each word with the next one; the last word is hashed alone twice."""
    return F.expr(_let("w", "hashes", f"concat(w, {_joined('w', 1)})"))


def _bucket(hashed: Column, n_buckets: int) -> Column:
    return F.pmod(hashed, F.lit(n_buckets)).cast("int")


def bucket_counts(marked: DataFrame, n_buckets: int = BUCKETS) -> DataFrame:
    """How often each bucket occurs in the corpus, and in each half of the trusted texts, which ``half`` tells."""
    grams = with_words(marked, "half").select("half", F.explode(F.transform(_grams(), lambda x: _bucket(x, n_buckets))).alias("bucket"))
    halves = (F.count_if(F.col("half") == i).alias(f"trusted_{i}") for i in (0, 1))
    return materialize(grams.groupBy("bucket").agg(F.count("*").alias("corpus"), *halves))


def likelihood_ratios(counts: DataFrame, trusted: Column, n_buckets: int = BUCKETS, smoothing: float = SMOOTHING) -> Column:
    """For each bucket its log-likelihood in trusted texts less that in the corpus, as a constant array.

    ``trusted`` is the count to use of the trusted texts.
    """
    # The corpus is scaled to the size of the trusted texts before both are smoothed.
    scale = counts.agg(F.sum(trusted) / F.sum("corpus")).scalar()
    every = counts.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    ratio = F.log((trusted + smoothing) / (F.col("corpus") * scale + smoothing))
    rows = every.join(counts, "bucket", "left").select("bucket", F.coalesce(ratio, F.lit(0.0)).alias("ratio"))
    table = rows.agg(F.array_sort(F.collect_list(F.struct("bucket", F.round("ratio", 4).cast("string").alias("ratio")))).alias("rows"))
    return F.split(F.lit(table.select(F.array_join("rows.ratio", " ")).first()[0]), " ").cast("array<double>")


def score(ratios: Column, n_buckets: int = BUCKETS) -> Column:
    """Mean log-likelihood ratio of a text's words and pairs; null without words."""
    total = F.aggregate(_grams(), F.lit(0.0), lambda sum_, x: sum_ + ratios[_bucket(x, n_buckets)])
    return F.when(F.size("hashes") > 0, total / (2 * F.size("hashes")))


def judge_quality(docs: DataFrame, labels: DataFrame, trusted_below: float = TRUSTED_BELOW) -> DataFrame:
    """The counts, ``score``, ``base_failed`` and ``kept`` of every document row.

    ``labels`` has doc_id, quality (1 for good) and toxic.  A text fails the base
    rules with under ``LEAST_WORDS`` words, or when over ``MOST_REPEATED_PERCENT`` of
    a hundred words are repeated ones.  Others are kept from the threshold up.
    Without trusted texts nothing can be compared, and only the base rules count.
    Null, empty and blank texts have no words and fail.  Repeated rows are judged alike.
    """
    docs, trusted = docs.select("doc_id", "text"), trusted_ids(labels)
    is_theirs = F.col("doc_id") == F.col("id")
    # The texts are shuffled once, here, at any size; a broadcast of the ids would grow with the labels.
    seen = bucket_counts(docs.join(trusted.hint("shuffle_hash"), is_theirs, "left").withColumn("half", F.when(F.col("id").isNotNull(), half_of("id"))))
    by_half = [score(likelihood_ratios(seen, F.col(f"trusted_{i}"))) for i in (0, 1)]
    by_other_half = F.when(half_of("doc_id") == 0, by_half[1]).otherwise(by_half[0])
    ratios = likelihood_ratios(seen, F.col("trusted_0") + F.col("trusted_1"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = materialize(rule_counts(with_words(docs)).select("doc_id", *counts, score(ratios).alias("score"), by_other_half.alias("usual")))
    # A score of exactly 0 means that the other half had nothing to compare with.
    usual = judged.where((F.col("n_words") >= LEAST_WORDS) & (F.col("usual") != 0)).join(trusted, is_theirs, "left_semi")
    threshold = usual.agg(F.percentile_approx("usual", F.lit(trusted_below), F.lit(100_000)).alias("threshold"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).select(
        "doc_id",
        *counts,
        "score",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("score") >= threshold.scalar(), F.lit(True))).alias("kept"),
    )
