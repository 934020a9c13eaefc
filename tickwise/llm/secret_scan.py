"""Secrets in texts: fixed patterns, and strings that look random to a pair of character Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal runs.
A fourth kind, ``random``, comes from two first-order character models, one of
random strings and one of ordinary identifiers.  A long string counts when it is
likelier under the first by a set margin of log-likelihood.

Everything runs as DataFrame functions.  Only character-pair counts, at most
2 x 66 x 66 numbers, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, group whose length is tested, least length)
PATTERNS = (
    (
        "assign",
        r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
        r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        12,
    ),
    # A run that fails the length test holds no shorter run that passes, so the test is part of the pattern.
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: What identifiers made of words, numbers and separators don't have: long numbers, and one or two letters
#: between digits or changes of case.
UNUSUAL = r"[0-9]{5}|[0-9][A-Za-z]{1,2}(?![A-Za-z])|[a-z][A-Z]{1,2}[a-z]?(?![A-Za-z])|[A-Z][a-z]{1,2}[A-Z]|[a-z][A-Z]{2}[a-z]"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MARGIN = 12.0
BLOCK = 128
#: Part of each row of a model that is spread evenly over the alphabet.
SMOOTHING = 0.01


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` worked out once and known by ``name``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _running_sums(blocks: str) -> str:
    """SQL for the sum before each number of an array of blocks; an append copies the array, so none gets long."""
    total = "element_at(s, -1) + aggregate(part, 0L, (t, x) -> t + x)"
    bases = f"aggregate(blocks, array(0L), (s, part) -> array_append(s, {total}))"
    inside = "aggregate(part, array(element_at(bases, j + 1)), (s, x) -> array_append(s, element_at(s, -1) + x))"
    sums = f"flatten(transform(blocks, (part, j) -> slice({inside}, 1, size(part))))"
    return _let("blocks", blocks, _let("bases", bases, sums))


def located(text: str, pattern: str, group: int) -> Column:
    """(start, end, size, value) of each leftmost non-overlapping match, in code points; ``size`` is the group's length.

    Matches come from one extraction, and the gaps between them from a split by
    the same pattern; their running lengths give the positions.
    """
    p = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    found = f"arrays_zip(regexp_extract_all({text}, {p}, 0), regexp_extract_all({text}, {p}, {group}), split({text}, {p}))"
    length = "cast(char_length(x.`2`) + coalesce(char_length(x.`0`), 0) as bigint)"
    blocks = f"transform(sequence(1, size(found), {BLOCK}), i -> transform(slice(found, i, {BLOCK}), x -> {length}))"
    span = """named_struct('start', at + char_length(x.`2`), 'end', at + char_length(x.`2`) + char_length(x.`0`),
      'size', char_length(x.`1`), 'value', x.`0`)"""
    spans = f"filter(zip_with(found, {_running_sums(blocks)}, (x, at) -> {span}), x -> x.value is not null)"
    return F.expr(f"if(not rlike({text}, {p}), array(), {_let('found', found, spans)})")


def training_samples(docs: DataFrame) -> DataFrame:
    """Labelled strings (value, is_random).

    Ordinary ones are the long identifiers of the documents that look made of words.  For
    each of them three random ones are made from its digest: the base64 and hexadecimal
    forms, and 16 lower-case letters, which are plain or in groups of four joined by - or _.
    """
    digest = F.base64(F.unhex(F.sha2("value", 256)))
    letters = F.substring(F.regexp_replace(F.lower(digest), "[^a-z]", ""), 1, 16)
    grouped = [F.regexp_replace(letters, "(.{4})(?=.)", f"$1{mark}") for mark in "-_"]
    form = F.pmod(F.xxhash64("value"), F.lit(4))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))).alias("value")).where(
        F.col("value").rlike("[A-Za-z]{2}") & ~F.col("value").rlike(UNUSUAL)
    )
    return words.select(
        F.explode(
            F.array(
                F.struct("value", F.lit(False).alias("is_random")),
                F.struct(digest.alias("value"), F.lit(True).alias("is_random")),
                F.struct(F.sha2("value", 256).alias("value"), F.lit(True).alias("is_random")),
                F.struct(
                    F.when(form == 0, grouped[0]).when(form == 1, grouped[1]).otherwise(letters).alias("value"),
                    F.lit(True).alias("is_random"),
                ),
            )
        ).alias("s")
    ).select("s.*")


def fit_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of neighbouring characters of the alphabet.

    A fixed part of each row is spread evenly, so unseen pairs are defined and the
    ratios depend on the shares of the pairs, not on the size of the sample.
    """
    pairs = "transform(sequence(1, length(v) - 1), i -> cast(substring(v, i, 2) as string))"
    pairs = samples.select(
        "is_random", F.explode(F.expr(_let("v", "cast(value as binary)", pairs))).alias("pair")
    )
    n = len(ALPHABET)
    counts = {label: [[0] * n for _ in range(n)] for label in (False, True)}
    for row in pairs.groupBy("is_random", "pair").count().collect():
        a, b = (ALPHABET.find(c) for c in row["pair"])
        if a >= 0 and b >= 0:
            counts[row["is_random"]][a][b] += row["count"]
    share = {
        label: [[(1 - SMOOTHING) * (c / sum(row) if any(row) else 1 / n) + SMOOTHING / n for c in row] for row in table]
        for label, table in counts.items()
    }
    return [math.log(share[True][a][b] / share[False][a][b]) for a in range(n) for b in range(n)]


def log_likelihood_ratio(value: str, ratios: list[float]) -> str:
    """SQL for the summed ratio of a string over the alphabet's characters."""
    table = "array(" + ",".join(f"{x:.5f}D" for x in ratios) + ")"
    n = len(ALPHABET)
    place = "instr('" + ALPHABET + "', cast(substring(v, %s, 1) as string))"
    total = (
        f"aggregate(sequence(1, length(v) - 1), 0D, (s, i) -> s + element_at({table}, ({place % 'i'} - 1) * {n} + {place % 'i + 1'}))"
    )
    # Bytes are reached at once, characters only by counting from the start.
    return _let("v", f"cast({value} as binary)", total)


def find_secrets(docs: DataFrame, ratios: list[float], margin: float = MARGIN) -> DataFrame:
    """``doc_id`` and ``spans``: every finding as (start, rank, kind, end), sorted by start and then kind.

    Positions are code points of the whole text, end exclusive.  A null text
    counts as empty.  Each input row gives one output row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    for kind, pattern, group, _ in PATTERNS:
        texts = texts.withColumn(kind, located("body", pattern, group))
    texts = texts.withColumn("random", located("body", CANDIDATE, 0))
    kinds = [
        F.expr(
            f"transform(filter({kind}, x -> x.size >= {least}),"
            f" x -> named_struct('start', x.start, 'rank', {rank}, 'kind', '{kind}', 'end', x.end))"
        )
        for rank, (kind, _, _, least) in enumerate(PATTERNS)
    ]
    kinds.append(
        F.expr(
            f"""transform(filter(random, x -> {log_likelihood_ratio("x.value", ratios)} >= {margin}),
            x -> named_struct('start', x.start, 'rank', {len(PATTERNS)}, 'kind', 'random', 'end', x.end))"""
        )
    )
    return texts.select("doc_id", F.array_sort(F.concat(*kinds)).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")
