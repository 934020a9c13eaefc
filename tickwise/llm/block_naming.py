"""Exact deduplication by naming blocks: equal texts end with one integer identity, with no trust in a hash.

The normalised text is cut into fixed-size blocks.  Sorting the distinct blocks
gives each an integer name.  Adjacent names are then paired and the distinct
pairs sorted and named in turn, until one name stands for the whole text.  Two
texts of equal length in blocks get the same name exactly when they are equal.

Everything is built from DataFrame functions.  Text moves through one shuffle,
after copies of a block have been merged on the map side; every later step moves
integers only.  Named tables are written out before they are joined, so adaptive
execution can split a name that a third of the documents share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
BLOCK_BYTES = 16384


def without_whitespace(text: Column) -> Column:
    """The text with every ASCII whitespace character removed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITESPACE, "")


def _blocks(block_bytes: int) -> Column:
    """Fixed-size byte blocks of column ``body``; an empty text is one empty block."""
    return F.expr(
        f"transform(sequence(0, greatest(0, (octet_length(body) - 1) div {block_bytes})),"
        f" i -> substring(body, cast(i * {block_bytes} + 1 as int), {block_bytes}))"
    )


def name_blocks(bodies: DataFrame, fingerprint: Callable[[Column], Column], block_bytes: int) -> DataFrame:
    """(print, block, name): one integer name per distinct block of ``bodies.body``.

    ``block`` is kept only where two different blocks share a fingerprint; there
    the bytes decide.  Elsewhere the fingerprint alone identifies the block.
    """
    blocks = bodies.select(F.explode(_blocks(block_bytes)).alias("block"))
    distinct = blocks.groupBy(fingerprint(F.col("block")).alias("print")).agg(
        F.array_sort(F.collect_set("block")).alias("variants")
    )
    return materialize(
        distinct.sortWithinPartitions("print")
        .select("print", (F.size("variants") > 1).alias("shared"), F.explode("variants").alias("block"))
        .select(
            "print",
            F.when(F.col("shared"), F.col("block")).alias("block"),
            F.monotonically_increasing_id().alias("name"),
        )
    )


def text_identity(
    docs: DataFrame,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document row: ``row``, ``doc_id``, ``n_points``, ``text_sha256``, ``level`` and ``name``.

    Two rows have the same (level, name) exactly when their texts are equal
    after whitespace is removed.  ``n_points`` counts the code points of the
    original text.
    """
    bodies = docs.select(
        "doc_id",
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_points"),
        without_whitespace(F.col("text")).cast("binary").alias("body"),
    )
    names = name_blocks(bodies, fingerprint, block_bytes)
    # Written out, so that its measured size, mostly zero, keeps the join below from shuffling every text.
    by_bytes = materialize(
        names.where("block is not null").select(F.col("print").alias("p"), F.col("block").alias("b"), F.col("name").alias("exact_name"))
    )
    by_print = names.where("block is null").select("print", "name")
    rows = bodies.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_points",
        F.sha2("body", 256).alias("text_sha256"),
        _blocks(block_bytes).alias("blocks"),
    ).select("row", "doc_id", "n_points", "text_sha256", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
    rows = (
        rows.withColumn("print", fingerprint(F.col("block")))
        .join(by_bytes, (F.col("print") == F.col("p")) & (F.col("block") == F.col("b")), "left")
        .drop("block", "p", "b")
    )
    rows = materialize(
        rows.join(by_print, "print", "left").select(
            "row", "doc_id", "n_points", "text_sha256", "n", "i", F.coalesce("exact_name", "name").alias("name")
        )
    )
    heads = rows.where("i = 0").select("row", "doc_id", "n_points", "text_sha256")
    longest = rows.agg(F.max("n")).first()[0] or 0

    level = 0
    named = rows.where("n = 1").select("row", F.lit(0).alias("level"), "name")
    rest = rows.where("n > 1").select("row", "n", "i", "name")
    while longest > 1:
        level += 1
        longest = (longest + 1) // 2
        pairs = materialize(
            rest.groupBy("row", F.expr("i div 2").alias("i")).agg(
                F.expr("(max(n) + 1) div 2").alias("n"),
                F.max(F.when(F.col("i") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("i") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pair_names = materialize(
            pairs.select("left", "right")
            .distinct()
            .sortWithinPartitions("left", "right")
            .select("left", "right", F.monotonically_increasing_id().alias("name"))
        )
        renamed = pairs.join(pair_names, ["left", "right"]).select("row", "n", "i", "name")
        named = named.unionByName(renamed.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = renamed.where("n > 1")
    # Single-block texts keep their row; only longer ones need their pair names joined back.
    short = rows.where("n = 1").select("row", "doc_id", "n_points", "text_sha256", F.lit(0).alias("level"), "name")
    if level == 0:
        return short
    long = heads.join(named.where("level > 0"), "row")
    return short.unionByName(long.select(short.columns))


def exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Mark the document that stays of each group of equal texts, whitespace aside.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The row
    with the most code points in its original text stays, then the smallest
    doc_id; a null doc_id sorts last.  Of rows that repeat both doc_id and text
    one stays.  Null and empty texts form one group.  Returns one row per input
    row: doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = materialize(text_identity(docs, **options))
    order = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = materialize(
        rows.groupBy("level", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    ).select(
        "level", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row")
    )
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
