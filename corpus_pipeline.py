"""From raw documents to training tokens, in five stages.

Bad documents go first, then exact copies, near copies and documents that hold
benchmark items; what is left is encoded.  Each stage takes ``(spark, docs,
folder)`` and works on all that the stage before it kept.  Its result is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``, whatever these are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import block_naming, decontamination, jaccard_join, piece_encoding, quality
from tickwise.llm.batches import send_few_at_once
from tickwise.llm.membership import split_by_members
from tickwise.llm.queries import vocabulary_path
from tickwise.session import materialize


def _same(docs: DataFrame, ids: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(ids["id"])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; rows that share an id stay when one of them is good."""
    send_few_at_once(spark)
    scores = quality.quality_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    bad = materialize(scores.groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("kept")).where("not kept"))
    return docs.join(bad, _same(docs, bad), "left_anti")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts that are equal apart from whitespace."""
    send_few_at_once(spark)
    rows = block_naming.exact_duplicates(docs)
    keys = materialize(
        rows.groupBy(F.col("doc_id").alias("id"), "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    )
    special = materialize(keys.where("not kept or n > 1"))
    # Most ids have one row that stays; their texts need not move.
    unsettled, settled = split_by_members(docs, F.xxhash64(docs["doc_id"]), special.select(F.xxhash64("id")))
    digest = F.sha2(block_naming.without_whitespace(unsettled["text"]).cast("binary"), 256)
    # A row that occurs several times under one id cannot be told from its copies by key.
    repeated = materialize(special.where("kept and n > 1"))
    once = unsettled.join(special, _same(unsettled, special) & (digest == special["text_sha256"]), "left_anti")
    several = unsettled.join(repeated, _same(unsettled, repeated) & (digest == repeated["text_sha256"]), "left_semi")
    return settled.unionByName(once).unionByName(several.dropDuplicates(["doc_id", "text"]))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies."""
    send_few_at_once(spark)
    classes = jaccard_join.near_duplicate_classes(docs)
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    others = materialize(classes.groupBy(F.col("doc_id").alias("id")).agg(F.max(first).alias("first")).where("not first"))
    return docs.join(others, _same(docs, others), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, exactly or with few edits."""
    send_few_at_once(spark)
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = materialize(leaks.select(F.col("doc_id").alias("id")).distinct())
    return docs.join(leaks, _same(docs, leaks), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    send_few_at_once(spark)
    return piece_encoding.encode_documents(docs, vocabulary_path(), decoded=True)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns doc_id, ids and text of those that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *filters, (_, last) = STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
    return last(spark, docs, folder)
