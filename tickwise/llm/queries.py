"""Queries that apply each text operator to a whole folder of tables and summarise its result.

Each takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    block_naming,
    decontamination,
    fill_in_middle,
    jaccard_join,
    periodic_runs,
    personal_data,
    piece_encoding,
    quality,
    quality_rules,
    secret_scan,
    sharding,
    suffix_repeats,
)

N_SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal apart from whitespace."""
    return block_naming.exact_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = _table(spark, folder, "documents")
    return piece_encoding.encode_documents(docs, vocabulary_path(), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document; shards are near equal in bytes and copies stay together."""
    return sharding.balanced_shards(_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts and positions by pattern, and strings that look random."""
    docs = _table(spark, folder, "documents")
    ratios = secret_scan.fit_models(secret_scan.training_samples(docs))
    found = secret_scan.find_secrets(docs, ratios)
    base = found.withColumn("base", F.expr("filter(spans, x -> x.kind != 'random')"))
    return base.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long) as n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(secret_scan.spans_text("base").cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text("spans").alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and a digest of what is left."""
    cut = suffix_repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return jaccard_join.near_duplicate_classes(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts and positions by pattern, and what the network adds."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    base = found.withColumn("base", F.expr("filter(spans, x -> x.from_pattern)"))
    return base.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long) as n_{k}") for k in personal_data.KINDS),
        F.sha2(secret_scan.spans_text("base").cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it holds; clean documents have none."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of the result and of the text rebuilt from it."""
    return fill_in_middle.fill_in_middle(_table(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored().cast("binary"), 256).alias("restored_sha256"),
    )


def longest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic stretches of each document, the longest one, and digests of all and of the text without their copies."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of every document, whether it fails on them, and whether its wording lets it stay."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
