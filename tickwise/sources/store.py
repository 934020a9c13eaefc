"""Stored tables on Parquet with insert-if-absent semantics.

Parquet has no unique constraint, so each stored table is keyed by the caller:
an append writes only rows whose key is absent, which makes replaying a batch
add nothing.  Every append lands in its own ``batch=<id>`` partition and
replaces that partition only; a retried batch therefore rewrites its own
output instead of duplicating it, which keeps streaming micro-batches
exactly-once.  One writer per table is assumed.

A table with long text keys also stores a digest of each key.  New rows are then
told from stored ones by these digests alone, so the stored texts are not even read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch"
DIGEST_COLUMN = "key_digest"
# Streaming micro-batches write batch ids from here up; batch jobs stay below.
STREAM_BATCH_BASE = 10**12
# Each stream has a range of its own above that, for so many micro-batches.
STREAM_BATCHES = 2**22
STREAMS = 2**40


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass(frozen=True)
class StoredTable:
    """A keyed, append-only Parquet table at ``path``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    by_digest: bool = False

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def create_if_absent(self) -> "StoredTable":
        """Create the typed, empty table when the folder does not exist yet."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self._with_batch())
            empty.write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(self.path)
        return self

    def _with_batch(self) -> T.StructType:
        digest = [T.StructField(DIGEST_COLUMN, T.BinaryType())] if self.by_digest else []
        return T.StructType(list(self.schema.fields) + digest + [T.StructField(BATCH_COLUMN, T.LongType(), False)])

    def read(self, with_batch: bool = False) -> DataFrame:
        df = self._read().drop(DIGEST_COLUMN)
        return df if with_batch else df.drop(BATCH_COLUMN)

    def _read(self) -> DataFrame:
        return self.spark.read.schema(self._with_batch()).parquet(self.path)

    def _digest(self) -> Column:
        """The first 128 bits of the SHA-256 of the key, enough to tell any two keys apart."""
        key = F.to_json(F.struct(*self.keys), {"ignoreNullFields": "false"})
        return F.substring(F.unhex(F.sha2(key.cast("binary"), 256)), 1, 16)

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast to the stored schema; rows with a NULL key cannot be stored."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        not_null = [F.col(f.name).isNotNull() for f in self.schema.fields if not f.nullable]
        out = df.select(*cols)
        for cond in not_null:
            out = out.where(cond)
        return out

    def absent(self, rows: DataFrame, batch_id: int | None = None, within: tuple | None = None) -> DataFrame:
        """The given rows whose key is not stored yet (by batches other than batch_id)."""
        stored = self._read()
        if batch_id is not None:
            stored = stored.where(F.col(BATCH_COLUMN) != batch_id)
        if self.by_digest:
            rows = rows.withColumn(DIGEST_COLUMN, self._digest())
            return rows.join(stored.select(DIGEST_COLUMN), DIGEST_COLUMN, "left_anti").drop(DIGEST_COLUMN)
        if within is not None:
            col, low, high = within
            stored = stored.where(F.col(col).between(F.lit(low), F.lit(high)))
        stored = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in self.keys])
        # Null-safe: a quarantine key may hold a NULL part (a whole-response reject).
        cond = [rows[k].eqNullSafe(stored[f"_stored_{k}"]) for k in self.keys]
        return rows.join(stored, cond, "left_anti")

    def new_rows(self, df: DataFrame, batch_id: int | None = None, within: tuple | None = None) -> DataFrame:
        """Rows of df, as they are stored, whose key is not stored yet (by batches other than batch_id).

        ``within = (column, low, high)`` states that every key of df has its
        ``column`` in [low, high]; the stored side is then read for that range
        only, which Parquet statistics turn into skipped row groups.
        """
        return self.absent(self.conform(df), batch_id, within)

    def next_batch_id(self) -> int:
        """Next id for a batch job (streaming micro-batches use their own range)."""
        row = self.read(with_batch=True).where(F.col(BATCH_COLUMN) < STREAM_BATCH_BASE).agg(F.max(BATCH_COLUMN)).first()
        return 0 if row[0] is None else int(row[0]) + 1

    def append_new(self, df: DataFrame, batch_id: int | None = None, within: tuple | None = None) -> int:
        """Append rows with new keys as batch ``batch_id``; returns how many were written."""
        self.create_if_absent()
        if batch_id is None:
            batch_id = self.next_batch_id()
        rows = self.new_rows(df, batch_id, within).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        return self.write_batch(rows, batch_id)

    def append_all(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Append rows without a key check (quarantine and log tables)."""
        self.create_if_absent()
        if batch_id is None:
            batch_id = self.next_batch_id()
        rows = self.conform(df).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        return self.write_batch(rows, batch_id)

    def write_batch(self, rows: DataFrame, batch_id: int) -> int:
        if self.by_digest:
            rows = rows.withColumn(DIGEST_COLUMN, self._digest())
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.path)
        )
        return self.read(with_batch=True).where(F.col(BATCH_COLUMN) == batch_id).count()
