"""Arrow batches in small slices, so that a worker holds few long texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 256
SENT_ROWS = 1_000
SENT_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_few_at_once(spark: SparkSession, rows: int = SENT_ROWS) -> None:
    """Let this session send at most ``rows`` to a Python worker at once, or fewer where it already does.

    Executor and worker each hold a whole batch, twice while its buffer grows.  The setting stays, since
    results are worked out later.  It changes no rows.
    """
    now = int(spark.conf.get(SENT_ROWS_SETTING))
    if now <= 0 or now > rows:  # zero and less mean no limit
        spark.conf.set(SENT_ROWS_SETTING, str(rows))


def sliced(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; a worker that is through with them gives back the memory it freed."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system.  Workers live on between tasks and would keep the most they ever used."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
