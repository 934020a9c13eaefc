"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch of edges by (node, root) pairs of its own components."""
    for batch in batches:
        a, b = (batch.column(i).to_numpy() for i in (0, 1))
        nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        root = list(range(len(nodes)))
        for x, y in zip(ends[: len(a)].tolist(), ends[len(a) :].tolist(), strict=True):
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            while root[y] != y:
                root[y] = root[root[y]]
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
        for i in range(len(root)):
            root[i] = root[root[i]]
        top = np.array(root, np.int64)
        own = top != np.arange(len(top))
        yield pa.record_batch([pa.array(nodes[own]), pa.array(nodes[top[own]])], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``, whose first two columns are long node ids.

    ``root`` is the smallest node of the component; a root is listed with itself.
    Each round moves one row per edge, whatever the size of a component.
    """
    a, b = edges.columns[:2]
    edges = materialize(
        edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").mapInArrow(_forest, "a long, b long").distinct()
    )
    state = None
    while True:
        # Large star: tie larger neighbours to the smallest node around.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = materialize(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: tie a node and its smaller neighbours to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = materialize(
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a != b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
