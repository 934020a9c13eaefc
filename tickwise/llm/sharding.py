"""Shards of near-equal bytes from groups that must stay together, by largest differencing.

Copies of one text form an indivisible group.  Each chunk of groups is first
reduced by the Karmarkar-Karp rule: of all partial partitions the two with the
largest spread are combined, the heaviest shard of one with the lightest of the
other, until one partial partition is left.  The chunks' partial partitions are
then combined by the same rule, in tasks again as long as there are many of them.
The shard sums of the last few reach the driver, never groups or documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize

MOST_PARTIALS = 1024


def combine_partitions(partials: list[tuple[list[int], list]]) -> tuple[list[int], list]:
    """Reduce partial partitions to one.

    Each is (sums, members): sums per shard in descending order, and what each
    shard holds as a nested pair, a leaf or None.
    """
    heap = [(sums[-1] - sums[0], i, sums, members) for i, (sums, members) in enumerate(partials)]
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        merged = sorted(
            ((x + y, i) for i, (x, y) in enumerate(zip(a, reversed(b), strict=True))), reverse=True
        )
        last = len(a) - 1
        members = []
        for _, i in merged:
            x, y = in_a[i], in_b[last - i]
            members.append(y if x is None else x if y is None else (x, y))
        sums = [s for s, _ in merged]
        heapq.heappush(heap, (sums[-1] - sums[0], order, sums, members))
        order += 1
    return heap[0][2], heap[0][3]


def leaves(member) -> Iterator:
    """The leaves of a nested pair."""
    stack = [member]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack.extend(x)
        elif x is not None:
            yield x


def _difference_chunks(n_shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = batch.column("weight").to_pylist()
            if not weights:
                continue
            empty = [0] * (n_shards - 1)
            nothing = [None] * (n_shards - 1)
            _, members = combine_partitions([([w, *empty], [i, *nothing]) for i, w in enumerate(weights)])
            lane = [0] * len(weights)
            for k, member in enumerate(members):
                for i in leaves(member):
                    lane[i] = k
            groups = batch.column("group")
            chunk = groups[0].as_py()
            yield pa.record_batch(
                [groups, pa.array(weights, pa.int64()), pa.array([chunk] * len(lane)), pa.array(lane, pa.int32())],
                names=["group", "weight", "chunk", "lane"],
            )

    return run


def _descending(chunks: list[tuple[str, list[int]]]) -> list[tuple[list[int], list]]:
    """The partial partitions of chunks, with (chunk, lane) as leaves."""
    out = []
    for chunk, sums in chunks:
        order = sorted(range(len(sums)), key=lambda k: -sums[k])
        out.append(([sums[k] for k in order], [[chunk, k] for k in order]))
    return out


def _combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial partition from those of a batch: where each lane goes, and the lane's weight."""
    for batch in batches:
        chunks = dict(zip(batch.column("chunk").to_pylist(), batch.column("sums").to_pylist(), strict=True))
        if not chunks:
            continue
        _, members = combine_partitions(_descending(list(chunks.items())))
        rows = [(chunk, k, min(chunks), to, chunks[chunk][k]) for to, member in enumerate(members) for chunk, k in leaves(member)]
        kinds = pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int64()
        yield pa.record_batch(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
            names=["chunk", "lane", "next_chunk", "next_lane", "weight"],
        )


def _lane_sums(lanes: DataFrame, n_shards: int) -> DataFrame:
    """``chunk`` and ``sums``, the weight of each of its lanes."""
    held = [F.coalesce(F.sum(F.when(F.col("lane") == k, F.col("weight"))), F.lit(0)) for k in range(n_shards)]
    return lanes.groupBy("chunk").agg(F.array(*held).alias("sums"))


def balanced_shards(docs: DataFrame, n_shards: int = 24, most_partials: int = MOST_PARTIALS) -> DataFrame:
    """Assign every document to a shard so that the shards' sizes are near equal.

    A document weighs the UTF-8 bytes of its text plus 8; a null text has none
    and belongs with the empty texts.  Equal texts share a shard, so a group
    heavier than a fair share sets the size of its shard.  ``docs`` needs
    ``doc_id`` and ``text``; each input row gives one output row, repeated and
    null ids included: doc_id, size, text_crc32, shard, slot.  Slots count the
    rows of a shard from 0 without gaps.  The driver combines ``most_partials``
    partial partitions at most.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.sha2(body, 256).alias("group"),
    )
    groups = sized.groupBy("group").agg(F.sum("size").alias("weight"))
    lanes = materialize(
        groups.mapInArrow(_difference_chunks(n_shards), "group string, weight long, chunk string, lane int")
    )
    partials = materialize(_lane_sums(lanes, n_shards))
    while (n := partials.count()) > most_partials:
        parts = max(1, n // (2 * most_partials))
        merged = materialize(
            partials.repartition(parts, "chunk").mapInArrow(
                _combine_chunks, "chunk string, lane int, next_chunk string, next_lane int, weight long"
            )
        )
        moved = merged.select("chunk", "lane", "next_chunk", "next_lane")
        lanes = lanes.join(moved, ["chunk", "lane"]).select(
            "group", "weight", F.col("next_chunk").alias("chunk"), F.col("next_lane").alias("lane")
        )
        partials = materialize(
            _lane_sums(merged.select(F.col("next_chunk").alias("chunk"), F.col("next_lane").alias("lane"), "weight"), n_shards)
        )
    chosen = []
    if n:
        _, members = combine_partitions(_descending([tuple(row) for row in partials.orderBy("chunk").collect()]))
        chosen = [(*leaf, shard) for shard, member in enumerate(members) for leaf in leaves(member)]
    shards = docs.sparkSession.createDataFrame(chosen, "chunk string, lane int, shard int")
    homes = materialize(lanes.join(shards, ["chunk", "lane"]).select("group", "shard"))
    placed = materialize(
        sized.join(homes, "group").select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("seq")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )
