"""Near-duplicate documents: all links at a Jaccard similarity of word shingles, and the classes they form.

Two similar sets, both in one fixed order, must share tokens near their front.
So only prefixes are compared.  A prefix one token longer guarantees one more
shared token.  Each document therefore lengthens its prefix as far as that is
estimated to pay, and in return demands as many shared rare tokens before it is
compared at all.  A longer prefix means more entries in the tokens' lists, and fewer
candidates to read again; both follow from the counted sizes of the lists.

A document made almost only of frequent tokens, such as a member of a large
group of near copies, cannot do that.  Such documents are brought together by any token
of their shortest prefix, in a star instead of all pairs.  So are those that share a
token with a long list.

Candidates that hang together form a family.  Each family's shingle sets meet in
one task, or in several blocks when it is large.  There the links are checked
exactly, and documents already known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced
from tickwise.llm.components import connected_components
from tickwise.llm.membership import split_by_members
from tickwise.llm.suffix_repeats import PrefixHashes
from tickwise.session import materialize

WORDS = 5
PERCENT = 80
FREQUENT_FROM = 16
LISTED_TOKENS = 1 << 20
LONG_LIST = 64
#: Shingles of a candidate that are read again and sent at the cost of one list entry.
SHINGLES_AN_ENTRY = 16
#: Shingles that one task compares at a time, whatever the number of sets.
BLOCK_SHINGLES = 1 << 20
PART_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_STEPS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def _word_hashes(text: bytes) -> np.ndarray:
    """One hash for each whitespace-separated word, in parts of bounded size cut between words."""
    out = []
    at = 0
    while at < len(text):
        end = min(len(text), at + PART_BYTES)
        while end < len(text) and not _IS_SPACE[text[end]]:
            end += 1
        body = np.frombuffer(text[at:end], np.uint8)
        edges = np.flatnonzero(np.diff(_IS_SPACE[body], prepend=True, append=True))
        start, stop = edges[::2], edges[1::2]
        out.append(PrefixHashes(body).of(start, stop - start) + (stop - start).astype(np.uint64))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(30))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z in lower case.

    A text of fewer words gives its whole sequence as one shingle; one without
    words gives none.
    """
    found = _mixed(_word_hashes((text or "").encode("utf-8", "replace").lower()))
    if not len(found):
        return found
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        total += found[k : len(found) - size + 1 + k] * _STEPS[k]
    return np.unique(_mixed(total))


def _node(tokens: np.ndarray) -> int:
    return int.from_bytes(blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def list_sizes(tokens: np.ndarray, listed: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """How many documents hold each token, as counted; 1 for tokens that are not listed."""
    if not len(listed):
        return np.ones(len(tokens), np.int64)
    place = np.minimum(np.searchsorted(listed, tokens), len(listed) - 1)
    return np.where(listed[place] == tokens, uses[place], 1)


def rare_prefix(tokens: np.ndarray, listed: np.ndarray, uses: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The rare tokens of a set's cheapest prefix, and how many of them a similar set must share.

    ``tokens`` are in order, and ``uses`` are the counted list sizes of the ``listed``
    ones.  Zero shared tokens means that no prefix can promise any.
    """
    n = len(tokens)
    least = -(-n * percent // 100)  # of the set, so many tokens at least lie in any similar set
    sizes = list_sizes(tokens, listed, uses)
    is_rare = sizes < FREQUENT_FROM
    n_rare = np.cumsum(is_rare)[n - least :]
    # A prefix of n - least + k tokens shares k of them; those that are frequent don't count.
    promised = n_rare - (n - least)
    if promised.max() < 1:
        return tokens[is_rare], 0
    met = np.cumsum(np.where(is_rare, sizes - 1, 0))[n - least :]
    # Each candidate is met in as many lists as tokens are demanded, at least.
    candidates = met / np.maximum(promised, 1)
    cost = np.where(promised > 0, n_rare + met + candidates * n / SHINGLES_AN_ENTRY, np.inf)
    k = int(np.argmin(cost))
    head = slice(0, n - least + k + 1)
    return tokens[head][is_rare[head]], int(promised[k])


def _links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect all similar sets; a set is compared only with those not yet reached."""
    sizes = np.array([len(x) for x in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(int(tokens.max()) + 1, bool)
    free = np.ones(len(sets), bool)
    a, b = [], []
    rest_tokens, rest_owner, n_rest = tokens, owner, len(sets)
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first] = False
        queue = [first]
        while queue:
            x = queue.pop()
            n_free = int(free.sum())
            if not n_free:
                return a, b
            if n_free * 2 < n_rest:
                keep = free[rest_owner]
                rest_tokens, rest_owner, n_rest = rest_tokens[keep], rest_owner[keep], n_free
            own = tokens[starts[x] : starts[x] + sizes[x]]
            mark[own] = True
            shared = np.bincount(rest_owner[mark[rest_tokens]], minlength=len(sets))
            mark[own] = False
            near = np.flatnonzero(free & (shared * 100 >= percent * (sizes[x] + sizes - shared)))
            free[near] = False
            a += [int(nodes[x])] * len(near)
            b += nodes[near].tolist()
            queue += near.tolist()
    return a, b


def _pairs_of_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by token become pairs of the documents that share it; star tokens give one pair per document."""
    names = ["a", "b", "wanted"]

    def pairs(star: np.ndarray, token: np.ndarray, node: np.ndarray, n: np.ndarray, wanted: np.ndarray, percent: int) -> pa.RecordBatch:
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (star[1:] != star[:-1])
        first = np.flatnonzero(new)
        size = np.diff(first, append=len(token))
        begin = np.repeat(first, size)
        here = np.arange(len(token))
        star = star | np.repeat(size > LONG_LIST, size)  # a token rarer in shortest prefixes than in longer ones
        tied = star & (here > begin)
        a, b, k = [node[begin[tied]]], [node[tied]], [np.zeros(int(tied.sum()), np.int32)]
        step = 1
        while len(right := np.flatnonzero(~star & (here - begin >= step))):
            left = right - step
            small, large = np.minimum(n[left], n[right]), np.maximum(n[left], n[right])
            fit = small * 100 >= large * percent
            left, right = left[fit], right[fit]
            a.append(np.minimum(node[left], node[right]))
            b.append(np.maximum(node[left], node[right]))
            k.append(np.minimum(wanted[left], wanted[right]))
            step += 1
        return pa.record_batch([pa.array(np.concatenate(x)) for x in (a, b, k)], names=names)

    held: list[np.ndarray] | None = None
    percent = PERCENT
    for batch in batches:
        if not batch.num_rows:
            continue
        percent = batch.column("percent")[0].as_py()
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("star", "token", "node", "n", "wanted")]
        if held:
            columns = [np.concatenate(x) for x in zip(held, columns, strict=True)]
        star, token = columns[:2]
        last = int(np.flatnonzero((token != token[-1]) | (star != star[-1]))[-1]) + 1 if (token[0], star[0]) != (token[-1], star[-1]) else 0
        if last:
            yield pairs(*(x[:last] for x in columns), percent)
        if star[-1] and len(token) - last > 1:  # of an open star only its centre is needed
            yield pairs(*(x[last:] for x in columns), percent)
            last_rows = slice(last, last + 1)
        else:
            last_rows = slice(last, None)
        held = [x[last_rows] for x in columns]
    if held:
        yield pairs(*held, percent)


def _listed_tokens(heads: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted tokens that several documents hold, and how many do: those of the longest lists, ``most`` at most."""
    counts = materialize(heads.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1"))
    sizes = counts.groupBy(F.floor(F.log2("uses")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    kept, total = 62, 0
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        kept = row["bits"]
    rows = counts.where(F.col("uses") >= 2**kept).toPandas()
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.minimum(rows["uses"].to_numpy(np.int64)[order], 1 << 30).astype(np.int32)


def near_duplicate_classes(
    docs: DataFrame, words: int = WORDS, percent: int = PERCENT, most_listed: int = LISTED_TOKENS, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document row.

    Two documents link when their shingle sets have at least ``percent`` hundredths
    of their union in common.  ``component_id`` is the smallest doc_id that links
    reach, the document itself included.  Documents without words link with
    nothing, and rows without a doc_id get the smallest id of their class, or null.
    The list of counted tokens that travels to every task has a fixed greatest size.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("print"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            heads = [x[: len(x) - -(-len(x) * percent // 100) + 1].view(np.int64) for x in sets]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("print"),
                    pa.array([_node(x) for x in sets], pa.int64()),
                    pa.array([len(x) for x in sets], pa.int32()),
                    pa.array(heads, pa.list_(pa.int64())),
                ],
                names=["doc_id", "print", "node", "n", "head"],
            )

    described = materialize(texts.mapInArrow(describe, f"doc_id {kind}, print long, node long, n int, head array<long>"))
    common = _listed_tokens(described.select(F.explode("head").alias("token")), most_listed)

    def tokens_past_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            out = []
            for text in batch.column("text").to_pylist():
                tokens = shingle_set(text, words)
                head = len(tokens) - -(-len(tokens) * percent // 100) + 1
                if len(tokens) and (list_sizes(tokens[:head], *common) >= FREQUENT_FROM).any():
                    rare, _ = rare_prefix(tokens, *common, percent)
                    out.append(rare[rare > tokens[head - 1]])
            if out:
                yield pa.record_batch([pa.array(np.concatenate(out).view(np.int64))], names=["token"])

    # Common tokens lengthen a prefix; what that adds has not been counted yet.
    rest = _listed_tokens(texts.mapInArrow(tokens_past_head, "token long"), most_listed)
    listed = np.union1d(common[0], rest[0])
    uses = np.maximum(list_sizes(listed, *common), list_sizes(listed, *rest))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                tokens = shingle_set(text, words)
                if not len(tokens):
                    continue
                rare, wanted = rare_prefix(tokens, listed, uses, percent)
                star = tokens[: len(tokens) - -(-len(tokens) * percent // 100) + 1] if not wanted else tokens[:0]
                rows.append((_node(tokens), len(tokens), wanted or len(tokens), rare.view(np.int64), star.view(np.int64)))
            if rows:
                node, n, wanted, rare, star = zip(*rows, strict=True)
                longs = pa.list_(pa.int64())
                yield pa.record_batch(
                    [pa.array(node), pa.array(n, pa.int32()), pa.array(wanted, pa.int32()), pa.array(rare, longs), pa.array(star, longs)],
                    names=["node", "n", "wanted", "rare", "star"],
                )

    sets = texts.mapInArrow(prefixes, "node long, n int, wanted int, rare array<long>, star array<long>").dropDuplicates(["node"])
    tokens = sets.select(
        "node", "n", "wanted", F.explode(F.array(F.struct(F.lit(False).alias("star"), F.col("rare").alias("t")), F.struct(F.lit(True).alias("star"), F.col("star").alias("t")))).alias("x")
    ).select("node", "n", "wanted", "x.star", F.explode("x.t").alias("token"), F.lit(percent).alias("percent"))
    pairs = (
        tokens.repartition("token")
        .sortWithinPartitions("star", "token", "node")
        .mapInArrow(_pairs_of_lists, "a long, b long, wanted int")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.min("wanted").alias("wanted"))
        .where("shared >= wanted")
    )
    families = materialize(connected_components(pairs.select("a", "b")))

    sources = described.groupBy("node").agg(F.first("doc_id").alias("id"), F.first("print").alias("p"), F.first("n").alias("n"))
    found = materialize(families.join(sources, "node"))
    sizes = found.groupBy("root").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    members = found.join(sizes, "root")
    block = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    members = materialize(
        members.withColumn("block", block).select(
            "root",
            "id",
            "p",
            # A family of several blocks is compared two blocks at a time.
            F.expr(
                "if(blocks = 1, array(0), transform(filter(sequence(0, blocks - 1), j -> j != block),"
                " j -> least(j, block) * blocks + greatest(j, block)))"
            ).alias("cells"),
        )
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("root"), batch.column("cells"), pa.array([_node(x) for x in sets]), pa.array([x.tobytes() for x in sets])],
                names=["root", "cells", "node", "tokens"],
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes = None, {}

        def found() -> pa.RecordBatch:
            a, b = _links(np.array(list(nodes)), [np.frombuffer(x, np.uint64) for x in nodes.values()], percent)
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for root, cell, node, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (root, cell) != current:
                    if len(nodes) > 1:
                        yield found()
                    current, nodes = (root, cell), {}
                nodes[node] = tokens
        if len(nodes) > 1:
            yield found()

    candidates, _ = split_by_members(texts, F.col("print"), members.select("p"))
    links = (
        candidates.join(members, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("p")))
        .select("root", "cells", "text")
        .mapInArrow(tokenise, "root long, cells array<int>, node long, tokens binary")
        .select("root", F.explode("cells").alias("cell"), "node", "tokens")
        .repartition("root", "cell")
        .sortWithinPartitions("root", "cell")
        .mapInArrow(link, "a long, b long")
    )
    classes = connected_components(links)
    rows = described.select("doc_id", "n", "node").join(classes, "node", "left").select(
        "doc_id", "n", F.coalesce("root", "node").alias("class")
    )
    rows = materialize(rows)
    smallest = materialize(rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("component_id")))
    return rows.join(smallest, "class", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
