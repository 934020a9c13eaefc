"""Rows that may be among many keys are told apart without moving the others."""

from pyspark.sql import functions as F

from tickwise.llm.membership import split_by_members


def test_members_and_few_others_are_singled_out(spark):
    rows = spark.range(20_000).select("id", F.lit("own").alias("bits")).unionByName(spark.sql("select null id, 'own' bits"))
    members = spark.range(0, 40_000, 100).select(F.xxhash64("id"))
    maybe, no = split_by_members(rows, F.xxhash64("id"), members)
    assert maybe.columns == no.columns == ["id", "bits"]
    found = {r.id for r in maybe.collect()}
    assert {*range(0, 20_000, 100)} <= found and len(found) < 210
    assert sorted(r.id or -1 for r in maybe.union(no).where("id != 0 or id is null").collect()) == [-1, *range(1, 20_000)]


def test_null_keys_and_no_members(spark):
    rows = spark.sql("select cast(null as bigint) k union all select 5L union all select -1L")
    maybe, no = split_by_members(rows, F.col("k"), spark.sql("select cast(null as bigint) m"))
    assert (maybe.count(), no.count()) == (0, 3)
    maybe, no = split_by_members(rows, F.col("k"), spark.sql("select -1L m"))
    assert ([r.k for r in maybe.collect()], no.count()) == ([-1], 2)
