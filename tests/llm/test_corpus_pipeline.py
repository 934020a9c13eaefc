"""All stages of the corpus pipeline on hand-made documents."""

import random

import pytest

import corpus_pipeline
from tickwise.llm.batches import SENT_ROWS, SENT_ROWS_SETTING


def prose(seed: int, n: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n))


ITEM = prose(90, 40)
#: Made-up documents; the comment says what becomes of each.
DOCS = [
    (1, prose(1)),  # an exact copy apart from spaces; the longer one stays
    (2, prose(1).replace(" ", "  ")),
    (3, prose(2)),
    (4, prose(2) + " tail"),  # a near copy of document 3
    (5, prose(3) + " " + ITEM[:70] + "zz" + ITEM[72:] + " " + prose(4)),  # holds the benchmark item, with edits
    (6, None),
    (7, " \n"),  # equal to no text, and longer
    (8, prose(5)),
    (8, prose(5)),  # a repeated row
    (None, prose(6)),
]


@pytest.fixture
def folder(spark, data_dir, tmp_path):
    docs = spark.createDataFrame([(i, text, "extra", 1) for i, text in DOCS], "doc_id long, text string, kept string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Without labels the classifier has nothing to reject.
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_kind_of_document_meets_its_stage(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "ids", "text"]
    found = {r["doc_id"]: r["text"] for r in tokens.collect()}
    assert found == {2: DOCS[1][1], 3: DOCS[2][1], 7: " \n", 8: DOCS[7][1], None: DOCS[9][1]}
    assert tokens.count() == len(found)


def test_filters_keep_the_columns_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs.limit(0), folder)
        assert (kept.columns, kept.count()) == (docs.columns, 0), name


def test_only_texts_in_question_move_after_exact_copies_are_known(spark, tmp_path, monkeypatch):
    """One text in 300 has a copy; the join that drops it must not read all the others."""
    docs = spark.createDataFrame([(i, prose(i % 299, 5)) for i in range(300)], "doc_id long, text string")
    moved = []
    split = corpus_pipeline.split_by_members
    monkeypatch.setattr(corpus_pipeline, "split_by_members", lambda *a: moved.append(split(*a)) or moved[-1])
    assert corpus_pipeline.keep_first_copies(spark, docs, str(tmp_path)).count() == 299
    assert moved[0][0].count() == 1


def test_stages_send_few_texts_to_a_worker_at_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = spark.conf.get(SENT_ROWS_SETTING)
    try:
        for name, stage in corpus_pipeline.STAGES:
            for given, most in (("10000", SENT_ROWS), ("0", SENT_ROWS), ("10", 10)):
                spark.conf.set(SENT_ROWS_SETTING, given)
                stage(spark, docs.limit(0), folder)
                starts = spark.range(0, 3000, 1, 1).mapInArrow(lambda batches: (b.slice(0, 1) for b in batches), "id long").collect()
                assert [r.id for r in starts] == list(range(0, 3000, most)), name
    finally:
        spark.conf.set(SENT_ROWS_SETTING, before)
