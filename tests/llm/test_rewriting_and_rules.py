"""Fill-in-the-middle, periodic stretches and quality rules against brute force on small rows."""

import random
import re

import numpy as np
import pytest

from tickwise.llm import fill_in_middle, periodic_runs, quality_rules

SCHEMA = "doc_id long, text string, n long, runs string, score string, id long, words string"
#: Nulls, empty and blank texts, marks inside a text, repeated rows, and one long line.
TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "a é\nb\n\nc 😀 d\n"),
    (4, "a é\nb\n\nc 😀 d\n"),
    (None, "no\nid"),
    (5, "has <S> in it\nand more"),
    (6, "x y " * 3000),
    (7, "\n".join(f"line {i} of <P" for i in range(500))),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "a", "b", 9, "c") for i, t in TEXTS], SCHEMA)


def test_skip_list_finds_the_start_of_every_line():
    rng = random.Random(4)
    coins = np.random.default_rng(1)
    for n in (0, 1, 2, 5, 40, 700):
        widths = [rng.randint(1, 30) for _ in range(n)]
        lines = fill_in_middle.SkipList(widths, coins)
        assert [lines.start(i) for i in range(n + 1)] == [sum(widths[:i]) for i in range(n + 1)]


def test_fill_in_middle_moves_whole_lines_and_can_be_undone(docs):
    found = fill_in_middle.fill_in_middle(docs)
    rows = found.select("*", fill_in_middle.restored().alias("back")).collect()
    assert sorted(r["back"] for r in rows) == sorted(t or "" for _, t in TEXTS)
    for r in rows:
        lines = re.findall(r"[^\n]*\n|[^\n]+", r["back"])
        assert r["n"] == len(lines)
        if r["form"] == "plain":
            assert r["output"] == r["back"] and r["prefix_chars"] is None
            continue
        starts = {len("".join(lines[:i])) for i in range(len(lines) + 1)}
        assert {r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]} <= starts
        middle = r["back"][r["prefix_chars"] :][: r["middle_chars"]]
        assert r["output"].endswith("<M>" + middle)
    assert {r["doc_id"] for r in rows if r["form"] == "plain"} == {1, 2, 5}
    assert fill_in_middle.fill_in_middle(docs, fim_percent=0).where("form != 'plain'").count() == 0
    assert fill_in_middle.fill_in_middle(docs, spm_percent=0).where("form = 'spm'").count() == 0
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def plain_runs(words: list, least_words: int, least_copies: int) -> list[tuple[int, int, int]]:
    """For each period, the stretches that can't be extended and have no smaller period."""
    out = []
    for period in range(1, len(words) // least_copies + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, x in enumerate(same):
            if x:
                continue
            part = words[start : i + period]
            if i > start and len(part) >= max(least_words, least_copies * period):
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    out.append((start, len(part), period))
            start = i + 1
    return sorted(out)


def test_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(1500):
        words = [rng.randint(1, rng.choice((1, 2, 4))) for _ in range(rng.randint(0, 50))]
        if words and rng.random() < 0.5:
            a, p = rng.randrange(len(words)), rng.randint(1, 6)
            words = [words[min(i, a + (i - a) % p)] for i in range(len(words))]
        for least_words, least_copies in ((6, 4), (2, 2), (5, 3)):
            expected = plain_runs(words, least_words, least_copies)
            assert periodic_runs.find_runs(np.array(words, np.int64), least_words, least_copies) == expected


def test_collapsed_texts_keep_one_copy(docs):
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert rows[6]["collapsed"] == "x y" and [tuple(r) for r in rows[6]["runs"]] == [(0, 6000, 2)]
    assert rows[4]["collapsed"] == "a é b c 😀 d"
    assert rows[1]["collapsed"] == rows[2]["collapsed"] == rows[3]["collapsed"] == ""
    assert periodic_runs.collapse_runs(docs).count() == len(TEXTS)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_rule_counts_match_brute_force(spark, docs):
    rng = random.Random(5)
    made = [(i, "".join(rng.choices(["a", "b", "c", " ", "\n", "\t", "#", "é"], k=rng.randint(0, 400)))) for i in range(200)]
    table = spark.createDataFrame(made, "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    for r in quality_rules.rule_counts(quality_rules.with_words(table)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["body"])
        places: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
        lines = [line for line in r["body"].split("\n") if line.strip(" \t\r\x0b\f")]
        expected = (len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", r["body"])), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_wording_separates_good_texts_from_bad_on_held_out_labels(spark, data_dir, docs):
    table, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules.judge_quality(table, labels.where("doc_id % 3 > 0")).where("not base_failed")
    held_out = judged.join(labels.where("doc_id % 3 = 0 and toxic = 0"), "doc_id").groupBy("quality").agg({"kept": "count", "*": "count"})
    kept = judged.where("kept").join(labels.where("doc_id % 3 = 0 and toxic = 0"), "doc_id").groupBy("quality").count()
    total = {r["quality"]: r["count(1)"] for r in held_out.collect()}
    kept = {r["quality"]: r["count"] for r in kept.collect()}
    assert kept[1] > 0.97 * total[1] and kept.get(0, 0) < 0.05 * total[0]
    alone = quality_rules.judge_quality(docs, labels.limit(0)).collect()
    assert len(alone) == len(TEXTS) and all(r["kept"] != r["base_failed"] for r in alone)
    assert quality_rules.judge_quality(docs.limit(0), labels).count() == 0


def test_every_trusted_text_is_counted(spark):
    # Each text repeats a word of its own, so trusted ones can only differ in score when some of them are left out.
    docs = spark.createDataFrame([(i, f"word{i} " * 30) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in quality_rules.judge_quality(docs, labels).collect()}
    assert len({scores[i] for i in range(40)}) == 1
    assert min(scores[i] for i in range(40)) > max(scores[i] for i in range(40, 80))
