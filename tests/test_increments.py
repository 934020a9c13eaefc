"""Wide deliveries, digest-keyed stores, kept scores, resumed indicators, targeted repair and labels further ahead."""

import datetime as dt
import random

import pytest

from tickwise.operators import dataset, news, resume, wide_bars
from tickwise.operators.indicators import technical_features
from tickwise.plans import jobs
from tickwise.session import scratch_dir
from tickwise.sources.tables import NEWS, PRICES

BARS = "ticker string, date date, high double, low double, close double, volume double"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def at(n):
    return dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(n)


@pytest.fixture
def store(spark):
    return jobs.Store(spark, scratch_dir(spark, "increments"))


def test_payloads_with_text_after_the_object_are_unparsable(spark):
    # Made-up payloads; all but the first and the last are corrupted on purpose.
    good = '{"status": "ok", "articles": []}'
    payloads = [good, good + "]", good + "] x", good + "}", good + " {}", good + ', "b": 1', f"  {good}\n"]
    rows = [(i, 1, "A", at(0), p) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "response_id long, run_id long, ticker string, fetched_at timestamp, payload string")
    reasons = {r.response_id: r.response_reason for r in news.parse_responses(table).collect()}
    assert reasons == {0: None, 6: None} | dict.fromkeys(range(1, 6), "unparsable")


def test_wide_deliveries_give_the_same_bars_in_any_order(spark):
    fields, tickers = ["Close", "Open", "Volume", "Close", "High"], ["A", "A", "A", 'b,"c"', 'b,"c"']
    days = {"2024-01-02": ["1.5", "1", "7", "", ""], "2024-01-03": ["", "", "", "2", "1e12"], "2024-01-04": ["", "", "", "3", ""]}

    def lines(order):
        quoted = ['"' + t.replace('"', '""') + '"' for t in tickers]
        rows = [["Price", *(fields[i] for i in order)], ["Ticker", *(quoted[i] for i in order)]]
        rows += [[d, *(cells[i] for i in order)] for d, cells in days.items()]
        return spark.createDataFrame([(5, ",".join(row)) for row in (rows if order[0] == 0 else rows[::-1])], "run_id long, value string")

    for order in ([0, 1, 2, 3, 4], [4, 2, 0, 3, 1]):
        typed = wide_bars.typed_wide_bars(lines(order))
        found = {(r.ticker, r.date.day): (r.open, r.close, r.volume, r.reject_reason) for r in typed.collect()}
        assert found == {("A", 2): (1, 1.5, 7, None), ('b,"c"', 3): (None, None, None, "overflow"), ('b,"c"', 4): (None, 3, None, None)}
        assert wide_bars.first_deliveries(typed).count() == 2


def headlines(spark, *rows):
    return spark.createDataFrame([(t, at(0), title, None, None, 1, 0) for t, title in rows], NEWS)


def test_new_headlines_are_found_without_reading_stored_titles(spark, store):
    assert store.news.append_new(headlines(spark, ("A", "x"), ("A", "y"), ("B", "x"))) == 3
    new = store.news.new_rows(headlines(spark, ("A", "x"), ("B", "y"), ("A", "X"), ("A", "x ")))
    assert sorted((r.ticker, r.title) for r in new.collect()) == [("A", "X"), ("A", "x "), ("B", "y")]
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    stored = [line for line in plan.splitlines() if "Relation" in line]
    reads = [line for line in new._jdf.queryExecution().sparkPlan().toString().splitlines() if "ReadSchema" in line]
    assert stored and reads and all("title" not in line.split("ReadSchema")[1] for line in reads)


def test_titles_are_scored_once_per_scorer(spark, store):
    first = headlines(spark, ("A", "profit beats"), ("B", "profit beats"), ("A", "plunge"))
    scored = {r.title: (r.label, r.n_tickers) for r in jobs.score_new_titles(store, first).collect()}
    assert scored == {"profit beats": ("positive", 2), "plunge": ("negative", 1)}
    assert jobs.score_new_titles(store, first).count() == 0
    assert jobs.score_new_titles(store, headlines(spark, ("A", "plunge"), ("A", "Plunge"))).count() == 1
    assert jobs.score_new_titles(store, first, scorer="other").count() == 2
    assert store.title_scores.read().count() == 5


def test_extended_features_equal_a_full_build(spark, store):
    rng = random.Random(8)
    # Ticker A and B go on from their state, C gets a late bar, D is new; some closes and volumes are missing.
    value = lambda: None if rng.random() < 0.15 else round(rng.uniform(5, 9), 2)
    rows = [(t, day(n), 10.0, 4.0, value(), value()) for t in "ABCD" for n in range(90)]
    old = lambda r: r[0] != "D" and r[1] < day(50 if r[0] != "B" else 8) and not (r[0] == "C" and r[1] == day(30))
    table = lambda part: spark.createDataFrame([(*r[:2], None, *r[2:], 1) for r in part], "ticker string, date date, open double, high double, low double, close double, volume double, landing_id long")
    jobs.extend_price_features(store, table([r for r in rows if old(r)]))
    middle = [r for r in rows if not old(r) and r[1] < day(70)]
    last = [r for r in rows if r[1] >= day(70)]
    full = {(r.ticker, r.date): r for r in technical_features(spark.createDataFrame(rows, BARS)).collect()}
    for part, late in ((middle, "CD"), (last, "")):
        found = jobs.extend_price_features(store, table(part)).collect()
        assert len(found) == len(part) and {r.ticker for r in found if not r.resumed} == set(late)
        for r in found:
            for c in resume.PRICE_FEATURES:
                got, expected = r[c], full[r.ticker, r.date][c]
                same = got is expected if expected is None else got == pytest.approx(expected, rel=1e-9, abs=1e-9)
                assert same, (r.ticker, r.date, c, got, expected)
    assert jobs.extend_price_features(store, table(last)).count() == 0


def test_repair_recomputes_only_affected_tickers(spark, store):
    rng = random.Random(3)
    bars = [(t, day(n), None, 9.0, 4.0, round(rng.uniform(5, 8), 2), rng.uniform(1, 9), 1) for t in "ABC" for n in range(40)]
    table = lambda part: spark.createDataFrame([(*r[:2], *(None if x is None else float(x) for x in r[2:7]), 1) for r in part], "ticker string, date date, open double, high double, low double, close double, volume double, landing_id long")
    old = [r for r in bars if r[0] != "A" or r[1] < day(38)]
    none = headlines(spark).limit(0)
    jobs.repair_affected_features(store, table(old), none)
    again = jobs.repair_affected_features(store, table(bars), headlines(spark, ("B", "profit")).withColumn("published", news.F.lit(at(30))))
    found = {r.ticker: (r.n_new_bars, r.n_new_headlines, r.first_date, r.n_added, r.n_changed, r.n_removed) for r in again.collect()}
    assert found["B"] == (0, 1, day(30), 0, 1, 0) and found["A"][:4] == (2, 0, day(38), 2) and set(found) == {"A", "B"}
    full = dataset.complete_rows(dataset.feature_rows(store.prices.read(), store.news.read()))
    assert dataset.rebuild_changes(store.features.read(), full).count() == 0
    assert jobs.repair_affected_features(store, table(bars), none).count() == 0


def test_labels_further_ahead_are_unknown_at_the_end(spark):
    closes = [1.0, 3.0, 2.0, None, 5.0]
    table = spark.createDataFrame([("A", day(n), c) for n, c in enumerate(closes)], "ticker string, date date, close double")
    rows = dataset.horizon_labels(table, (1, 2)).orderBy("date").collect()
    assert [r.up_1 for r in rows] == [1, 0, None, 0, None] and [r.up_2 for r in rows] == [1, None, 1, None, None]


def test_fold_dates_are_fifths_of_the_distinct_dates(spark):
    table = spark.createDataFrame([(day(n),) for n in range(12)] * 2, "date date")
    assert dataset.fold_dates(table) == [day(2), day(4), day(7), day(9)]
    assert dataset.fold_dates(table.limit(0)) == []
