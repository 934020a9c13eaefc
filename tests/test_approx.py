"""Approximate queries against exact brute-force answers."""

import math

from tickwise.plans import queries as q
from tickwise.plans.reference_sql import ARTICLES_CTE, PRICE_CHAIN

from .frames import reference_frame


def test_return_quantiles_are_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.asset_class, r.year): r for r in q.approx_return_quantiles(spark, folder).collect()}
    values = reference_frame(
        folder,
        f"""{PRICE_CHAIN},
        s AS (SELECT ticker, date, CAST(close AS DOUBLE) AS close FROM stored_prices),
        c AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cx FROM s),
        r AS (SELECT ticker, date, cx / lag(cx) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM c)
        SELECT t.asset_class, year(r.date) AS year, r.ret FROM r JOIN tickers t USING (ticker)
        WHERE r.ret IS NOT NULL AND isfinite(r.ret)""",
    )
    groups = values.groupby(["asset_class", "year"])["ret"].apply(sorted).to_dict()
    assert set(groups) == set(got)
    for key, vals in groups.items():
        n = len(vals)
        row = got[key]
        assert row.n == n
        for qv, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks, (key, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (key, col)


def test_distinct_headlines_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.ticker: r for r in q.approx_distinct_headlines(spark, folder).collect()}
    exact = reference_frame(
        folder,
        f"""WITH {ARTICLES_CTE},
        a AS (SELECT DISTINCT response_id, position, ticker, title FROM accepted)
        SELECT ticker, count(*) AS n_articles,
               count(DISTINCT lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g'))) AS n_distinct
        FROM a GROUP BY ticker""",
    )
    assert set(exact["ticker"]) == set(got)
    for row in exact.itertuples():
        assert got[row.ticker].n_articles == row.n_articles
        assert abs(got[row.ticker].n_distinct - row.n_distinct) <= 0.05 * row.n_distinct
