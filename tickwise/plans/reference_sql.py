"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each ``*_SQL`` constant is a complete statement over views named after the
landed tables (tickers, bar_landings, news_responses, wire_articles,
score_requests).  They are written independently of the Spark operators --
row-number filters instead of partial limits, JSON path functions instead of
schema parsing, an exact weighted sum for the EMA -- so that comparing the two
checks the operators.  UTC days are taken with ``timezone('UTC', ts)``, so the
statements do not depend on the session time zone.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
STORE_CUT = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

FEATURE_COLUMNS = (
    "daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, sentiment_score, macd, stochastic"
)


def _div(a: str, b: str) -> str:
    return (
        f"(CASE WHEN ({b}) <> 0 THEN ({a}) / ({b}) WHEN ({b}) = 0 AND ({a}) > 0 THEN 'inf'::DOUBLE "
        f"WHEN ({b}) = 0 AND ({a}) < 0 THEN '-inf'::DOUBLE END)"
    )


def _nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _fits(c: str) -> str:
    return f"coalesce(abs({_nan_null(c)}) >= 1e12, false)"


# Typed landings: NaN as NULL, overflow flag, decimals for storable rows.
TYPED_LANDINGS_CTE = f"""
typed_landings AS (
  SELECT landing_id, run_id, fetched_at, ticker, date,
         ({_fits('open')} OR {_fits('high')} OR {_fits('low')} OR {_fits('close')} OR {_fits('volume')}) AS overflow,
         {_nan_null('open')} AS open_d, {_nan_null('high')} AS high_d, {_nan_null('low')} AS low_d,
         {_nan_null('close')} AS close_d, {_nan_null('volume')} AS volume_d
  FROM bar_landings
),
typed AS (
  SELECT landing_id, run_id, fetched_at, ticker, date, overflow,
         CASE WHEN NOT overflow THEN CAST(open_d AS DECIMAL(18,6)) END AS open,
         CASE WHEN NOT overflow THEN CAST(high_d AS DECIMAL(18,6)) END AS high,
         CASE WHEN NOT overflow THEN CAST(low_d AS DECIMAL(18,6)) END AS low,
         CASE WHEN NOT overflow THEN CAST(close_d AS DECIMAL(18,6)) END AS close,
         CASE WHEN NOT overflow THEN CAST(volume_d AS DECIMAL(18,6)) END AS volume
  FROM typed_landings
)"""


def stored_prices_cte(name: str = "stored_prices", where: str = "TRUE") -> str:
    return f"""
{name} AS (
  SELECT ticker, date, open, high, low, close, volume, landing_id, run_id, fetched_at
  FROM typed WHERE NOT overflow AND ({where})
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, landing_id) = 1
)"""


ISO_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})"

ARTICLES_CTE = f"""
responses AS (
  SELECT response_id, run_id, ticker, fetched_at, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'unparsable'
              WHEN coalesce(json_extract_string(payload, '$.status') <> 'ok', true)
                OR coalesce(json_type(payload, '$.articles') <> 'ARRAY', true) THEN 'error_response'
         END AS response_reason
  FROM news_responses
),
article_slots AS (
  SELECT response_id, run_id, ticker, fetched_at, payload,
         unnest(range(CAST(json_array_length(payload, '$.articles') AS BIGINT))) AS pos
  FROM responses WHERE response_reason IS NULL
),
articles AS (
  SELECT response_id, run_id, ticker, fetched_at, CAST(pos AS INTEGER) AS position,
         json_extract(payload, '$.articles[' || pos || ']') AS a
  FROM article_slots
),
checked AS (
  SELECT response_id, run_id, ticker, fetched_at, position,
         json_extract_string(a, '$.title') AS title,
         json_extract_string(a, '$.source.name') AS source_name,
         json_extract_string(a, '$.url') AS url,
         json_extract_string(a, '$.publishedAt') AS published_text,
         CASE WHEN coalesce(json_type(a) <> 'OBJECT', true) OR NOT json_exists(a, '$.title') THEN 'missing_title'
              WHEN json_extract_string(a, '$.title') IS NULL THEN 'null_title'
              WHEN NOT json_exists(a, '$.source') THEN 'missing_source'
              WHEN NOT json_exists(a, '$.url') THEN 'missing_url'
              WHEN json_extract_string(a, '$.publishedAt') IS NULL THEN 'missing_published'
              WHEN NOT regexp_full_match(json_extract_string(a, '$.publishedAt'), '{ISO_PATTERN}')
                OR TRY_CAST(json_extract_string(a, '$.publishedAt') AS TIMESTAMPTZ) IS NULL THEN 'bad_published'
         END AS reason
  FROM articles
),
accepted AS (
  SELECT response_id, run_id, ticker, fetched_at, position, title, source_name AS source, url,
         CAST(published_text AS TIMESTAMPTZ) AS published
  FROM checked WHERE reason IS NULL
)"""


def stored_news_cte(name: str = "stored_news", where: str = "TRUE") -> str:
    return f"""
{name} AS (
  SELECT ticker, published, title, source, url, response_id, position, run_id, fetched_at
  FROM accepted WHERE ({where})
  QUALIFY row_number() OVER (PARTITION BY ticker, title ORDER BY fetched_at, response_id, position) = 1
)"""


def scored_cte(news: str = "stored_news", name: str = "scored") -> str:
    return f"""
{name}_tokens AS (
  SELECT ticker, title, CAST(timezone('UTC', published) AS DATE) AS date,
         list_filter(string_split_regex(lower(substr(title, 1, 512)), '[^a-z]+'), lambda t: t <> '') AS toks
  FROM {news}
),
{name}_m AS (
  SELECT ticker, title, date,
         len(list_filter(toks, lambda t: t IN ('beats', 'surges', 'profit')))
           - len(list_filter(toks, lambda t: t IN ('recall', 'loss', 'plunge'))) AS m
  FROM {name}_tokens
),
{name} AS (
  SELECT ticker, title, date,
         CASE WHEN m > 0 THEN 'positive' WHEN m < 0 THEN 'negative' ELSE 'neutral' END AS label,
         least(1.0, 0.5 + 0.125 * abs(m))::DOUBLE AS score,
         CASE WHEN m > 0 THEN least(1.0, 0.5 + 0.125 * abs(m)) WHEN m < 0 THEN -least(1.0, 0.5 + 0.125 * abs(m))
              ELSE 0.0 END::DOUBLE AS signed_score
  FROM {name}_m
)"""


def daily_cte(scored: str = "scored", name: str = "daily") -> str:
    return f"""
{name} AS (
  SELECT ticker, date, avg(signed_score) AS sentiment_score, count(*) AS n_headlines
  FROM {scored} GROUP BY ticker, date
)"""


def features_cte(prices: str = "stored_prices", daily: str = "daily", name: str = "features") -> str:
    """Ten features and the label per stored bar, with the EMA as an exact weighted sum."""
    w = "PARTITION BY ticker ORDER BY date"
    w7 = f"({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    w14 = f"({w} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"
    w21 = f"({w} ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)"
    run = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f"""
{name}_s AS (
  SELECT p.ticker, p.date, CAST(p.high AS DOUBLE) AS high, CAST(p.low AS DOUBLE) AS low,
         CAST(p.close AS DOUBLE) AS close, CAST(p.volume AS DOUBLE) AS volume,
         coalesce(d.sentiment_score, 0.0) AS sentiment_score,
         row_number() OVER (PARTITION BY p.ticker ORDER BY p.date) AS rn
  FROM {prices} p LEFT JOIN {daily} d ON p.ticker = d.ticker AND p.date = d.date
),
{name}_c AS (
  SELECT *, last_value(close IGNORE NULLS) OVER {run} AS cx, last_value(volume IGNORE NULLS) OVER {run} AS vx,
         close - lag(close) OVER ({w}) AS delta
  FROM {name}_s
),
{name}_ema AS (
  SELECT a.ticker, a.date,
         sum(CASE WHEN b.close IS NOT NULL THEN pow(11.0 / 13.0, a.rn - b.rn) * b.close END)
           / sum(CASE WHEN b.close IS NOT NULL THEN pow(11.0 / 13.0, a.rn - b.rn) END) AS ema_12,
         sum(CASE WHEN b.close IS NOT NULL THEN pow(25.0 / 27.0, a.rn - b.rn) * b.close END)
           / sum(CASE WHEN b.close IS NOT NULL THEN pow(25.0 / 27.0, a.rn - b.rn) END) AS ema_26
  FROM {name}_s a JOIN {name}_s b ON a.ticker = b.ticker AND b.rn <= a.rn AND b.rn > a.rn - 3000
  GROUP BY a.ticker, a.date
),
{name}_f AS (
  SELECT ticker, date, c.close, c.volume, c.sentiment_score, c.rn,
         {_div('c.cx', f'lag(c.cx) OVER ({w})')} - 1 AS daily_return,
         {_div('c.vx', f'lag(c.vx) OVER ({w})')} - 1 AS volume_change,
         CASE WHEN count(CASE WHEN isfinite(c.close) THEN 1 END) OVER {w7} = 7 THEN avg(c.close) OVER {w7} END AS ma_7,
         CASE WHEN count(CASE WHEN isfinite(c.close) THEN 1 END) OVER {w21} = 21 THEN avg(c.close) OVER {w21} END AS ma_21,
         CASE WHEN c.rn >= 14 THEN avg(CASE WHEN c.delta > 0 THEN c.delta ELSE 0 END) OVER {w14} END AS g,
         CASE WHEN c.rn >= 14 THEN avg(CASE WHEN c.delta < 0 THEN -c.delta ELSE 0 END) OVER {w14} END AS l,
         CASE WHEN count(c.low) OVER {w14} = 14 AND count(c.high) OVER {w14} = 14 AND c.close IS NOT NULL
              THEN 100 * {_div('c.close - min(c.low) OVER ' + w14, 'max(c.high) OVER ' + w14 + ' - min(c.low) OVER ' + w14)}
         END AS stochastic,
         CASE WHEN lead(c.close) OVER ({w}) > c.close THEN 1 ELSE 0 END AS target,
         e.ema_12 - e.ema_26 AS macd
  FROM {name}_c c JOIN {name}_ema e USING (ticker, date)
),
{name} AS (
  SELECT ticker, date, close, volume, daily_return, ma_7, ma_21, {_div('ma_7', 'ma_21')} AS ma_ratio,
         CASE WHEN g + l <> 0 THEN 100 * g / (g + l) END AS rsi,
         CASE WHEN count(CASE WHEN isfinite(daily_return) THEN 1 END) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
              THEN stddev_samp(daily_return) OVER ({w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS volatility_7,
         volume_change, sentiment_score, macd, stochastic, CAST(target AS INTEGER) AS target
  FROM {name}_f
)"""


def training_cte(features: str = "features", name: str = "training") -> str:
    return f"""
{name}_clean AS (
  SELECT ticker, date, {FEATURE_COLUMNS}, target FROM {features}
  WHERE daily_return IS NOT NULL AND ma_7 IS NOT NULL AND ma_21 IS NOT NULL AND ma_ratio IS NOT NULL
    AND rsi IS NOT NULL AND volatility_7 IS NOT NULL AND volume_change IS NOT NULL
    AND sentiment_score IS NOT NULL AND macd IS NOT NULL AND stochastic IS NOT NULL AND target IS NOT NULL
),
{name}_dates AS (
  SELECT date, row_number() OVER (ORDER BY date) - 1 AS idx, count(*) OVER () AS n
  FROM (SELECT DISTINCT date FROM {name}_clean)
),
{name}_cutoff AS (
  SELECT n AS n_dates, idx AS cutoff_index, date AS cutoff_date, idx + 1 AS n_train_dates
  FROM {name}_dates WHERE idx = CAST(floor(n * 0.8) AS BIGINT)
),
{name} AS (
  SELECT c.*, CASE WHEN c.date <= k.cutoff_date THEN 'train' ELSE 'test' END AS split
  FROM {name}_clean c CROSS JOIN {name}_cutoff k
)"""


PRICE_CHAIN = f"WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()}"
NEWS_CHAIN = f"WITH {ARTICLES_CTE},{stored_news_cte()}"
FULL_CHAIN = (
    f"WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()},"
    f"{scored_cte()},{daily_cte()},{features_cte()},{training_cte()}"
)

INGEST_PRICE_BARS_SQL = f"{PRICE_CHAIN} SELECT ticker, date, open, high, low, close, volume, landing_id FROM stored_prices"

CONFORM_PRICE_ROWS_SQL = f"""WITH {TYPED_LANDINGS_CTE}
SELECT DISTINCT landing_id, run_id, fetched_at, ticker, date, open, high, low, close, volume,
       CASE WHEN overflow THEN 'overflow' END AS reject_reason
FROM typed"""

APPEND_PRICES_SQL = f"""WITH {TYPED_LANDINGS_CTE},
{stored_prices_cte('before_cut', f'fetched_at < {STORE_CUT}')},
{stored_prices_cte('after_cut', f'fetched_at >= {STORE_CUT}')}
SELECT ticker, date, open, high, low, close, volume, landing_id FROM after_cut a
WHERE NOT EXISTS (SELECT 1 FROM before_cut b WHERE b.ticker = a.ticker AND b.date = a.date)"""

DAILY_RETURN_SQL = f"""{PRICE_CHAIN},
s AS (SELECT ticker, date, CAST(close AS DOUBLE) AS close FROM stored_prices),
c AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cx FROM s)
SELECT ticker, date, close, {_div('cx', 'lag(cx) OVER (PARTITION BY ticker ORDER BY date)')} - 1 AS daily_return FROM c"""

VOLUME_CHANGE_SQL = f"""{PRICE_CHAIN},
s AS (SELECT ticker, date, CAST(volume AS DOUBLE) AS volume FROM stored_prices),
c AS (SELECT *, last_value(volume IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vx FROM s)
SELECT ticker, date, volume, {_div('vx', 'lag(vx) OVER (PARTITION BY ticker ORDER BY date)')} - 1 AS volume_change FROM c"""

_PRICE_FEATURES = f"WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()},{scored_cte()},{daily_cte()},{features_cte()}"

TECHNICAL_FEATURES_SQL = f"""{_PRICE_FEATURES}
SELECT ticker, date, close, volume, daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic
FROM features"""

MOVING_AVERAGES_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, ma_7, ma_21, ma_ratio FROM features"
VOLATILITY_7_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, daily_return, volatility_7 FROM features"
RSI_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, rsi FROM features"
MACD_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, macd FROM features"
STOCHASTIC_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, stochastic FROM features"
NEXT_DAY_TARGET_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, target FROM features"
EMA_SQL = f"""{_PRICE_FEATURES}
SELECT s.ticker, s.date, s.close, e.ema_12, e.ema_26 FROM features_s s JOIN features_ema e USING (ticker, date)"""

RECENT_BARS_SQL = f"""{PRICE_CHAIN}
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS INTEGER) AS rank, date,
       CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume
FROM stored_prices QUALIFY rank <= 5"""

CORRECTED_BAR_AUDIT_SQL = f"""WITH {TYPED_LANDINGS_CTE},
v AS (SELECT DISTINCT landing_id, fetched_at, ticker, date, open, high, low, close, volume FROM typed WHERE NOT overflow),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, landing_id) AS first_rank,
             row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, landing_id DESC) AS last_rank
      FROM v),
k AS (SELECT * FROM r WHERE first_rank = 1),
l AS (SELECT * FROM r WHERE last_rank = 1)
SELECT k.ticker, k.date, k.landing_id AS kept_landing_id,
       (SELECT count(*) FROM v WHERE v.ticker = k.ticker AND v.date = k.date) AS n_landings,
       (SELECT count(*) FROM (SELECT DISTINCT open, high, low, close, volume FROM v
                               WHERE v.ticker = k.ticker AND v.date = k.date)) AS n_versions,
       CAST(k.close AS DOUBLE) AS kept_close, CAST(l.close AS DOUBLE) AS last_close,
       (SELECT max(abs(CAST(v.close AS DOUBLE) - CAST(k.close AS DOUBLE))) FROM v
         WHERE v.ticker = k.ticker AND v.date = k.date) AS max_close_diff
FROM k JOIN l ON k.ticker = l.ticker AND k.date = l.date
WHERE EXISTS (SELECT 1 FROM v WHERE v.ticker = k.ticker AND v.date = k.date
              AND (v.open, v.high, v.low, v.close, v.volume) IS DISTINCT FROM (k.open, k.high, k.low, k.close, k.volume))"""

LATE_ARRIVALS_SQL = f"""{PRICE_CHAIN},
d AS (SELECT ticker, date, landing_id, run_id,
             CAST(ceil(date_diff('day', DATE '2000-01-07', date) / 7.0) AS BIGINT) AS due_run_id
      FROM stored_prices)
SELECT ticker, date, landing_id, run_id, due_run_id, run_id - due_run_id AS runs_late FROM d WHERE run_id > due_run_id"""

LANDING_QUALITY_SUMMARY_SQL = f"""{PRICE_CHAIN},
runs AS (SELECT run_id, count(*) AS n_rows, count(DISTINCT landing_id) AS n_landings FROM bar_landings GROUP BY run_id),
rej AS (SELECT run_id, count(DISTINCT landing_id) AS n_rejected FROM typed WHERE overflow GROUP BY run_id),
st AS (SELECT run_id, count(*) AS n_stored FROM stored_prices GROUP BY run_id)
SELECT r.run_id, r.n_rows, r.n_landings, r.n_rows - r.n_landings AS n_copies,
       CAST(coalesce(j.n_rejected, 0) AS BIGINT) AS n_rejected, CAST(coalesce(s.n_stored, 0) AS BIGINT) AS n_stored,
       CAST(r.n_landings - coalesce(j.n_rejected, 0) - coalesce(s.n_stored, 0) AS BIGINT) AS n_ignored
FROM runs r LEFT JOIN rej j USING (run_id) LEFT JOIN st s USING (run_id)"""

ASSET_UNIVERSE_SQL = """
WITH u AS (SELECT ticker, asset_class,
                  regexp_replace(regexp_replace(search_phrase, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS search_phrase
           FROM tickers)
SELECT ticker, asset_class, search_phrase, coalesce(length(search_phrase) > 0, false) AS has_phrase,
       asset_class = 'crypto' AS trades_weekends
FROM u"""

HIGH_WATERMARK_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()}
SELECT t.ticker, (SELECT max(date) FROM stored_prices p WHERE p.ticker = t.ticker) AS last_date,
       (SELECT max(published) FROM stored_news n WHERE n.ticker = t.ticker) AS last_published
FROM tickers t"""

_BEFORE_CUT_PRICES = f"WITH {TYPED_LANDINGS_CTE},{stored_prices_cte('stored_prices', f'fetched_at < {STORE_CUT}')}"

PRICE_FETCH_WINDOW_SQL = f"""{_BEFORE_CUT_PRICES},
m AS (SELECT t.ticker, (SELECT max(date) FROM stored_prices p WHERE p.ticker = t.ticker) AS last_date FROM tickers t)
SELECT ticker, last_date,
       coalesce(last_date + 1, CAST(timezone('UTC', {AS_OF}) AS DATE) - 730) AS start_date,
       CAST(timezone('UTC', {AS_OF}) AS DATE) AS end_before
FROM m"""

NEWS_FETCH_WINDOW_SQL = f"""{_BEFORE_CUT_PRICES},
m AS (SELECT t.ticker, (SELECT max(date) FROM stored_prices p WHERE p.ticker = t.ticker) AS last_date FROM tickers t)
SELECT ticker, last_date, coalesce(last_date + 1, CAST(timezone('UTC', {AS_OF}) AS DATE) - 30) AS start_date FROM m"""

_NEWS_MARK = f"""WITH {ARTICLES_CTE},{stored_news_cte('stored_news', f'fetched_at < {STORE_CUT}')},
news_mark AS (
  SELECT t.ticker, (SELECT max(published) FROM stored_news n WHERE n.ticker = t.ticker) AS last_published FROM tickers t),
news_window AS (
  SELECT ticker, last_published,
         coalesce(CAST(timezone('UTC', last_published) AS DATE) + 1, CAST(timezone('UTC', {AS_OF}) AS DATE) - 30) AS start_date
  FROM news_mark)"""

NEWS_FETCH_WINDOW_NEWS_MARK_SQL = f"{_NEWS_MARK} SELECT ticker, last_published, start_date FROM news_window"

_WIRE_MATCH = """
phr AS (
  SELECT ticker,
         list_distinct(list_filter(string_split_regex(lower(regexp_replace(regexp_replace(search_phrase,
           '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), '[^a-z0-9]+'), lambda x: x <> '')) AS pt
  FROM tickers),
art AS (
  SELECT article_id, published, title, source, url,
         list_filter(string_split_regex(lower(concat_ws(' ', title, summary)), '[^a-z0-9]+'), lambda x: x <> '') AS at
  FROM wire_articles WHERE lower(trim(lang)) = 'en' AND published IS NOT NULL)"""

BACKFILL_NEWS_FROM_WIRE_SQL = f"""WITH {ARTICLES_CTE},{stored_news_cte()},{_WIRE_MATCH}
SELECT p.ticker, a.published, a.title, a.source, a.url, a.article_id
FROM phr p JOIN art a ON len(p.pt) > 0 AND list_has_all(a.at, p.pt)
WHERE a.title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_news s WHERE s.ticker = p.ticker AND s.title = a.title)
QUALIFY row_number() OVER (PARTITION BY p.ticker, a.title ORDER BY a.published, a.article_id) = 1"""

MATCH_NEWS_TO_TICKERS_SQL = f"""{_NEWS_MARK},{_WIRE_MATCH}
SELECT p.ticker, a.article_id, a.published, a.title
FROM phr p JOIN news_window w USING (ticker) JOIN art a
  ON len(p.pt) > 0 AND list_has_all(a.at, p.pt) AND CAST(timezone('UTC', a.published) AS DATE) >= w.start_date"""

INCREMENTAL_PRICES_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},
{stored_prices_cte('before_cut', f'fetched_at < {STORE_CUT}')},
win AS (SELECT t.ticker, coalesce((SELECT max(date) FROM before_cut b WHERE b.ticker = t.ticker) + 1,
                                  CAST(timezone('UTC', {AS_OF}) AS DATE) - 730) AS start_date FROM tickers t)
SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume
FROM stored_prices p JOIN win w USING (ticker)
WHERE p.date >= w.start_date AND p.date < CAST(timezone('UTC', {AS_OF}) AS DATE)"""

FRESHNESS_REPORT_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()},
b AS (SELECT ticker, count(*) AS n_bars, max(date) AS last_date FROM stored_prices GROUP BY ticker),
n AS (SELECT ticker, count(*) AS n_headlines, max(published) AS last_published FROM stored_news GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(b.n_bars, 0) AS BIGINT) AS n_bars, CAST(coalesce(n.n_headlines, 0) AS BIGINT) AS n_headlines,
       b.last_date, n.last_published,
       CAST(date_diff('day', b.last_date, CAST(timezone('UTC', {AS_OF}) AS DATE)) AS INTEGER) AS days_since_bar,
       coalesce(date_diff('day', b.last_date, CAST(timezone('UTC', {AS_OF}) AS DATE)) > 7, true) AS stale
FROM tickers t LEFT JOIN b USING (ticker) LEFT JOIN n USING (ticker)"""

SHORT_HISTORY_TICKERS_SQL = f"""{PRICE_CHAIN},
b AS (SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date FROM stored_prices GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(b.n_bars, 0) AS BIGINT) AS n_bars, b.first_date, b.last_date, t.listed_on
FROM tickers t LEFT JOIN b USING (ticker) WHERE coalesce(b.n_bars, 0) < 21"""

INGEST_NEWS_RESPONSES_SQL = f"{NEWS_CHAIN} SELECT ticker, published, title, source, url, response_id, position FROM stored_news"

FLATTEN_NEWS_ARTICLES_SQL = f"""WITH {ARTICLES_CTE}
SELECT DISTINCT response_id, position, ticker, fetched_at, title, source_name, url, published_text FROM checked"""

REJECT_BAD_ARTICLES_SQL = f"""WITH {ARTICLES_CTE}
SELECT DISTINCT response_id, ticker, CAST(NULL AS INTEGER) AS position, response_reason AS reason
FROM responses WHERE response_reason IS NOT NULL
UNION ALL
SELECT DISTINCT response_id, ticker, position, reason FROM checked WHERE reason IS NOT NULL"""

APPEND_NEWS_SQL = f"""WITH {ARTICLES_CTE},
{stored_news_cte('before_cut', f'fetched_at < {STORE_CUT}')},
{stored_news_cte('after_cut', f'fetched_at >= {STORE_CUT}')}
SELECT ticker, published, title, source, url, response_id, position FROM after_cut a
WHERE NOT EXISTS (SELECT 1 FROM before_cut b WHERE b.ticker = a.ticker AND b.title = a.title)"""

INCREMENTAL_NEWS_SQL = f"""WITH {ARTICLES_CTE},
{stored_news_cte('before_cut', f'fetched_at < {STORE_CUT}')},
{stored_news_cte('available', 'true')},
win AS (SELECT DISTINCT t.ticker,
               coalesce((SELECT CAST(timezone('UTC', max(published)) AS DATE) FROM before_cut b WHERE b.ticker = t.ticker),
                        CAST(timezone('UTC', {AS_OF}) AS DATE) - 30) AS start_date FROM tickers t)
SELECT a.ticker, a.published, a.title, a.source, a.url, w.start_date
FROM available a JOIN win w USING (ticker)
WHERE CAST(timezone('UTC', a.published) AS DATE) >= w.start_date AND a.published < {AS_OF}
  AND NOT EXISTS (SELECT 1 FROM before_cut b WHERE b.ticker = a.ticker AND b.title = a.title)"""

NEWS_LANDING_SUMMARY_SQL = f"""{NEWS_CHAIN},
r AS (SELECT run_id, count(DISTINCT response_id) AS n_responses,
             count(DISTINCT CASE WHEN response_reason = 'unparsable' THEN response_id END) AS n_unparsable,
             count(DISTINCT CASE WHEN response_reason = 'error_response' THEN response_id END) AS n_error
      FROM responses GROUP BY run_id),
a AS (SELECT run_id, count(*) AS n_articles, count(reason) AS n_rejected
      FROM (SELECT DISTINCT run_id, response_id, position, reason FROM checked) GROUP BY run_id),
s AS (SELECT run_id, count(*) AS n_stored FROM stored_news GROUP BY run_id)
SELECT r.run_id, r.n_responses, r.n_unparsable, r.n_error,
       CAST(coalesce(a.n_articles, 0) AS BIGINT) AS n_articles, CAST(coalesce(a.n_rejected, 0) AS BIGINT) AS n_rejected,
       CAST(coalesce(s.n_stored, 0) AS BIGINT) AS n_stored,
       CAST(coalesce(a.n_articles, 0) - coalesce(a.n_rejected, 0) - coalesce(s.n_stored, 0) AS BIGINT) AS n_repeated
FROM r LEFT JOIN a USING (run_id) LEFT JOIN s USING (run_id)"""

PREPARE_HEADLINES_SQL = f"""{NEWS_CHAIN}
SELECT ticker, title, substr(title, 1, 512) AS title_512, CAST(timezone('UTC', published) AS DATE) AS date FROM stored_news"""

SCORE_HEADLINES_SQL = f"{NEWS_CHAIN},{scored_cte()} SELECT ticker, title, date, label, score, signed_score FROM scored"

DAILY_SENTIMENT_SQL = f"{NEWS_CHAIN},{scored_cte()},{daily_cte()} SELECT * FROM daily"

JOIN_SENTIMENT_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()},{scored_cte()},{daily_cte()}
SELECT p.ticker, p.date, coalesce(d.sentiment_score, 0.0) AS sentiment_score
FROM stored_prices p LEFT JOIN daily d ON p.ticker = d.ticker AND p.date = d.date"""

ORPHAN_HEADLINES_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()}
SELECT n.ticker, CAST(timezone('UTC', n.published) AS DATE) AS date, count(*) AS n_headlines
FROM stored_news n
WHERE NOT EXISTS (SELECT 1 FROM stored_prices p WHERE p.ticker = n.ticker AND p.date = CAST(timezone('UTC', n.published) AS DATE))
GROUP BY 1, 2"""

COMPLETE_ROWS_SQL = f"{FULL_CHAIN} SELECT * FROM training_clean"
TRAINING_SET_SQL = f"{FULL_CHAIN} SELECT * FROM training"
SPLIT_CUTOFF_SQL = f"{FULL_CHAIN} SELECT * FROM training_cutoff"
CHRONO_SPLIT_SQL = f"{FULL_CHAIN} SELECT ticker, date, split FROM training"
FEATURE_MATRIX_SQL = f"""{FULL_CHAIN}
SELECT ticker, date, [{FEATURE_COLUMNS}] AS features, target AS label, split FROM training"""

CLASS_WEIGHT_SQL = f"""{FULL_CHAIN},
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n_neg, count(*) FILTER (WHERE target = 1) AS n_pos
      FROM training WHERE split = 'train')
SELECT n_neg, n_pos, CASE WHEN n_pos > 0 THEN n_neg / n_pos END AS scale_pos_weight FROM c"""

CLASS_BALANCE_SQL = f"""{FULL_CHAIN}
SELECT split, target, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM training GROUP BY split, target"""

_INF_CELLS = " + ".join(
    f"CAST(coalesce(isinf({c}), false) AS INTEGER)" for c in FEATURE_COLUMNS.split(", ")
)

INFINITY_AUDIT_SQL = f"""{FULL_CHAIN},
s AS (SELECT 'train' AS split UNION ALL SELECT 'test'),
x AS (SELECT split, {_INF_CELLS} AS k FROM training)
SELECT s.split, CAST(coalesce(sum(x.k), 0) AS BIGINT) AS n_inf_cells, count(*) FILTER (WHERE x.k > 0) AS n_inf_rows
FROM s LEFT JOIN x USING (split) GROUP BY s.split"""

INFINITE_FEATURE_ROWS_SQL = f"""{FULL_CHAIN}
SELECT ticker, date, split, CAST({_INF_CELLS} AS INTEGER) AS n_inf_cells, volume_change
FROM training WHERE {_INF_CELLS} > 0"""

SPLIT_AUDIT_SQL = f"""{FULL_CHAIN},
a AS (SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test,
             max(date) FILTER (WHERE split = 'train') AS train_max_date, min(date) FILTER (WHERE split = 'test') AS test_min_date
      FROM training)
SELECT *, train_max_date < test_min_date AS ordered FROM a"""

SENTIMENT_COVERAGE_SQL = f"""{FULL_CHAIN},
a AS (SELECT count(*) FILTER (WHERE sentiment_score = 0) AS n_zero, count(*) AS n_total FROM training_clean)
SELECT n_zero, n_total, CASE WHEN n_total > 0 THEN 100.0 * n_zero / n_total END AS pct_zero FROM a"""

TABLE_PROFILE_SQL = f"""{FULL_CHAIN}
SELECT 'prices' AS table_name, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(date) AS first_date, max(date) AS last_date FROM stored_prices
UNION ALL
SELECT 'news', count(*), count(DISTINCT ticker), min(CAST(timezone('UTC', published) AS DATE)), max(CAST(timezone('UTC', published) AS DATE)) FROM stored_news
UNION ALL
SELECT 'features', count(*), count(DISTINCT ticker), min(date), max(date) FROM training"""

LATEST_FEATURES_SQL = f"""{FULL_CHAIN}
SELECT ticker, date AS feature_date, daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change,
       sentiment_score, macd, stochastic
FROM training QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""

DIRECTION_CONFIDENCE_SQL = f"""{FULL_CHAIN},
l AS (SELECT ticker, date AS feature_date, 1 - stochastic / 100 AS p FROM training
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)
SELECT ticker, CASE WHEN p > 0.5 THEN 'up' ELSE 'down' END AS direction,
       round_even(CASE WHEN p > 0.5 THEN p ELSE 1 - p END, 4) AS confidence,
       CAST(timezone('UTC', {AS_OF}) AS DATE) + 1 AS prediction_date, feature_date
FROM l"""

LOOKUP_REQUESTS_SQL = f"""{FULL_CHAIN},
l AS (SELECT ticker, date AS feature_date FROM training QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1)
SELECT r.request_id, r.ticker, l.ticker IS NOT NULL AS found, l.feature_date
FROM score_requests r LEFT JOIN l ON r.ticker = l.ticker"""

DRIFT_SPLIT_SQL = f"""{FULL_CHAIN}
SELECT ticker, date, daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic,
       CASE WHEN CAST(date AS TIMESTAMP) >= timezone('UTC', {AS_OF}) - INTERVAL 30 DAY THEN 'current' ELSE 'reference' END AS period
FROM training"""

DRIFT_FEATURE_PROFILE_SQL = f"""WITH d AS ({DRIFT_SPLIT_SQL}),
l AS (UNPIVOT d ON daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic
      INTO NAME feature VALUE value)
SELECT period, feature, count(*) FILTER (WHERE isfinite(value)) AS n, count(*) FILTER (WHERE isinf(value)) AS n_inf,
       avg(value) FILTER (WHERE isfinite(value)) AS mean, stddev_samp(value) FILTER (WHERE isfinite(value)) AS stddev,
       min(value) FILTER (WHERE isfinite(value)) AS min, max(value) FILTER (WHERE isfinite(value)) AS max
FROM l GROUP BY period, feature"""

_STAND_IN = f"""{FULL_CHAIN},
h AS (SELECT target AS actual, CASE WHEN 1 - stochastic / 100 > 0.5 THEN 1 ELSE 0 END AS predicted
      FROM training WHERE split = 'test')"""

CLASSIFICATION_METRICS_SQL = f"""{_STAND_IN},
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
             count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
             count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
             count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM h),
m AS (SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c WHERE n > 0)
SELECT n, tp, fp, fn, tn, CAST(accuracy AS DOUBLE) AS accuracy, CAST(precision AS DOUBLE) AS precision,
       CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS DOUBLE) AS f1
FROM m"""

CONFUSION_MATRIX_SQL = f"""{_STAND_IN},
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p))
SELECT CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       count(h.actual) AS n
FROM cells c LEFT JOIN h ON h.actual = c.actual AND h.predicted = c.predicted
GROUP BY c.actual, c.predicted"""


def _before_cut_training() -> str:
    return (
        f"{TYPED_LANDINGS_CTE},{stored_prices_cte('old_prices', f'fetched_at < {STORE_CUT}')},"
        f"{stored_news_cte('old_news', f'fetched_at < {STORE_CUT}')},{scored_cte('old_news', 'old_scored')},"
        f"{daily_cte('old_scored', 'old_daily')},{features_cte('old_prices', 'old_daily', 'old_features')},"
        f"{training_cte('old_features', 'old_training')}"
    )


APPEND_FEATURES_SQL = f"""{FULL_CHAIN},{_before_cut_training().replace(TYPED_LANDINGS_CTE + ',', '', 1)}
SELECT ticker, date, {FEATURE_COLUMNS}, target FROM training t
WHERE NOT EXISTS (SELECT 1 FROM old_training o WHERE o.ticker = t.ticker AND o.date = t.date)"""


def _differs(a: str, b: str) -> str:
    return (
        f"(CASE WHEN {a} IS NULL AND {b} IS NULL THEN 0 WHEN {a} IS NULL OR {b} IS NULL THEN 1 "
        f"WHEN {a} = {b} THEN 0 WHEN isinf({a}) OR isinf({b}) THEN 1 "
        f"WHEN abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})) THEN 1 ELSE 0 END)"
    )


_CHANGED = " + ".join(
    _differs(f"CAST(o.{c} AS DOUBLE)", f"CAST(t.{c} AS DOUBLE)") for c in FEATURE_COLUMNS.split(", ") + ["target"]
)

STALE_FEATURE_ROWS_SQL = f"""{FULL_CHAIN},{_before_cut_training().replace(TYPED_LANDINGS_CTE + ',', '', 1)},
j AS (SELECT o.ticker, o.date, o.target AS stored_target, t.target AS fresh_target,
             o.sentiment_score AS stored_sentiment, t.sentiment_score AS fresh_sentiment,
             CAST({_CHANGED} AS INTEGER) AS n_changed
      FROM old_training o JOIN training t ON o.ticker = t.ticker AND o.date = t.date)
SELECT * FROM j WHERE n_changed > 0"""

REBUILD_FEATURES_SQL = f"""{FULL_CHAIN},{_before_cut_training().replace(TYPED_LANDINGS_CTE + ',', '', 1)}
SELECT coalesce(t.ticker, o.ticker) AS ticker, coalesce(t.date, o.date) AS date,
       CASE WHEN o.ticker IS NULL THEN 'added' WHEN t.ticker IS NULL THEN 'removed' ELSE 'changed' END AS action,
       o.target AS stored_target, {", ".join("t." + c for c in FEATURE_COLUMNS.split(", "))}, t.target
FROM old_training o FULL JOIN training t ON o.ticker = t.ticker AND o.date = t.date
WHERE o.ticker IS NULL OR t.ticker IS NULL OR {_CHANGED} > 0"""

GRADE_PAST_PREDICTIONS_SQL = f"""{FULL_CHAIN},
outcomes AS (SELECT ticker, date, fetched_at, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close
             FROM stored_prices),
usable AS (SELECT f.ticker, f.date, n.fetched_at, CASE WHEN 1 - f.stochastic / 100 > 0.5 THEN 'up' ELSE 'down' END AS direction,
                  CASE WHEN n.next_close > n.close THEN 'up' WHEN n.next_close <= n.close THEN 'down' END AS outcome
           FROM features f JOIN outcomes n ON f.ticker = n.ticker AND f.date = n.date
           WHERE {" AND ".join(f"f.{c} IS NOT NULL" for c in FEATURE_COLUMNS.split(", ") if c != "sentiment_score")}),
asked AS (SELECT *, row_number() OVER () AS n FROM score_requests)
SELECT r.request_id, r.ticker, u.date AS feature_date, u.direction, u.outcome, u.direction = u.outcome AS correct
FROM asked r LEFT JOIN usable u ON u.ticker = r.ticker AND u.fetched_at <= r.requested_at
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY u.date DESC NULLS LAST) = 1"""

# Query name -> reference statement.
BY_QUERY = {
    "backfill_news_from_wire": BACKFILL_NEWS_FROM_WIRE_SQL,
    "rebuild_features": REBUILD_FEATURES_SQL,
    "ingest_price_bars": INGEST_PRICE_BARS_SQL,
    "conform_price_rows": CONFORM_PRICE_ROWS_SQL,
    "append_prices": APPEND_PRICES_SQL,
    "daily_return": DAILY_RETURN_SQL,
    "volume_change": VOLUME_CHANGE_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "volatility_7": VOLATILITY_7_SQL,
    "rsi": RSI_SQL,
    "ema": EMA_SQL,
    "macd": MACD_SQL,
    "stochastic": STOCHASTIC_SQL,
    "next_day_target": NEXT_DAY_TARGET_SQL,
    "technical_features": TECHNICAL_FEATURES_SQL,
    "recent_bars": RECENT_BARS_SQL,
    "corrected_bar_audit": CORRECTED_BAR_AUDIT_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "landing_quality_summary": LANDING_QUALITY_SUMMARY_SQL,
    "asset_universe": ASSET_UNIVERSE_SQL,
    "high_watermark": HIGH_WATERMARK_SQL,
    "price_fetch_window": PRICE_FETCH_WINDOW_SQL,
    "news_fetch_window": NEWS_FETCH_WINDOW_SQL,
    "news_fetch_window_news_mark": NEWS_FETCH_WINDOW_NEWS_MARK_SQL,
    "match_news_to_tickers": MATCH_NEWS_TO_TICKERS_SQL,
    "incremental_prices": INCREMENTAL_PRICES_SQL,
    "freshness_report": FRESHNESS_REPORT_SQL,
    "short_history_tickers": SHORT_HISTORY_TICKERS_SQL,
    "ingest_news_responses": INGEST_NEWS_RESPONSES_SQL,
    "flatten_news_articles": FLATTEN_NEWS_ARTICLES_SQL,
    "reject_bad_articles": REJECT_BAD_ARTICLES_SQL,
    "append_news": APPEND_NEWS_SQL,
    "incremental_news": INCREMENTAL_NEWS_SQL,
    "news_landing_summary": NEWS_LANDING_SUMMARY_SQL,
    "prepare_headlines": PREPARE_HEADLINES_SQL,
    "score_headlines": SCORE_HEADLINES_SQL,
    "daily_sentiment": DAILY_SENTIMENT_SQL,
    "join_sentiment": JOIN_SENTIMENT_SQL,
    "orphan_headlines": ORPHAN_HEADLINES_SQL,
    "complete_rows": COMPLETE_ROWS_SQL,
    "training_set": TRAINING_SET_SQL,
    "split_cutoff": SPLIT_CUTOFF_SQL,
    "chrono_split": CHRONO_SPLIT_SQL,
    "feature_matrix": FEATURE_MATRIX_SQL,
    "class_weight": CLASS_WEIGHT_SQL,
    "class_balance": CLASS_BALANCE_SQL,
    "infinity_audit": INFINITY_AUDIT_SQL,
    "infinite_feature_rows": INFINITE_FEATURE_ROWS_SQL,
    "split_audit": SPLIT_AUDIT_SQL,
    "sentiment_coverage": SENTIMENT_COVERAGE_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "drift_split": DRIFT_SPLIT_SQL,
    "drift_feature_profile": DRIFT_FEATURE_PROFILE_SQL,
    "append_features": APPEND_FEATURES_SQL,
    "stale_feature_rows": STALE_FEATURE_ROWS_SQL,
}

# Streams must end with the same stored tables as the batch ingest.
STREAM_INGEST_PRICES_SQL = INGEST_PRICE_BARS_SQL
STREAM_INGEST_NEWS_SQL = INGEST_NEWS_RESPONSES_SQL
STREAM_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_SQL
STREAM_LATEST_BAR_SQL = f"""{PRICE_CHAIN}
SELECT ticker, date, close, volume FROM stored_prices
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""

BY_QUERY.update(
    {
        "stream_ingest_prices": STREAM_INGEST_PRICES_SQL,
        "stream_ingest_news": STREAM_INGEST_NEWS_SQL,
        "stream_daily_sentiment": STREAM_DAILY_SENTIMENT_SQL,
        "stream_latest_bar": STREAM_LATEST_BAR_SQL,
    }
)


_WEEKDAYS_THROUGH = (
    "(5 * floor(date_diff('day', DATE '1970-01-05', {d}) / 7) "
    "+ least(((date_diff('day', DATE '1970-01-05', {d}) % 7) + 7) % 7 + 1, 5))"
)

MISSING_BAR_DAYS_SQL = f"""{PRICE_CHAIN},
g AS (SELECT p.ticker, p.date, t.asset_class = 'crypto' AS weekends,
             date_diff('day', lag(p.date) OVER (PARTITION BY p.ticker ORDER BY p.date), p.date) - 1 AS gap
      FROM stored_prices p JOIN tickers t ON t.ticker = p.ticker),
a AS (SELECT ticker, any_value(weekends) AS weekends, count(*) AS n_bars,
             count(*) FILTER (WHERE weekends OR isodow(date) <= 5) AS on_expected,
             min(date) AS first_date, max(date) AS last_date, coalesce(max(gap), 0) AS longest_gap_days
      FROM g GROUP BY ticker),
e AS (SELECT *, CASE WHEN weekends THEN date_diff('day', first_date, last_date) + 1
                     ELSE {_WEEKDAYS_THROUGH.format(d='last_date')} - {_WEEKDAYS_THROUGH.format(d='first_date - 1')} END AS expected_days
      FROM a)
SELECT ticker, first_date, last_date, n_bars, CAST(expected_days AS BIGINT) AS expected_days,
       CAST(expected_days - on_expected AS BIGINT) AS n_missing, CAST(longest_gap_days AS INTEGER) AS longest_gap_days
FROM e"""

FEATURE_TARGET_CORRELATION_SQL = f"""{FULL_CHAIN},
l AS (UNPIVOT (SELECT {FEATURE_COLUMNS}, CAST(target AS DOUBLE) AS target FROM training WHERE split = 'train')
      ON {FEATURE_COLUMNS} INTO NAME feature VALUE value)
SELECT feature, count(*) AS n, corr(value, target) AS correlation FROM l WHERE isfinite(value) GROUP BY feature"""

TICKER_HOLDOUT_ACCURACY_SQL = f"""{FULL_CHAIN},
h AS (SELECT ticker, target, CASE WHEN 1 - stochastic / 100 > 0.5 THEN 1 ELSE 0 END AS prediction
      FROM training WHERE split = 'test')
SELECT ticker, count(*) AS n, avg(CAST(target AS DOUBLE)) AS share_up,
       avg(CASE WHEN target = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM h GROUP BY ticker"""

BY_QUERY.update(
    {
        "missing_bar_days": MISSING_BAR_DAYS_SQL,
        "feature_target_correlation": FEATURE_TARGET_CORRELATION_SQL,
    }
)


SCAN_PRICES_SQL = f"""{PRICE_CHAIN}
SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume
FROM stored_prices"""

SCAN_NEWS_SQL = f"{NEWS_CHAIN} SELECT ticker, published, title, source, url FROM stored_news"

SCAN_DRIFT_FEATURES_SQL = f"""{FULL_CHAIN}
SELECT date, daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic FROM training"""

MA_7_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, ma_7 FROM features"
MA_21_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, close, ma_21 FROM features"
MA_RATIO_SQL = f"{_PRICE_FEATURES} SELECT ticker, date, ma_7, ma_21, ma_ratio FROM features"

ORDERED_SLICE_SQL = f"""{PRICE_CHAIN}
SELECT ticker, date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
       CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume
FROM stored_prices ORDER BY date DESC, ticker LIMIT 10"""

SIGNED_SENTIMENT_SQL = f"{NEWS_CHAIN},{scored_cte()} SELECT ticker, title, label, signed_score FROM scored"

INCREMENTAL_INGEST_SQL = f"""WITH {TYPED_LANDINGS_CTE},{stored_prices_cte()},{ARTICLES_CTE},{stored_news_cte()}
SELECT 1 AS run, (SELECT count(*) FROM stored_prices) AS new_bars, (SELECT count(*) FROM stored_news) AS new_headlines
UNION ALL SELECT 2, 0, 0"""

BY_QUERY.update(
    {
        "scan_prices": SCAN_PRICES_SQL,
        "scan_news": SCAN_NEWS_SQL,
        "scan_drift_features": SCAN_DRIFT_FEATURES_SQL,
        "ma_7": MA_7_SQL,
        "ma_21": MA_21_SQL,
        "ma_ratio": MA_RATIO_SQL,
        "ordered_slice": ORDERED_SLICE_SQL,
        "signed_sentiment": SIGNED_SENTIMENT_SQL,
        "incremental_ingest": INCREMENTAL_INGEST_SQL,
    }
)
