"""Comparing a Spark result with a reference result, row by row on a key."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

LANDED_TABLES = ("tickers", "bar_landings", "news_responses", "wire_articles", "score_requests")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def reference_frame(folder: str, sql: str) -> pd.DataFrame:
    return duckdb_views(folder).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int, float)):
        return float(v)
    if type(v).__name__ == "Decimal":
        return float(v)
    if type(v).__name__ == "datetime":
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if type(v).__name__ == "date":
        return pd.Timestamp(v)
    if isinstance(v, (bool,)):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str] | None,
            rel: float = 1e-8, abs_tol: float = 1e-9, tol: dict | None = None) -> list[str]:
    """Differences between two results (empty when they agree)."""
    tol = tol or {}
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}"]
    if len(spark_pdf) != len(ref_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(ref_pdf)}")
    cols = list(spark_pdf.columns)
    left = [tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False, name=None)]
    right = [tuple(_norm(v) for v in r) for r in ref_pdf.itertuples(index=False, name=None)]
    if key:
        idx = [cols.index(k) for k in key]
        lk = {tuple(r[i] for i in idx): r for r in left}
        rk = {tuple(r[i] for i in idx): r for r in right}
        if len(lk) != len(left):
            problems.append("key repeats in the result")
        missing = set(rk) - set(lk)
        extra = set(lk) - set(rk)
        if missing:
            problems.append(f"{len(missing)} keys missing, e.g. {sorted(missing, key=str)[:3]}")
        if extra:
            problems.append(f"{len(extra)} unexpected keys, e.g. {sorted(extra, key=str)[:3]}")
        bad = 0
        for k in set(lk) & set(rk):
            a, b = lk[k], rk[k]
            for j, c in enumerate(cols):
                r_, a_ = tol.get(c, (rel, abs_tol))
                if not _close(a[j], b[j], r_, a_):
                    bad += 1
                    if bad <= 5:
                        problems.append(f"key {k} column {c}: {a[j]!r} vs {b[j]!r}")
        if bad > 5:
            problems.append(f"... {bad} differing cells")
    else:
        ls = sorted(left, key=str)
        rs = sorted(right, key=str)
        for a, b in zip(ls, rs):
            if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
                problems.append(f"row {a} vs {b}")
                break
    return problems
