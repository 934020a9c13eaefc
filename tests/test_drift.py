"""Drift statistics against a direct computation over all values."""

import math
import random

from tickwise import DRIFT_FEATURES
from tickwise.operators.diagnostics import drift_statistics

SCHEMA = "period string, " + ", ".join(f"{c} double" for c in DRIFT_FEATURES)


def direct(now, then):
    """(psi, ks) by their definitions."""
    finite = [sorted(x for x in side if x is not None and math.isfinite(x)) for side in (now, then)]
    now, then = finite
    if not now or not then:
        return None, None
    ks = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in then) / len(then)) for x in now + then)
    cuts = sorted({then[-(-k * len(then) // 10) - 1] for k in range(1, 10)})
    psi = 0.0
    for b in range(len(cuts) + 1):
        c, r = (sum(sum(cut < v for cut in cuts) == b for v in side) / len(side) or 0.0001 for side in (now, then))
        psi += (c - r) * math.log(c / r)
    return psi, ks


def test_matches_direct_computation(spark):
    rng = random.Random(4)
    draws = [
        lambda p: rng.gauss(0, 1),
        lambda p: rng.gauss(p == "current", 1),
        lambda p: float(rng.randint(0, 3)),  # ties
        lambda p: 5.0,
        lambda p: rng.choice([None, math.inf, -math.inf, 1.0, 2.0]),
        lambda p: None if p == "current" else 1.0,
        lambda p: math.inf,
        lambda p: 1.0 if p == "current" else 2.0,
        lambda p: rng.random() ** 4,
    ]
    rows = [(p, *(draw(p) for draw in draws)) for p in ["current"] * 37 + ["reference"] * 143]
    got = {r.feature: r for r in drift_statistics(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert len(got) == len(DRIFT_FEATURES)
    for i, feature in enumerate(DRIFT_FEATURES, 1):
        psi, ks = direct(*([r[i] for r in rows if r[0] == p] for p in ("current", "reference")))
        row = got[feature]
        if psi is None:
            assert row.psi is None and row.ks is None
        else:
            assert math.isclose(row.psi, psi, abs_tol=1e-9) and math.isclose(row.ks, ks, abs_tol=1e-9), feature


def test_empty_table_gives_nine_empty_rows(spark):
    rows = drift_statistics(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, None, None)] * 9
