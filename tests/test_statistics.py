"""Rank tests, quantiles and correlations against brute-force numpy versions.

The snapshot comes from the reference SQL (DuckDB) over the sf0.1 tables;
the brute-force statistics are computed from it pair by pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import duck
from drivewise.operators import stats
from drivewise.operators.snapshot import DEFAULT_FEATURES
from drivewise.plans import statistics
from drivewise.plans.reference import sql_text

FEATURES = list(DEFAULT_FEATURES)


@pytest.fixture(scope="module")
def snap(sf01) -> pd.DataFrame:
    cols, rows = duck(sf01, sql_text("snapshot"))
    return pd.DataFrame(rows, columns=cols)


def _u(x1: np.ndarray, x0: np.ndarray) -> float:
    s0 = np.sort(x0)
    below = np.searchsorted(s0, x1, side="left")
    upto = np.searchsorted(s0, x1, side="right")
    return float(np.sum(below) + 0.5 * np.sum(upto - below))


def _mw(snap: pd.DataFrame, features: list[str] = FEATURES) -> dict:
    out = {}
    for f in features:
        x1 = snap.loc[snap.label == 1, f].dropna().to_numpy(dtype=float)
        x0 = snap.loc[snap.label == 0, f].dropna().to_numpy(dtype=float)
        if len(x1) == 0 or len(x0) == 0:
            continue
        u = _u(x1, x0)
        n1, n0 = len(x1), len(x0)
        n = n1 + n0
        _, t = np.unique(np.concatenate([x1, x0]), return_counts=True)
        tie = float(np.sum(t.astype(float) ** 3 - t))
        sigma = math.sqrt(n1 * n0 / 12.0 * ((n + 1) - tie / (n * (n - 1))))
        z = 0.0 if sigma == 0 else (abs(u - n1 * n0 / 2.0) - 0.5) / sigma
        p = 1.0 if sigma == 0 else min(1.0, math.erfc(z / math.sqrt(2.0)))
        out[f] = dict(u=u, n1=n1, n0=n0, med1=float(np.median(x1)), med0=float(np.median(x0)), z=z, p=p,
                      effect=2 * u / (n1 * n0) - 1)
    return out


def _corr(a: np.ndarray, b: np.ndarray):
    if len(a) < 2 or np.all(a == a[0]) or np.all(b == b[0]):
        return None
    return float(np.corrcoef(a, b)[0, 1])


def test_rank_test_on_made_up_rows(spark):
    # Made-up snapshot rows: ties across groups, a null, a constant feature
    # and a feature with values in one group only.
    rows = [
        ("d1", 0, 1, 5, None), ("d2", 0, 2, 5, None), ("d3", 0, 2, 5, None), ("d4", 0, 3, 5, None),
        ("d5", 1, 2, 5, 7), ("d6", 1, 4, 5, 8), ("d7", 1, None, 5, None),
    ]
    snap = spark.createDataFrame(rows, "serial_number string, label int, f_mixed bigint, f_const bigint, f_one bigint")
    got = {r.attribute: r for r in stats.mann_whitney_p(snap, ["f_mixed", "f_const", "f_one"]).collect()}
    assert set(got) == {"f_mixed", "f_const"}
    # f_mixed: failed {2, 4} vs healthy {1, 2, 2, 3}: 2 beats 1 and ties two 2s (1 + 1), 4 beats all (4).
    assert got["f_mixed"].u_stat == pytest.approx(6.0)
    assert got["f_mixed"].effect == pytest.approx(0.5)
    assert got["f_const"].p_value == 1.0 and got["f_const"].z == 0.0
    assert snap.where(F.col("f_one").isNotNull()).count() == 2
