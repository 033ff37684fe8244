"""Report tables, per-model rank tests and approximate queries, checked
against brute-force versions computed from the reference snapshot (sf0.1)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import duck
from drivewise.plans import profiling, statistics
from drivewise.plans.reference import sql_text
from test_statistics import _mw


@pytest.fixture(scope="module")
def snap(sf01) -> pd.DataFrame:
    cols, rows = duck(sf01, sql_text("snapshot"))
    return pd.DataFrame(rows, columns=cols)


@pytest.fixture(scope="module")
def tested(snap):
    return _mw(snap)


@pytest.fixture(scope="module")
def rho(spark, sf01):
    return {(r.a, r.b): r.rho for r in statistics.spearman_long(spark, sf01).collect()}


def test_approx_unique_models_within_five_percent(spark, sf01):
    exact = {r.model: r for r in profiling.unique_models(spark, sf01).collect()}
    approx = {r.model: r for r in profiling.approx_unique_models(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        assert approx[m].n_rows == e.n_rows
        assert abs(approx[m].n_drives - e.n_drives) <= 0.05 * e.n_drives


def test_approx_daily_drives_within_five_percent(spark, sf01):
    cols, rows = duck(sf01, "SELECT date, count(*), count(DISTINCT serial_number), coalesce(sum(failure), 0) FROM drive_days GROUP BY date")
    exact = {r[0]: r for r in rows}
    got = {r.date: r for r in profiling.approx_daily_drives(spark, sf01).collect()}
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert (got[d].n_rows, got[d].failures) == (e[1], e[3])
        assert abs(got[d].n_drives - e[2]) <= 0.05 * e[2]
