"""Annualized failure rate on made-up readings with known counts."""

from __future__ import annotations

import pytest

from drivewise.operators.quality import annualized_failure_rate


def test_rate_and_interval_on_made_up_rows(spark):
    # Made-up readings: model A has 730 drive-days (2 drive-years) and 4
    # failures, model B 365 drive-days and none, one failure value is null.
    rows = [("A", 1 if i < 4 else 0) for i in range(730)] + [("B", 0)] * 364 + [("B", None)]
    df = spark.createDataFrame(rows, "model string, failure bigint")
    got = {r.model: r for r in annualized_failure_rate(df).collect()}
    a, b = got["A"], got["B"]
    assert (a.drive_days, a.failures, a.drive_years) == (730, 4, pytest.approx(2.0))
    assert a.afr_pct == pytest.approx(200.0)
    # Exact Poisson 95 % bounds for k = 4 are 1.0899 and 10.2416; Byar's
    # approximation is within about 1 % of them.
    assert a.afr_low_pct == pytest.approx(100 * 1.0899 / 2, rel=0.02)
    assert a.afr_high_pct == pytest.approx(100 * 10.2416 / 2, rel=0.01)
    assert (b.failures, b.afr_pct, b.afr_low_pct) == (0, 0.0, 0.0)
    assert b.afr_high_pct == pytest.approx(100 * 3.6889, rel=0.01)
