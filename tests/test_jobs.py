"""Pipeline jobs: the snapshot on automatically chosen features and the
statistics shortlist on it, against a DuckDB snapshot built for the same
features and brute-force rank tests; the CSV delivery scan."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from drivewise.plans import jobs, profiling
from drivewise.sources import read_drive_days
from drivewise.sources.tables import scan_drive_day_csv
from test_statistics import _mw


def snapshot_sql(features: list[str]) -> str:
    order = ", ".join(f"{f} DESC NULLS LAST" for f in features)
    cols = ", ".join(features)
    return f"""
WITH scope AS (
  SELECT * FROM drive_days
  WHERE model IN (SELECT model FROM drive_days GROUP BY model HAVING sum(failure) >= 30)
),
flags AS (
  SELECT serial_number, max(failure) AS mx, min(CASE WHEN failure = 1 THEN date END) AS fd
  FROM scope GROUP BY serial_number
),
cand AS (
  SELECT s.*, CASE WHEN f.fd IS NULL THEN 0 ELSE 1 END AS label
  FROM scope s JOIN flags f USING (serial_number)
  WHERE (f.mx = 0) OR (f.fd IS NOT NULL AND s.date < f.fd)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, ingest_ts DESC, {order}, model DESC) AS rn
  FROM cand
)
SELECT serial_number, model, date AS snapshot_date, {cols}, label::INTEGER AS label FROM ranked WHERE rn = 1
"""


@pytest.fixture(scope="module")
def features(spark, sf01):
    return [r.column for r in profiling.feature_columns(spark, sf01).orderBy("position").collect()]


@pytest.fixture(scope="module")
def wide(sf01, features):
    cols, rows = duck(sf01, snapshot_sql(features))
    return pd.DataFrame(rows, columns=cols)


def test_snapshot_job_long_form(spark, sf01, features, wide):
    got = jobs.snapshot_job(spark, sf01)
    assert got.columns == ["serial_number", "model", "snapshot_date", "label", "feature", "value"]
    want_rows = [
        (r.serial_number, r.model, r.snapshot_date, int(r.label), f, None if pd.isna(getattr(r, f)) else int(getattr(r, f)))
        for r in wide.itertuples(index=False)
        for f in features
    ]
    assert_same(got, (got.columns, want_rows))


def test_statistics_job_shortlist(spark, sf01, features, wide):
    tested = _mw(wide, features)
    want = sorted((f for f in tested if tested[f]["p"] < 0.05), key=lambda f: (-abs(round(tested[f]["effect"], 4)), f))
    got = sorted(jobs.statistics_job(spark, sf01).collect(), key=lambda r: r.rank)
    assert [r.attribute for r in got] == want
    for r in got:
        assert r.effect == pytest.approx(tested[r.attribute]["effect"], abs=5.1e-5)
        assert r.p_value == pytest.approx(tested[r.attribute]["p"], rel=1e-9, abs=1e-300)


def test_csv_delivery_scan_round_trip(spark, scratch, odd):
    table = pq.read_table(os.path.join(odd, "drive_days.parquet"))
    folder = os.path.join(scratch, "csv-deliveries")
    os.makedirs(folder, exist_ok=True)
    half = table.num_rows // 2
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pcsv.write_csv(part, os.path.join(folder, f"day-{i}.csv"))
    got = scan_drive_day_csv(spark, folder)
    want = read_drive_days(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
