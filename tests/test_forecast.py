"""The failure forecast: whom it covers, that it doesn't look ahead, and how well it ranks."""

from __future__ import annotations

import datetime
import os

import duckdb

from drivewise.plans import lifetimes

AS_OF = datetime.date(2026, 3, 17)


def test_forecast_ranks_drives_that_fail(spark, sf01, tmp_path):
    got = lifetimes.drive_failure_forecast(spark, sf01, out_dir=str(tmp_path))
    quality = spark.read.parquet(str(tmp_path / "quality")).first()
    assert got.columns == ["serial_number", "reading_date", "failed", "probability"]
    assert quality.failures >= 50 and quality.roc_auc >= 0.65 and quality.precision > 2 * quality.failures / quality.drives
    assert os.path.isdir(tmp_path / "model")


def test_later_rows_change_no_probability(spark, sf001, tmp_path):
    """The later rows are corrupted on purpose."""
    source = os.path.join(sf001, "drive_days.parquet")
    os.mkdir(tmp_path / "changed")
    duckdb.sql(
        f"COPY (SELECT * REPLACE (CASE WHEN date > '{AS_OF}' THEN 1 - failure ELSE failure END AS failure, "
        f"CASE WHEN date > '{AS_OF}' THEN 10^9 ELSE smart_5_raw END::BIGINT AS smart_5_raw) FROM '{source}' WHERE date < '2026-03-25') "
        f"TO '{tmp_path}/changed/drive_days.parquet'"
    )
    first, second = (
        {x.serial_number: x for x in lifetimes.drive_failure_forecast(spark, folder, AS_OF).collect()} for folder in (sf001, str(tmp_path / "changed"))
    )
    assert first.keys() == second.keys() and len(first) > 50
    assert all(abs(first[k].probability - second[k].probability) < 1e-9 and first[k].reading_date == second[k].reading_date for k in first)
    assert {x.failed for x in first.values()} == {True, False} and {x.failed for x in second.values()} <= {True, None}


def test_forecast_covers_drives_in_service(spark, sf001):
    got = {(x.serial_number, x.reading_date, x.failed) for x in lifetimes.drive_failure_forecast(spark, sf001, AS_OF).collect()}
    rows = duckdb.sql(f"""
        WITH days AS (SELECT DISTINCT serial_number, date, coalesce(failure, 0) AS failure FROM '{sf001}/drive_days.parquet'),
        drives AS (SELECT serial_number, max(date) FILTER (date <= '{AS_OF}') AS seen, min(date) FILTER (failure = 1) AS failed FROM days GROUP BY 1)
        SELECT serial_number, seen, coalesce(failed <= DATE '{AS_OF}' + 14, false) FROM drives
        WHERE seen > DATE '{AS_OF}' - 7 AND (failed IS NULL OR failed > '{AS_OF}')""").fetchall()
    # A few drive-days are left out by the curation rules.
    assert len(got ^ set(rows)) <= 0.02 * len(rows)
