"""Rows of readings are shuffled and expanded no more often than the work needs."""

from __future__ import annotations

import datetime

from drivewise.operators import classify, correlation, ingest
from drivewise.operators.snapshot import write_once
from drivewise.streaming.tables import with_placeholders

READINGS = "serial_number string, date date, failure long, smart_1_raw long, smart_5_raw long, ingest_ts timestamp_ntz"
DAY, TIME = datetime.date(2026, 1, 2), datetime.datetime(2026, 1, 3, 4)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_that_differ_in_the_place_of_a_null_are_in_conflict(spark):
    rows = [("a", DAY, 0, None, 5, TIME), ("a", DAY, 0, 5, None, TIME), ("b", DAY, 0, None, 5, TIME), ("b", DAY, 0, None, 5, TIME), ("c", DAY, 0, 1, 1, None)]
    curated, quarantine = ingest.curate(spark.createDataFrame(rows, READINGS))
    assert sorted(tuple(x) for x in curated.collect()) == [rows[2], rows[4]]
    assert sorted((x.serial_number, x.reason) for x in quarantine.collect()) == [("a", "conflicting_latest")] * 2


def test_few_conflicts_are_found_without_a_shuffle_of_all_rows(spark):
    curated, quarantine = ingest.curate(spark.createDataFrame([("a", DAY, 0, 1, 5, TIME)], READINGS))
    assert "Exchange hashpartitioning" not in plan(quarantine)
    assert plan(curated).count("Exchange hashpartitioning") == 1
    # Rewriting the days of a stream doesn't shuffle them again.
    assert plan(with_placeholders(curated, [DAY], dealt=True)).count("Exchange") == 1


def test_repeated_days_are_found_without_sorting_rows(spark):
    rows = [("a", DAY, 0, 1, 5, TIME), ("a", DAY, 0, 2, 5, TIME), ("b", DAY, 0, 1, 5, TIME)]
    found = ingest.repeated_keys(spark.createDataFrame(rows, READINGS))
    assert found.count() == 1 and "Sort" not in plan(found)


def test_quarantine_comes_from_the_doubtful_rows_alone(spark, tmp_path):
    rows = [("a", DAY, 0, 1, 5, TIME), ("a", DAY, 0, 2, 5, TIME), ("a", DAY, 7, 2, 5, TIME), ("b", DAY, 0, 1, 5, TIME), ("c", DAY, 7, 1, 5, TIME), ("d", DAY, 0, 1, 5, TIME), ("d", DAY, 0, 1, 5, TIME)]
    # Of a drive without a number, distinct latest rows are in neither table.
    rows += [(None, DAY, 0, 1, 5, TIME), (None, DAY, 0, 2, 5, TIME), ("e", None, 0, 1, 5, None)]
    spark.createDataFrame(rows, READINGS).write.parquet(f"{tmp_path}/readings")
    curated, quarantine = ingest.curate(spark.read.parquet(f"{tmp_path}/readings"))
    assert not any("/readings/" in x for x in quarantine.inputFiles())
    assert sorted(x.serial_number for x in curated.collect()) == ["b", "d", "e"]
    assert sorted((x.serial_number, x.failure, x.reason) for x in quarantine.collect()) == [
        ("a", 0, "conflicting_latest"), ("a", 0, "conflicting_latest"), ("a", 7, "invalid_failure"), ("c", 7, "invalid_failure"),
    ]


def test_value_pairs_are_made_once(spark):
    rows = spark.createDataFrame([(i, i * i % 7) for i in range(50)], "x long, y long")
    assert "Generate" not in plan(correlation.spearman_pairs(rows, [("x", "y")]))


def test_ranks_are_summed_without_sorting_value_pairs(spark, monkeypatch):
    rows = [(1, 5), (2, 5), (2, 7), (None, 7), (4, None), (4, 9), (4, 9)]
    stored = {}

    def keep(df, path):
        stored[path.rpartition("/")[2].rpartition("-")[0]] = plan(df)
        return write_once(df, path)

    monkeypatch.setattr(correlation, "write_once", keep)
    found = correlation.spearman_pairs(spark.createDataFrame(rows, "x long, y long"), [("x", "y"), ("x", "x")])
    # Mean ranks 1, 2.5, 2.5, 4.5, 4.5 against 1.5, 1.5, 3, 4.5, 4.5.
    assert {(x.a, x.b): (x.n, round(x.rho, 9)) for x in found.collect()} == {("x", "y"): (5, round(11 / 12, 9)), ("x", "x"): (6, 1.0)}
    assert "Sort" not in stored["first-values"]


def test_tables_of_drives_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([(str(i), i % 2, i % 3 == 0, i) for i in range(50)], "serial_number string, label int, is_test boolean, x long").write.parquet(f"{tmp_path}/drives")
    drives = spark.read.parquet(f"{tmp_path}/drives")
    rows, split = drives.select("serial_number", "label", "x"), drives.select("serial_number", "label", "is_test")
    wide = classify.scaled_wide(rows, split, ["x"], classify.train_scaling(rows, split, ["x"]))
    assert "Broadcast" not in plan(wide) and wide.count() == 50
