"""Rules that only odd rows bring out: clock changes, constant columns, missing test rows."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from drivewise.operators import classify, correlation, ingest
from drivewise.plans import jobs
from drivewise.sources import read_drive_days


def test_later_delivery_wins_in_the_hour_that_clocks_skip(spark):
    # Made-up deliveries: 02:30 doesn't exist in Berlin on that day.
    rows = [("a", 0, "02:30"), ("a", 1, "03:00"), ("b", 7, "03:00")]
    frame = spark.createDataFrame(rows, "serial_number string, failure long, at string").select(
        F.lit(datetime.date(2026, 3, 28)).alias("date"), "serial_number", "failure", F.concat(F.lit("2026-03-29 "), "at").cast("timestamp_ntz").alias("ingest_ts")
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        curated, quarantine = ingest.curate(frame)
        assert [(r.serial_number, r.failure) for r in curated.collect()] == [("a", 1)]
        assert [(r.serial_number, r.reason) for r in quarantine.collect()] == [("b", "invalid_failure")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(0, 199, 1, 7).select(
        F.col("id").cast("string").alias("serial_number"), (F.col("id") % 2).cast("int").alias("label"), F.lit(1.1).alias("same"), (F.col("id") * 0.1).alias("other")
    )


def test_constant_columns_have_no_correlation(constant):
    rho = {(r.a, r.b): r.rho for r in correlation.pearson_long(constant, ["same", "other"]).collect()}
    assert rho["same", "same"] is None and rho["same", "other"] is None
    assert rho["other", "other"] == 1.0


def test_constant_features_are_divided_by_one(constant):
    split = constant.select("serial_number", "label", F.lit(False).alias("is_test"))
    scaling = classify.train_scaling(constant, split, ["same", "other"])
    assert scaling["same"][1] == 1.0
    assert scaling["other"][1] == pytest.approx(0.1 * ((199**2 - 1) / 12) ** 0.5)


def test_weights_balance_the_classes(constant):
    split = constant.select("serial_number", "label", F.lit(False).alias("is_test"))
    weights = {r.label: r.weight for r in classify.class_weights(split).collect()}
    assert weights == pytest.approx({0: 199 / 200, 1: 199 / 198})


def test_report_without_test_rows_counts_nothing(spark):
    scores = spark.createDataFrame([], "serial_number string, label int, probability double, prediction int")
    assert {r.support for r in classify.classification_report(scores).collect()} == {0}


def test_probabilities_stay_between_zero_and_one(spark):
    wide = spark.createDataFrame([("a", 1, True, 1e6), ("b", 0, True, -1e6)], "serial_number string, label int, is_test boolean, x double")
    assert all(0 < r.probability < 1 for r in classify.score(wide, ["x"], [1.0], 0.0).collect())


def test_export_takes_all_rows_or_those_of_a_condition(spark, sf0001):
    total = read_drive_days(spark, sf0001).count()
    assert jobs.parquet_slice_export(spark, sf0001).count() == total
    parts = [jobs.parquet_slice_export(spark, sf0001, x).count() for x in ("failure = 1", "not (failure = 1)", "(failure = 1) is null")]
    assert sum(parts) == total and parts[0] < total
