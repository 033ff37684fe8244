"""Jobs on how long drives last and what announces their end."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewise.functions import raw_columns
from drivewise.operators import alarms, forecast, hazards, ingest, profile, survival
from drivewise.operators import snapshot as snap_ops
from drivewise.plans.jobs import MIN_FAILURES, SPARSE_THRESHOLD
from drivewise.session import fresh_path
from drivewise.sources import read_drive_days, read_smart_attributes


def attribute_hazard_ratios(
    spark: SparkSession, base_dir: str, min_failures: int = MIN_FAILURES, sparse_threshold: float = SPARSE_THRESHOLD
) -> DataFrame:
    """Factor on the daily failure risk per attribute, adjusted for the others,
    over the curated readings of models with enough failures.  An attribute
    that never varies, and every one where nothing fails, has coefficient 0."""
    raw = read_drive_days(spark, base_dir)
    features = profile.choose_features(raw.columns, profile.sparse_names(profile.sparse_columns(profile.null_fraction(raw), sparse_threshold)))
    eligible = profile.eligible_models(profile.failure_summary(raw), min_failures)
    curated, _ = ingest.curate(read_drive_days(spark, base_dir, pinned=True))
    days = profile.restrict_to_models(curated, eligible).select("serial_number", "date", "failure", *features)
    rows = snap_ops.write_once(hazards.risk_rows(days, features), fresh_path(spark, "risk-rows"))
    return hazards.hazard_table(spark, features, hazards.fit(hazards.standardised(rows, features), features))


def survival_by_drive_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failure rate and survival per model and year of age, to show early failures and wear-out."""
    curated, _ = ingest.curate(read_drive_days(spark, base_dir, pinned=True))
    return survival.survival_by_age(curated)


def early_warning_by_attribute(spark: SparkSession, base_dir: str, false_alarms: float = 0.01) -> DataFrame:
    """Failures that a threshold on each attribute would have caught, and how many
    days ahead, for attributes of which higher values are worse."""
    days = read_drive_days(spark, base_dir)
    worse = {x.raw_column for x in read_smart_attributes(spark, base_dir).where("higher_is_worse").select("raw_column").collect()}
    return alarms.early_warning(days, [c for c in days.columns if c in worse], false_alarms)


def drive_failure_forecast(
    spark: SparkSession, base_dir: str, as_of: datetime.date | None = None, alarm: float = 0.1, out_dir: str | None = None
) -> DataFrame:
    """Chance that each drive in service on `as_of` fails within 14 days, next to
    what happened where the readings go that far.

    By default `as_of` is 14 days before the last reading.  Written under
    `out_dir`: the fitted model, the forecast, and its ROC-AUC, precision and
    recall for alarms from the probability `alarm` on.
    """
    out = out_dir.rstrip("/") if out_dir else fresh_path(spark, "forecast")
    curated, _ = ingest.curate(read_drive_days(spark, base_dir, pinned=True))
    attributes = raw_columns(curated.columns)
    days = snap_ops.write_once(curated.select("serial_number", "date", "failure", *attributes), f"{out}/days")
    end = days.agg(F.max("date")).first()[0] or datetime.date.min + datetime.timedelta(forecast.HORIZON)
    as_of = as_of or end - datetime.timedelta(forecast.HORIZON)
    # What the model learns from ends with `as_of`, failures included.
    past = forecast.standings(days, attributes, as_of, as_of).withColumn("label", forecast.outcome(as_of))
    model = forecast.learn(snap_ops.write_once(past.where(F.date_add("day", forecast.HORIZON) <= F.lit(as_of)), f"{out}/learnt-from"))
    if model.model is not None:
        model.model.write().overwrite().save(f"{out}/model")
    today = forecast.standings(days, attributes, as_of, end).where(F.col("day") == F.lit(as_of))
    scored = model.apply(today).withColumn("failed", forecast.outcome(end) == 1)
    result = snap_ops.write_once(scored.select("serial_number", "reading_date", "failed", "probability"), f"{out}/forecast")
    forecast.quality(result, alarm).write.mode("overwrite").parquet(f"{out}/quality")
    return result
