"""Kaplan-Meier survival of drives per model over days observed.

Each drive contributes one (model, t, event) row from a per-drive aggregate.
Those rows are counted per (model, t); t is a number of days within the
observed span, so each model has at most span + 1 distinct times and the
per-model running sums run over that small, calendar-bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drive_times(drive_days: DataFrame) -> DataFrame:
    """Per drive: model (of its earliest row, least text on ties), t, event."""
    per = drive_days.groupBy("serial_number").agg(
        F.min(F.struct("date", "model")).alias("first"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failure_date"),
        F.max("date").alias("last_date"),
    )
    start = F.col("first.date")
    event = F.col("failure_date").isNotNull()
    t = F.when(event, F.datediff("failure_date", start)).otherwise(F.datediff("last_date", start))
    return per.select(
        "serial_number",
        F.col("first.model").alias("model"),
        t.cast("int").alias("t"),
        event.alias("event"),
    )


def kaplan_meier(times: DataFrame) -> DataFrame:
    """(model, t, at_risk, events, survival) at each event time of each model."""
    counts = times.groupBy("model", "t").agg(
        F.count(F.lit(1)).alias("d"),
        F.sum(F.when(F.col("event"), 1).otherwise(0)).alias("events"),
    )
    from_top = Window.partitionBy("model").orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("at_risk", F.sum("d").over(from_top))
    steps = counts.where(F.col("events") > 0).withColumn("factor", F.lit(1.0) - F.col("events") / F.col("at_risk"))
    so_far = Window.partitionBy("model").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zeros = F.sum(F.when(F.col("factor") <= 0, 1).otherwise(0)).over(so_far)
    logs = F.sum(F.when(F.col("factor") > 0, F.log(F.col("factor"))).otherwise(F.lit(0.0))).over(so_far)
    survival = F.when(zeros > 0, F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.exp(logs)))
    return steps.select(
        "model",
        "t",
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"),
        survival.alias("survival"),
    )


def survival_curve_by_model(drive_days: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per model from the raw readings."""
    return kaplan_meier(drive_times(drive_days))


def survival_by_age(days: DataFrame, hours_per_year: int = 8766) -> DataFrame:
    """Failure rate and survival per model and year of age, from one row per drive and day.

    Age is the drive's power-on hours (smart_9_raw); where a row has none, or
    a negative number, the latest earlier ones count.  Rows after the first
    failure, and those before any valid hours, are left out.
    """
    drive = Window.partitionBy("serial_number")
    so_far = drive.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = F.last(F.when(F.col("smart_9_raw") >= 0, F.col("smart_9_raw")), ignorenulls=True).over(so_far)
    aged = days.select(
        F.first("model").over(so_far).alias("model"),
        "date",
        "failure",
        F.min(F.when(F.col("failure") == 1, F.col("date"))).over(drive).alias("failed"),
        F.floor(hours / hours_per_year).alias("age_year"),
    ).where("age_year is not null and (failed is null or date <= failed)")
    counts = aged.groupBy("model", "age_year").agg(F.count("*").alias("drive_days"), F.count_if(F.col("failure") == 1).alias("failures"))
    rates = counts.withColumn("failure_rate", 365.25 * F.col("failures") / F.col("drive_days"))
    # A model has as many rows as its drives have years.
    years = Window.partitionBy("model").orderBy("age_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = F.col("age_year") - F.min("age_year").over(years) + 1 == F.count("*").over(years)
    return rates.withColumn("survival", F.when(whole, F.exp(-F.sum("failure_rate").over(years))))
