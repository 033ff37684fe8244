"""The register of all drives, with their identity in the model catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.operators.quality import uncatalogued_models

#: Readings arrive up to this many days late, so a drive isn't silent before.
LATE_DAYS = 6


def drive_register(drive_days: DataFrame, drive_models: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """One row per drive: catalog model, its vendor, capacity and interface, last day, first failure day and status.

    A drive's model is the catalog model that most of its readings name,
    exactly or but for case, spaces and hyphens.  The readings are first reduced
    to one row per drive and model text, so all joins see drives only.
    """
    per_text = drive_days.groupBy("serial_number", "model").agg(
        F.count("*").alias("n"),
        F.max("date").alias("last_date"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failure_date"),
    )
    exact = drive_models.select("model", F.col("model").alias("catalog_model"))
    alike = uncatalogued_models(drive_days, drive_models).select("model", F.col("catalog_match").alias("catalog_model"))
    named = per_text.join(exact.union(alike), "model", "left").groupBy("serial_number", "catalog_model").agg(
        F.sum("n").alias("n"), F.max("last_date").alias("last_date"), F.min("failure_date").alias("failure_date")
    )
    most = F.min(F.when(F.col("catalog_model").isNotNull(), F.struct(-F.col("n"), "catalog_model")))
    drives = named.groupBy("serial_number").agg(
        most.getField("catalog_model").alias("model"), F.max("last_date").alias("last_date"), F.min("failure_date").alias("failure_date")
    )
    newest = drive_days.agg(F.max("date")).scalar()
    status = (
        F.when(F.col("failure_date").isNotNull(), "failed").when(F.col("last_date") >= F.date_sub(newest, late_days), "active").otherwise("silent")
    )
    return drives.join(drive_models, "model", "left").select(
        "serial_number", "model", "vendor", "capacity_bytes", "interface", "last_date", "failure_date", status.alias("status")
    )
