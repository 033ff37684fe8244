"""Attribute values in the days before failure.

For a failed drive the anchor is its first failure day; for a drive that
never failed it is the day after its last reading, so both groups are looked
at over their final days of observation.  Each reading dated 1 to
``horizon`` days before the anchor contributes its feature values, keyed by
(attribute, outcome, days_before).  A drive-day reported more than once counts
once, with its latest delivery.

Plan shape: one aggregation per drive gives the anchors; the readings are
joined to them on the drive key (adaptive execution broadcasts the anchors
when their measured size allows, else both sides shuffle on the drive);
exact medians and 0.9 quantiles per key come from the cumulative-count
kernel, so no key's values are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.operators.ranks import exact_quantiles

KEY = "serial_number"
DEFAULT_HORIZON = 30


def anchors(drive_days: DataFrame) -> DataFrame:
    """(serial_number, outcome, anchor) for drives with a known outcome."""
    per = drive_days.groupBy(KEY).agg(
        F.max("failure").alias("ever_failed"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failure_date"),
        F.max("date").alias("last_date"),
    )
    failed = F.col("failure_date").isNotNull()
    healthy = F.col("ever_failed") == 0
    return per.select(
        KEY,
        F.when(failed, F.lit("failed")).when(healthy, F.lit("healthy")).alias("outcome"),
        F.when(failed, F.col("failure_date")).when(healthy, F.date_add("last_date", 1)).alias("anchor"),
    ).where(F.col("anchor").isNotNull())


def attribute_trend(drive_days: DataFrame, features: Sequence[str], horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """(attribute, outcome, days_before, n, median, p90) for days 1..horizon."""
    features = list(features)
    latest = drive_days.groupBy(KEY, "date").agg(
        F.max(F.struct("ingest_ts", *features)).alias("r")
    ).select(KEY, "date", *[F.col(f"r.{f}").alias(f) for f in features])
    near = (
        latest.join(anchors(drive_days), KEY)
        .withColumn("days_before", F.datediff("anchor", "date"))
        .where(F.col("days_before").between(1, horizon))
    )
    long = near.unpivot([KEY, "outcome", "days_before"], features, "attribute", "value").where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["attribute", "outcome", "days_before"], "value", [0.5, 0.9], ["median", "p90"])
    return q.select(
        "attribute",
        "outcome",
        F.col("days_before").cast("int").alias("days_before"),
        F.col("n").cast("bigint").alias("n"),
        "median",
        "p90",
    )
