"""What a simple threshold on each attribute would have warned of."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.operators.ranks import cumulative_before, exact_quantiles, value_counts


def alarm_thresholds(peaks: DataFrame, false_alarms: float) -> DataFrame:
    """attribute, threshold, n_healthy and false_alarms: the least peak that at most this share of peaks exceed."""
    counts = value_counts(peaks, ["attribute"], "peak")
    sizes = counts.groupBy("attribute").agg(F.sum("c").alias("n_healthy"))
    ranked = cumulative_before(counts, ["attribute"], "peak", ["c"]).join(F.broadcast(sizes), "attribute")
    above = ranked.withColumn("above", F.col("n_healthy") - F.col("c_before") - F.col("c")).where(F.col("above") <= false_alarms * F.col("n_healthy"))
    lowest = above.groupBy("attribute", "n_healthy").agg(F.min(F.struct("peak", "above")).alias("at"))
    return lowest.select("attribute", F.col("at.peak").alias("threshold"), "n_healthy", F.col("at.above").alias("false_alarms"))


def early_warning(drive_days: DataFrame, attributes: Sequence[str], false_alarms: float = 0.01) -> DataFrame:
    """Per attribute: its alarm threshold, how many failures it would have caught, and how long before.

    The readings are reduced to one row per drive before attributes become
    rows.  Only the thresholds, one number per attribute, come to the driver.
    """
    schema = "attribute string, threshold long, n_healthy long, false_alarms long, n_failed long, detected long, median_lead_days double"
    if not attributes:
        return drive_days.sparkSession.createDataFrame([], schema)
    failed = F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failed")
    drives = drive_days.groupBy("serial_number").agg(failed, F.max("failure").alias("worst"), *(F.max(c).alias(c) for c in attributes))
    peaks = drives.where("failed is null and worst = 0").unpivot([], list(attributes), "attribute", "peak")
    found = alarm_thresholds(peaks, false_alarms).collect()
    thresholds = drive_days.sparkSession.createDataFrame(found, "attribute string, threshold long, n_healthy long, false_alarms long")
    limit = {x.attribute: x.threshold for x in found}
    ends = drives.where("failed is not null").select("serial_number", "failed")
    before = drive_days.select("serial_number", "date", *attributes).join(ends, "serial_number").where("date < failed")
    # Days of warning by attribute; -1 where the drive reported it but never above the threshold.
    leads = before.groupBy("serial_number", "failed").agg(
        *(
            F.coalesce(F.datediff(F.first("failed"), F.min(F.when(F.col(c) > F.lit(limit.get(c)), F.col("date")))), F.when(F.count(c) > 0, -1)).alias(c)
            for c in attributes
        )
    )
    lead = leads.unpivot([], list(attributes), "attribute", "lead").where("lead is not null")
    caught = lead.groupBy("attribute").agg(F.count("*").alias("n_failed"), F.count_if(F.col("lead") > 0).alias("detected"))
    median = exact_quantiles(lead.where("lead > 0"), ["attribute"], "lead", [0.5], ["median_lead_days"]).drop("n")
    joined = thresholds.join(caught, "attribute", "left").join(median, "attribute", "left")
    return joined.fillna(0, ["n_failed", "detected"]).select(*(x.split()[0] for x in schema.split(", ")))
