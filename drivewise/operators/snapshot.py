"""Collapse of the drive-day panel into one labelled row per drive.

Rule (per serial_number, within the rows in scope):

* greatest failure is 0 -> the drive's latest reading, label 0;
* some row has failure = 1 -> with d the least such date, the latest reading
  dated before d, however old, label 1; no such reading -> the drive is left
  out ("no_reading_before_failure");
* failure null on every row -> left out ("failure_unknown").

Among readings on the chosen day the greatest ingest_ts wins, then the
greatest feature values in order (nulls lowest), then the greatest model text,
so the choice never depends on row order.

Plan shape.  "Latest reading" is ``max(struct(date, ingest_ts, features...,
model))``: an ordinary aggregate, so it is merged map-side and a drive with a
huge number of rows is reduced before the shuffle.  One aggregation per drive
yields the healthy rows, the failure flags and each failed drive's first
failure day.  The failed drives' rows come from a backward as-of lookup: the
readings joined to the failed drives on serial_number and filtered to dates
before the failure day, then the same max.  The failed-drive side holds one
row per failed drive; adaptive execution broadcasts it when its measured size
allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FEATURES = (
    "smart_1_raw",
    "smart_5_raw",
    "smart_7_raw",
    "smart_9_raw",
    "smart_187_raw",
    "smart_194_raw",
    "smart_197_raw",
    "smart_198_raw",
)

KEY = "serial_number"


def reading_order(features: Sequence[str]) -> F.Column:
    """The comparison order of readings of one drive, as one struct."""
    return F.struct(
        F.col("date"),
        F.col("ingest_ts"),
        *[F.col(f) for f in features],
        F.col("model"),
    )


def unpack_reading(col: str, features: Sequence[str]) -> list[F.Column]:
    return [
        F.col(f"{col}.model").alias("model"),
        F.col(f"{col}.date").alias("snapshot_date"),
        *[F.col(f"{col}.{f}").alias(f) for f in features],
    ]


def drive_flags(scope: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per drive in scope: ever_failed, failure_date (first failure = 1 day)
    and its latest reading (struct ``latest``)."""
    return scope.groupBy(KEY).agg(
        F.max("failure").alias("ever_failed"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failure_date"),
        F.max(reading_order(features)).alias("latest"),
    )


def ever_failed(scope: DataFrame) -> DataFrame:
    """Per drive in scope: greatest failure value (null if all null)."""
    return scope.groupBy(KEY).agg(F.max("failure").alias("ever_failed"))


def first_failure(scope: DataFrame) -> DataFrame:
    """Per drive in scope with a failure = 1 row: the least such date."""
    return scope.where(F.col("failure") == 1).groupBy(KEY).agg(F.min("date").alias("failure_date"))


def latest_before(
    readings: DataFrame,
    events: DataFrame,
    order: F.Column,
    key: str = KEY,
    time_col: str = "date",
    event_col: str = "event_time",
) -> DataFrame:
    """Backward as-of lookup: for each key of ``events``, the greatest
    ``order`` value among ``readings`` of that key strictly before the event.

    ``events`` has one row per key.  Keys with no earlier reading get no row.
    Result columns: key, event_col, ``chosen`` (the greatest ``order`` value).
    """
    return (
        readings.join(events.select(key, event_col), key)
        .where(F.col(time_col) < F.col(event_col))
        .groupBy(key, event_col)
        .agg(F.max(order).alias("chosen"))
    )


def latest_healthy(flags: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Drives whose greatest failure is 0, with their latest reading."""
    return flags.where(F.col("ever_failed") == 0).select(KEY, *unpack_reading("latest", features))


def last_before_failure(scope: DataFrame, flags: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Failed drives with their last reading dated before the first failure day."""
    failed = flags.where(F.col("failure_date").isNotNull()).select(KEY, F.col("failure_date").alias("event_time"))
    chosen = latest_before(scope, failed, reading_order(features))
    cols = unpack_reading("chosen", features)
    return chosen.select(KEY, cols[0], cols[1], F.col("event_time").alias("failure_date"), *cols[2:])


def snapshot(scope: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """One labelled row per drive: serial_number, model, snapshot_date,
    features..., label."""
    features = list(features)
    flags = drive_flags(scope, features)
    healthy = latest_healthy(flags, features).withColumn("label", F.lit(0))
    failed = last_before_failure(scope, flags, features).drop("failure_date").withColumn("label", F.lit(1))
    cols = [KEY, "model", "snapshot_date", *features, "label"]
    return healthy.select(*cols).unionByName(failed.select(*cols))


def snapshot_dropped_drives(scope: DataFrame, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Drives in scope without a snapshot row, with the reason."""
    flags = drive_flags(scope, features)
    failed = last_before_failure(scope, flags, features).select(KEY, F.lit(True).alias("has_reading"))
    joined = flags.join(failed, KEY, "left")
    reason = (
        F.when(F.col("ever_failed").isNull(), F.lit("failure_unknown"))
        .when(F.col("failure_date").isNotNull() & F.col("has_reading").isNull(), F.lit("no_reading_before_failure"))
    )
    out = joined.select(KEY, reason.alias("reason"), F.col("failure_date"))
    out = out.where(F.col("reason").isNotNull())
    return out.select(
        KEY,
        "reason",
        F.when(F.col("reason") == "failure_unknown", F.lit(None).cast("date")).otherwise(F.col("failure_date")).alias("failure_date"),
    )


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the re-read table.

    Downstream statistics then start from the stored files instead of
    re-running the collapse, and the lineage is cut.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def listwise_rows(snap: DataFrame, features: Sequence[str] = DEFAULT_FEATURES, label_col: str = "label") -> DataFrame:
    """Snapshot rows with no null in any feature nor in the label."""
    return snap.dropna(how="any", subset=[*features, label_col])


def snapshot_long(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Snapshot in long form: one row per drive and feature (value may be null)."""
    return snap.unpivot(
        [KEY, "model", "snapshot_date", "label"], list(features), "feature", "value"
    ).select(KEY, "model", "snapshot_date", F.col("label").cast("int").alias("label"), "feature", F.col("value").cast("bigint").alias("value"))


def build_snapshot(spark: SparkSession, scope: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Snapshot of ``scope`` written once to ``path`` and re-read."""
    return write_once(snapshot(scope, features), path)
