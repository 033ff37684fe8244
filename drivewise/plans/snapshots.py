"""Jobs around the labelled one-row-per-drive snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from drivewise.operators import profile
from drivewise.operators import snapshot as snap_ops
from drivewise.operators.snapshot import DEFAULT_FEATURES
from drivewise.session import fresh_path
from drivewise.sources import read_drive_days

DEFAULT_MIN_FAILURES = 30


def scope(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Raw rows of the models with at least ``min_failures`` failures."""
    dd = read_drive_days(spark, base_dir)
    return profile.restrict_to_models(dd, profile.eligible_models(profile.failure_summary(dd), min_failures))


def _narrow(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Only the columns the collapse reads, so the scan prunes the rest."""
    return df.select("serial_number", "model", "date", "failure", "ingest_ts", *features)


def snapshot(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = DEFAULT_MIN_FAILURES,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """The labelled snapshot, written once as Parquet under the session's
    shared folder and returned as the re-read table."""
    rows = _narrow(scope(spark, base_dir, min_failures), features)
    return snap_ops.build_snapshot(spark, rows, features, fresh_path(spark, "snapshot"))


def ever_failed(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Per drive in scope: greatest failure value."""
    return snap_ops.ever_failed(scope(spark, base_dir, min_failures).select("serial_number", "failure"))


def first_failure(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Per failed drive in scope: first failure day."""
    return snap_ops.first_failure(scope(spark, base_dir, min_failures).select("serial_number", "date", "failure"))


def latest_healthy(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = DEFAULT_MIN_FAILURES,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Never-failed drives with their latest reading."""
    rows = _narrow(scope(spark, base_dir, min_failures), features)
    return snap_ops.latest_healthy(snap_ops.drive_flags(rows, features), features)


def last_before_failure(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = DEFAULT_MIN_FAILURES,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Failed drives with their last reading before the first failure day."""
    rows = _narrow(scope(spark, base_dir, min_failures), features)
    return snap_ops.last_before_failure(rows, snap_ops.drive_flags(rows, features), features)


def snapshot_dropped_drives(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = DEFAULT_MIN_FAILURES,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Drives in scope that the snapshot leaves out, with the reason."""
    rows = _narrow(scope(spark, base_dir, min_failures), features)
    return snap_ops.snapshot_dropped_drives(rows, features)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of healthy and failed drives in the snapshot."""
    return profile.class_balance(snapshot(spark, base_dir))


def listwise_rows(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Snapshot rows complete in every feature and the label."""
    return snap_ops.listwise_rows(snapshot(spark, base_dir, features=features), features)
