"""Profiling and data-quality jobs over the raw readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from drivewise.operators import profile, quality
from drivewise.operators.correlation import raw_norm_correlation as _raw_norm_correlation
from drivewise.sources import read_drive_days, read_drive_models

DEFAULT_MIN_FAILURES = 30
SPARSE_THRESHOLD = 0.05


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A handful of raw rows to eyeball the data."""
    return profile.preview_rows(read_drive_days(spark, base_dir), n)


def schema_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the raw table with Spark type names; no data is read."""
    return profile.schema_describe(spark, read_drive_days(spark, base_dir))


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of raw rows."""
    return profile.row_count(read_drive_days(spark, base_dir))


def date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last reading day and the number of distinct days."""
    return profile.date_range(read_drive_days(spark, base_dir))


def panel_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row health check of the raw readings."""
    return profile.panel_overview(read_drive_days(spark, base_dir))


def unique_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model text: distinct drives, rows and rank by rows."""
    return profile.unique_models(read_drive_days(spark, base_dir))


def failure_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model text: drive-days, failures and failure rate in percent."""
    return profile.failure_summary(read_drive_days(spark, base_dir))


def failure_rate_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models ranked by failure rate for the failure-rate chart."""
    return profile.failure_rate_rank(failure_summary(spark, base_dir))


def threshold_sensitivity(spark: SparkSession, base_dir: str, thresholds: Sequence[int] = profile.DEFAULT_THRESHOLDS) -> DataFrame:
    """Models kept and failures covered for each candidate failure minimum."""
    return profile.threshold_sensitivity(spark, failure_summary(spark, base_dir), thresholds)


def coverage_statement(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Models passing the chosen minimum and their share of failures, with a sentence."""
    return profile.coverage_statement(spark, failure_summary(spark, base_dir), min_failures)


def eligible_models(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Models with at least ``min_failures`` failures: the scope of the analysis."""
    return profile.eligible_models(failure_summary(spark, base_dir), min_failures)


def eligible_scope(spark: SparkSession, base_dir: str, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Raw rows of the eligible models, all columns unchanged."""
    dd = read_drive_days(spark, base_dir)
    return profile.restrict_to_models(dd, profile.eligible_models(profile.failure_summary(dd), min_failures))


def null_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share of every smart_ column."""
    return profile.null_fraction(read_drive_days(spark, base_dir))


def null_fraction_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share of every raw smart column per model text."""
    return profile.null_fraction_by_model(read_drive_days(spark, base_dir))


def sparse_columns(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """smart_ columns whose null share is above ``threshold``."""
    return profile.sparse_columns(null_fraction(spark, base_dir), threshold)


def raw_norm_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw columns paired with their normalized twins (names only)."""
    return profile.raw_norm_pairs(spark, read_drive_days(spark, base_dir).columns)


def feature_columns(spark: SparkSession, base_dir: str, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Raw smart columns not sparse at ``threshold``, in table order."""
    return profile.feature_columns(spark, read_drive_days(spark, base_dir), threshold)


def chosen_features(spark: SparkSession, drive_days: DataFrame, threshold: float = SPARSE_THRESHOLD) -> list[str]:
    """The feature list itself (schema-sized, so it is a Python list)."""
    sparse = profile.sparse_names(profile.sparse_columns(profile.null_fraction(drive_days), threshold))
    return profile.choose_features(drive_days.columns, sparse)


def raw_norm_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rho of each raw column with its normalized twin at drive-day grain."""
    dd = read_drive_days(spark, base_dir)
    return _raw_norm_correlation(dd, profile.raw_norm_pairs(spark, dd.columns))


def failure_summary_by_vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drive-days, drives, failures and rate per catalog vendor."""
    return quality.failures_by_catalog(read_drive_days(spark, base_dir), read_drive_models(spark, base_dir), ["vendor"])


def failure_rate_by_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drive-days, drives, failures and rate per nominal capacity and interface."""
    return quality.failures_by_catalog(read_drive_days(spark, base_dir), read_drive_models(spark, base_dir), ["capacity_bytes", "interface"])


def annualized_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model text: failures per 100 drive-years with a 95 % Poisson interval."""
    return quality.annualized_failure_rate(read_drive_days(spark, base_dir).select("model", "failure"))


def uncatalogued_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model texts absent from the catalog, with their normalised catalog match."""
    return quality.uncatalogued_models(read_drive_days(spark, base_dir), read_drive_models(spark, base_dir))


def serial_model_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drives reported under more than one model text."""
    return quality.serial_model_conflicts(read_drive_days(spark, base_dir))


def duplicate_drive_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drive-days reported more than once."""
    return quality.duplicate_drive_days(read_drive_days(spark, base_dir))


def readings_after_failure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drives that kept reporting after their first failure day."""
    return quality.readings_after_failure(read_drive_days(spark, base_dir))


def drive_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drive: observed span, reporting days, failure outcome, model texts."""
    return quality.drive_lifetime(read_drive_days(spark, base_dir))


def daily_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and model text: drives, rows, failures and rate."""
    return quality.daily_failure_counts(read_drive_days(spark, base_dir))


def approx_unique_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model text: approximate distinct drives, exact rows."""
    return quality.approx_unique_models(read_drive_days(spark, base_dir))


def approx_daily_drives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: exact rows and failures, approximate distinct drives."""
    return quality.approx_daily_drives(read_drive_days(spark, base_dir))
