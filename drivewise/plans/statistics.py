"""Statistics jobs on the labelled snapshot (default scope and features)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from drivewise.operators import correlation, stats, trend
from drivewise.operators.snapshot import DEFAULT_FEATURES
from drivewise.plans.snapshots import snapshot
from drivewise.sources import read_drive_days, read_smart_attributes


def mann_whitney(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per feature: U, rank-biserial effect and group medians."""
    return stats.mann_whitney(snapshot(spark, base_dir, features=features), features)


def mann_whitney_p(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per feature: the rank test with z, p-value and p-value rank."""
    return stats.mann_whitney_p(snapshot(spark, base_dir, features=features), features)


def mann_whitney_by_model(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """The rank test per eligible model and feature."""
    return stats.mann_whitney_by_model(snapshot(spark, base_dir, features=features), features)


def roc_auc_by_attribute(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """ROC-AUC of each raw feature on its own."""
    return stats.roc_auc_by_attribute(snapshot(spark, base_dir, features=features), features)


def group_quantiles(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Exact medians and 90th percentiles per feature and label."""
    return stats.group_quantiles(snapshot(spark, base_dir, features=features), features)


def approx_group_quantiles(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Sketch-based medians and 90th percentiles per feature and label."""
    return stats.approx_group_quantiles(snapshot(spark, base_dir, features=features), features)


def spearman_long(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Pairwise-complete Spearman rho of every ordered feature pair."""
    return correlation.spearman_long(snapshot(spark, base_dir, features=features), features)


def pearson_long(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Pairwise-complete Pearson rho of every ordered feature pair."""
    return correlation.pearson_long(snapshot(spark, base_dir, features=features), features)


def spearman_matrix(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Square Spearman matrix of the features."""
    return correlation.correlation_matrix(spearman_long(spark, base_dir, features), features)


def high_corr_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.7, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Feature pairs with |Spearman rho| >= threshold."""
    return correlation.high_corr_pairs(spearman_long(spark, base_dir, features), features, threshold)


def heatmap_cells(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Heatmap cells: every ordered pair at two decimals."""
    return correlation.heatmap_cells(spearman_long(spark, base_dir, features))


def shortlist(spark: SparkSession, base_dir: str, min_effect: float = 0.0, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Significant features by size of effect."""
    return stats.shortlist(mann_whitney_p(spark, base_dir, features), min_effect)


def shortlist_dedup(spark: SparkSession, base_dir: str, threshold: float = 0.7, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Shortlist without features redundant with a stronger kept one."""
    snap = snapshot(spark, base_dir, features=features)
    short = stats.shortlist(stats.mann_whitney_p(snap, features))
    return correlation.shortlist_dedup(short, correlation.spearman_long(snap, features), threshold)


def significant_attributes(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Features with p < 0.05 in p-value order."""
    return stats.significant_attributes(mann_whitney_p(spark, base_dir, features))


def effect_bars(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Effect per feature with significance flag, smallest effect first."""
    return stats.effect_bars(mann_whitney_p(spark, base_dir, features))


def boxplot_stats(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Box-plot figures per significant feature and group."""
    snap = snapshot(spark, base_dir, features=features)
    significant = stats.significant_attributes(stats.mann_whitney_p(snap, features))
    return stats.boxplot_stats(snap, significant)


def attribute_report(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Rank-test rows with SMART attribute numbers and names."""
    return stats.attribute_report(mann_whitney_p(spark, base_dir, features), read_smart_attributes(spark, base_dir))


def attribute_trend_before_failure(
    spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES, horizon: int = 30
) -> DataFrame:
    """Per feature, outcome and day 1..horizon before failure (or before the
    end of observation for healthy drives): drives reporting, median, p90."""
    readings = read_drive_days(spark, base_dir).select("serial_number", "date", "failure", "ingest_ts", *features)
    return trend.attribute_trend(readings, features, horizon)
