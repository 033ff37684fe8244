"""Multi-step jobs: exploration, snapshot, statistics, curated ingest,
Parquet export and survival curves.

The jobs write their intermediate and side tables under an output folder
(by default a new folder under the session's shared folder) and return their
headline table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivewise.functions.numeric import pct
from drivewise.operators import classify, correlation, ingest, profile, register, stats, survival
from drivewise.operators import snapshot as snap_ops
from drivewise.plans.classification import prepare
from drivewise.session import fresh_path
from drivewise.sources import read_drive_days, read_drive_models
from drivewise.sources.deliveries import read_deliveries

EXPLORATION_THRESHOLDS = (10, 20, 30, 40, 50, 60, 100)
MIN_FAILURES = 30
SPARSE_THRESHOLD = 0.05
CORRELATION_THRESHOLD = 0.7


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_path(spark, name)


def exploration_job(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = MIN_FAILURES,
    thresholds: Sequence[int] = EXPLORATION_THRESHOLDS,
    out_dir: str | None = None,
) -> DataFrame:
    """Profile the raw readings and return the models with enough failures.

    Side tables written under ``out_dir``: schema, overview (row count and
    date range), models (per-model drives, rows, failures and rate) and
    thresholds.  All per-model figures come from one pass over the readings,
    stored once and re-read.
    """
    out = _out(spark, out_dir, "exploration")
    dd = read_drive_days(spark, base_dir)
    profile.schema_describe(spark, dd).write.mode("overwrite").parquet(f"{out}/schema")
    dd.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("date").alias("n_days"),
    ).write.mode("overwrite").parquet(f"{out}/overview")
    per_model = dd.groupBy("model").agg(
        F.count_distinct("serial_number").alias("n_drives"),
        F.count(F.lit(1)).alias("drive_days"),
        F.sum("failure").cast("bigint").alias("failures"),
    )
    models = snap_ops.write_once(per_model.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("drive_days"), 4)), f"{out}/models")
    summary = models.select("model", "drive_days", "failures", "failure_rate_pct")
    profile.threshold_sensitivity(spark, summary, thresholds).write.mode("overwrite").parquet(f"{out}/thresholds")
    return profile.eligible_models(summary, min_failures)


def snapshot_tables(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = MIN_FAILURES,
    sparse_threshold: float = SPARSE_THRESHOLD,
    out_dir: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """The snapshot on automatically chosen features, written once, with its
    side tables (null fractions, sparse columns, eligible models, class
    balance, dropped failed drives).  Returns (wide snapshot, features)."""
    out = _out(spark, out_dir, "snapshot-job")
    dd = read_drive_days(spark, base_dir)
    nulls = snap_ops.write_once(profile.null_fraction(dd), f"{out}/null_fraction")
    sparse = profile.sparse_columns(nulls, sparse_threshold)
    sparse.write.mode("overwrite").parquet(f"{out}/sparse_columns")
    features = profile.choose_features(dd.columns, profile.sparse_names(sparse))
    eligible = snap_ops.write_once(profile.eligible_models(profile.failure_summary(dd), min_failures), f"{out}/eligible_models")
    rows = profile.restrict_to_models(dd, eligible).select("serial_number", "model", "date", "failure", "ingest_ts", *features)
    wide = snap_ops.build_snapshot(spark, rows, features, f"{out}/snapshot")
    profile.class_balance(wide).write.mode("overwrite").parquet(f"{out}/class_balance")
    dropped = snap_ops.snapshot_dropped_drives(rows, features)
    dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("n_drives")).write.mode("overwrite").parquet(f"{out}/dropped")
    return wide, features


def snapshot_job(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = MIN_FAILURES,
    sparse_threshold: float = SPARSE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """The snapshot on automatically chosen features, in long form:
    one row per drive and feature."""
    wide, features = snapshot_tables(spark, base_dir, min_failures, sparse_threshold, out_dir)
    return snap_ops.snapshot_long(wide, features)


def statistics_job(
    spark: SparkSession,
    base_dir: str,
    min_failures: int = MIN_FAILURES,
    sparse_threshold: float = SPARSE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank-test every snapshot feature and return the significant ones by
    |effect|.  Also written: the rank-test table, the Spearman matrix, the
    highly correlated pairs and the logistic check (coefficients, ROC-AUC,
    classification report)."""
    out = _out(spark, out_dir, "statistics-job")
    wide, features = snapshot_tables(spark, base_dir, min_failures, sparse_threshold, f"{out}/snapshot")
    tested = snap_ops.write_once(stats.mann_whitney_p(wide, features), f"{out}/mann_whitney")
    rho = snap_ops.write_once(correlation.spearman_long(wide, features), f"{out}/spearman_long")
    correlation.correlation_matrix(rho, features).write.mode("overwrite").parquet(f"{out}/spearman_matrix")
    correlation.high_corr_pairs(rho, features, CORRELATION_THRESHOLD).write.mode("overwrite").parquet(f"{out}/high_corr_pairs")
    check = prepare(spark, wide, features)
    fitted = classify.fit_logistic(check.wide, check.weights, features)
    coef, intercept = fitted if fitted is not None else (None, None)
    classify.coefficient_table(spark, features, coef, intercept).write.mode("overwrite").parquet(f"{out}/coefficients")
    scores = classify.score(check.wide, features, coef, intercept)
    classify.roc_auc(scores, check.split).write.mode("overwrite").parquet(f"{out}/roc_auc")
    classify.classification_report(scores).write.mode("overwrite").parquet(f"{out}/classification_report")
    return stats.shortlist(tested)


def parquet_slice(drive_days: DataFrame, condition: Column | str, out_path: str) -> DataFrame:
    """Write every column of the rows meeting ``condition`` (SQL text or a
    Column) to ``out_path``, overwriting it; rows whose condition is null are
    not written.  Returns the re-read slice."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return snap_ops.write_once(drive_days.where(cond), out_path)


def parquet_slice_export(spark: SparkSession, base_dir: str, condition: Column | str = "true", out_path: str | None = None) -> DataFrame:
    """Export the raw readings that meet a condition, by default all of them, to a Parquet folder."""
    return parquet_slice(read_drive_days(spark, base_dir), condition, out_path or fresh_path(spark, "slice"))


def ingest_drive_days(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate the delivered readings: pinned schema, quarantine, latest
    delivery per drive-day, written partitioned by date."""
    out = _out(spark, out_dir, "ingest")
    curated, quarantine = ingest.curate(read_drive_days(spark, base_dir, pinned=True))
    return ingest.write_curated(curated, quarantine, out)


def ingest_csv_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Curate a folder of daily CSV files, whatever order or set of columns each has.

    Rows that can't be read are written to `unreadable` as they came; the rest
    goes through the rules of `ingest_drive_days`.
    """
    out = _out(spark, out_dir, "csv-ingest")
    rows, unreadable = read_deliveries(spark, folder, stored=f"{out}/delivered")
    unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")
    return ingest.write_curated(*ingest.curate(rows), out)


def drive_register(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the register of all drives: catalog identity and whether each is active, failed or silent."""
    found = register.drive_register(read_drive_days(spark, base_dir), read_drive_models(spark, base_dir))
    return snap_ops.write_once(found, out_path or fresh_path(spark, "drive-register"))


def survival_curve_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kaplan-Meier survival per model over days observed."""
    return survival.survival_curve_by_model(read_drive_days(spark, base_dir).select("serial_number", "model", "date", "failure"))
