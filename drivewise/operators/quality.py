"""Data-quality checks and per-drive / per-day profiles of the raw panel.

Per-drive questions that need a drive's first failure day before they can
count its other rows are answered in two steps: a per-drive aggregate (partial
aggregation collapses a hot drive map-side), then a join of the readings to
the drives that failed.  That join side has one row per failed drive; adaptive
execution broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.functions.numeric import pct
from drivewise.operators.sizing import broadcast_if_small


def failures_by_catalog(drive_days: DataFrame, drive_models: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Failures and rate per value of catalog columns (null for model texts not in the catalog).

    The readings are first reduced to one row per (model text, drive), so the
    catalog join sees drives, not drive-days; the catalog is broadcast after a
    size check.
    """
    catalog = broadcast_if_small(drive_models.select("model", *columns))
    per_drive = drive_days.groupBy("model", "serial_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("failure").alias("failures"),
    )
    joined = per_drive.join(catalog, "model", "left")
    agg = joined.groupBy(*columns).agg(
        F.sum("n_rows").cast("bigint").alias("drive_days"),
        F.count_distinct("serial_number").alias("n_drives"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )
    return agg.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("drive_days"), 4))


def normalize_model_text(col: F.Column) -> F.Column:
    """Trim white space at both ends, turn each run of white space and
    hyphens into one space, lower-case."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"[\s-]+", " "))


def uncatalogued_models(drive_days: DataFrame, drive_models: DataFrame) -> DataFrame:
    """Model texts of the readings that are not byte-for-byte catalog models,
    with the single catalog model they normalise to (null if none or several)."""
    texts = drive_days.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("serial_number").alias("n_drives"),
    )
    catalog = drive_models.select("model")
    unknown = texts.join(broadcast_if_small(catalog), "model", "left_anti")
    keyed = catalog.groupBy(normalize_model_text(F.col("model")).alias("key")).agg(
        F.count(F.lit(1)).alias("n_match"),
        F.min("model").alias("candidate"),
    )
    matches = keyed.select("key", F.when(F.col("n_match") == 1, F.col("candidate")).alias("catalog_match"))
    out = unknown.withColumn("key", normalize_model_text(F.col("model"))).join(broadcast_if_small(matches), "key", "left")
    return out.select("model", "n_rows", "n_drives", "catalog_match")


def serial_model_conflicts(drive_days: DataFrame) -> DataFrame:
    """Drives reported under two or more model texts.

    collect_set is merged map-side, so each drive carries only its few
    distinct texts through the shuffle.
    """
    agg = drive_days.groupBy("serial_number").agg(
        F.array_sort(F.collect_set("model")).alias("models"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where(F.size("models") >= 2).select(
        "serial_number",
        F.size("models").cast("bigint").alias("n_models"),
        "models",
        "n_rows",
    )


def duplicate_drive_days(drive_days: DataFrame) -> DataFrame:
    """(serial_number, date) pairs with two or more rows.

    First the pairs with repeats are found from four narrow columns; only
    their rows are then compared in full to count distinct rows.
    """
    keys = ["serial_number", "date"]
    pairs = (
        drive_days.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )
    whole_row = F.struct(*[F.col(c) for c in drive_days.columns])
    repeated = drive_days.join(pairs.select(*keys), keys, "left_semi")
    distinct_rows = repeated.groupBy(*keys).agg(F.count_distinct(whole_row).alias("n_distinct"))
    return pairs.join(distinct_rows, keys).select(
        "serial_number", "date", "n_rows", "n_distinct", "first_ingest_ts", "last_ingest_ts"
    )


def first_failure_days(drive_days: DataFrame) -> DataFrame:
    """Per drive with a failure = 1 row: its least such date as failure_date."""
    return (
        drive_days.where(F.col("failure") == 1)
        .groupBy("serial_number")
        .agg(F.min("date").alias("failure_date"))
    )


def readings_after_failure(drive_days: DataFrame) -> DataFrame:
    """Drives with rows dated after their first failure day."""
    first = first_failure_days(drive_days)
    last = drive_days.groupBy("serial_number").agg(F.max("date").alias("last_date"))
    later = (
        drive_days.select("serial_number", "date", "failure")
        .join(first, "serial_number")
        .where(F.col("date") > F.col("failure_date"))
        .groupBy("serial_number", "failure_date")
        .agg(
            F.count(F.lit(1)).alias("n_after"),
            F.sum(F.when(F.col("failure") == 1, 1).otherwise(0)).cast("bigint").alias("failures_after"),
        )
    )
    return later.join(last, "serial_number").select(
        "serial_number",
        F.col("failure_date").alias("first_failure"),
        "n_after",
        "last_date",
        "failures_after",
    )


def drive_lifetime(drive_days: DataFrame) -> DataFrame:
    """Per drive: observed span, reporting days, failure outcome, model texts."""
    return drive_days.groupBy("serial_number").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
        F.max("failure").alias("ever_failed"),
        F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("first_failure"),
        F.count_distinct("model").alias("n_models"),
    )


def daily_failure_counts(drive_days: DataFrame) -> DataFrame:
    """Per (date, model text): distinct drives, rows, failures, rate (4 decimals)."""
    agg = drive_days.groupBy("date", "model").agg(
        F.count_distinct("serial_number").alias("n_drives"),
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("failures"),
    )
    return agg.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("n_rows"), 4))


def approx_unique_models(drive_days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per model text: HyperLogLog++ distinct drives (relative error ``rsd``) and exact rows.

    One aggregation level with fixed-size sketches, instead of the two levels
    an exact distinct count needs.
    """
    return drive_days.groupBy("model").agg(
        F.approx_count_distinct("serial_number", rsd).alias("n_drives"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_daily_drives(drive_days: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and failures, approximate distinct drives."""
    return drive_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("serial_number", rsd).alias("n_drives"),
        F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("failures"),
    )


# Two-sided 95 % standard normal quantile, used for the Poisson interval.
Z_95 = 1.959963984540054


def annualized_failure_rate(drive_days: DataFrame, z: float = Z_95) -> DataFrame:
    """Per model text: failures per 100 drive-years with a 95 % interval.

    drive_years = drive_days / 365.  The interval on the failure count k is
    Byar's approximation to the exact Poisson interval:
    lower = k (1 - 1/(9k) - z/(3 sqrt k))^3 (0 when k = 0),
    upper = (k+1) (1 - 1/(9(k+1)) + z/(3 sqrt(k+1)))^3;
    both are divided by drive_years like the count itself.  Rates are in
    percent and rounded to 4 decimals.
    """
    agg = drive_days.groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"),
        F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("failures"),
    )
    k = F.col("failures").cast("double")
    k1 = k + F.lit(1.0)
    lower = F.when(k > 0, k * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * k) - F.lit(z) / (F.lit(3.0) * F.sqrt(k)), 3)).otherwise(F.lit(0.0))
    upper = k1 * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * k1) + F.lit(z) / (F.lit(3.0) * F.sqrt(k1)), 3)
    years = F.col("drive_days") / F.lit(365.0)
    return agg.select(
        "model",
        "drive_days",
        years.alias("drive_years"),
        "failures",
        F.round(F.lit(100.0) * k / years, 4).alias("afr_pct"),
        F.round(F.lit(100.0) * F.greatest(lower, F.lit(0.0)) / years, 4).alias("afr_low_pct"),
        F.round(F.lit(100.0) * upper / years, 4).alias("afr_high_pct"),
    )
