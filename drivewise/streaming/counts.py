"""Running per-model and per-day counts, first failures and latest readings.

Each is a streaming aggregation without a watermark: a row counts however
late it arrives, and the state store keeps one entry per key (model;
date x model x drive; drive).  The aggregation emits changed keys in update
mode into an update log (see ``tables``); the current result is read from
the log.  All aggregates are partial-merge functions (count, sum, min, max),
so each micro-batch is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.functions.numeric import ntz_micros, pct
from drivewise.streaming.tables import current_table

# Keys of the running aggregates (and of their update logs).
MODEL_KEYS = ["model"]
DRIVE_DAY_KEYS = ["date", "model", "serial_number"]
DRIVE_KEYS = ["serial_number"]


# --- per-model drive-days and failures ------------------------------------------------

def model_totals(stream: DataFrame) -> DataFrame:
    """Running drive_days and failures (nulls ignored) per model text."""
    return stream.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("drive_days"),
        F.sum("failure").cast("bigint").alias("failures"),
    )



def failure_summary_view(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """Current per-model summary with the failure rate in percent (4 decimals)."""
    cur = current_table(spark, log_path, schema, MODEL_KEYS)
    return cur.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("drive_days"), 4))


# --- per-day, per-model counts ---------------------------------------------------------

def drive_day_totals(stream: DataFrame) -> DataFrame:
    """Running rows and failures per (date, model text, drive).

    Keeping the drive in the key makes the distinct-drive count exact without
    a distinct aggregate in the stream: it is the number of keys per
    (date, model).
    """
    return stream.groupBy(*DRIVE_DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("failure").cast("bigint").alias("failures"),
    )



def daily_counts_view(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """Current per (date, model): distinct drives, rows, failures and rate."""
    cur = current_table(spark, log_path, schema, DRIVE_DAY_KEYS)
    agg = cur.groupBy("date", "model").agg(
        F.count(F.lit(1)).alias("n_drives"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )
    return agg.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("n_rows"), 4))


# --- first failure per drive -----------------------------------------------------------

def first_failures(stream: DataFrame) -> DataFrame:
    """Per drive with a failure = 1 row: the least (date, model text) of those
    rows and how many there are.  A late, earlier failure lowers the minimum."""
    return (
        stream.where(F.col("failure") == 1)
        .groupBy(*DRIVE_KEYS)
        .agg(
            F.min(F.struct("date", "model")).alias("first"),
            F.count(F.lit(1)).alias("n_failure_rows"),
        )
    )



def first_failure_view(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """Current first failure day, its model text and failure-row count per drive."""
    cur = current_table(spark, log_path, schema, DRIVE_KEYS)
    return cur.select(
        "serial_number",
        F.col("first.date").alias("failure_date"),
        F.col("first.model").alias("model"),
        "n_failure_rows",
    )


# --- latest reading per drive ----------------------------------------------------------

LATEST_COLUMNS = ["date", "model", "failure", "smart_9_raw", "smart_194_raw", "ingest_ts"]


def _descending(col: str) -> list[Column]:
    # Nulls lose, then larger values first, under an ascending minimum.
    return [F.col(col).isNull(), -F.col(col)]


def latest_order() -> Column:
    """Sort key whose minimum is the preferred reading of a drive: greatest
    date, then greatest ingest_ts, greatest failure, least model text,
    greatest smart_194_raw, greatest smart_9_raw (nulls lowest)."""
    return F.struct(
        (-F.unix_date("date")).alias("k_date"),
        (-ntz_micros(F.col("ingest_ts"))).alias("k_ts"),
        *[k.alias(f"k_failure_{i}") for i, k in enumerate(_descending("failure"))],
        F.col("model").alias("k_model"),
        *[k.alias(f"k_194_{i}") for i, k in enumerate(_descending("smart_194_raw"))],
        *[k.alias(f"k_9_{i}") for i, k in enumerate(_descending("smart_9_raw"))],
        *[F.col(name) for name in LATEST_COLUMNS],
    )


def latest_readings(stream: DataFrame) -> DataFrame:
    """Per drive, its preferred reading so far; an older late row never wins."""
    return stream.groupBy(*DRIVE_KEYS).agg(F.min(latest_order()).alias("best"))


def latest_reading_view(spark: SparkSession, log_path: str, schema: T.StructType) -> DataFrame:
    """Current latest reading per drive."""
    cur = current_table(spark, log_path, schema, DRIVE_KEYS)
    return cur.select("serial_number", *[F.col(f"best.{c}").alias(c) for c in LATEST_COLUMNS])
