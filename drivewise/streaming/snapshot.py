"""Incremental refresh of the labelled per-drive snapshot.

State (one row per drive, versioned per micro-batch in ``state/batch=<id>``):
greatest failure value, first failure day, latest reading, and the chosen
snapshot reading with its label.  A micro-batch

1. lands its rows in ``landing/batch=<id>/bucket=<b>`` (drive hash buckets);
2. aggregates them per drive (max failure, first failure day, latest
   reading) -- a map-side-combined aggregation;
3. merges that with the previous state in one full outer join on the drive;
4. re-chooses the snapshot reading of touched drives:

   * never failed: the latest reading, label 0;
   * failed, first failure day unchanged: the better of the stored choice and
     this batch's readings dated before that day;
   * failed for the first time, or an earlier failure arrived: the latest
     reading before the new day from the drive's landed history -- only the
     hash buckets of those drives are read;
   * failure unknown or no reading before the failure: no snapshot row
     (a drive that stops qualifying is removed).

The result equals the batch snapshot over every row received, whatever the
grouping of rows into batches.  A replayed batch rewrites its own folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.operators.snapshot import DEFAULT_FEATURES, KEY, reading_order, unpack_reading
from drivewise.sources.tables import DRIVE_DAY_SCHEMA
from drivewise.streaming.tables import BATCH_COL, read_batches, write_batch

BUCKETS = 64


def bucket_of(col: str = KEY, buckets: int = BUCKETS) -> F.Column:
    """Stable hash bucket of a drive."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def reading_type(features: Sequence[str]) -> T.StructType:
    """Type of the reading struct compared by ``reading_order``."""
    names = ["date", "ingest_ts", *features, "model"]
    return T.StructType([T.StructField(n, DRIVE_DAY_SCHEMA[n].dataType) for n in names])


def landing_schema(features: Sequence[str]) -> T.StructType:
    """Columns landed per reading, with the drive's hash bucket."""
    names = [KEY, "date", "ingest_ts", "failure", "model", *features]
    return T.StructType([
        *[T.StructField(n, DRIVE_DAY_SCHEMA[n].dataType) for n in names],
        T.StructField("bucket", T.IntegerType()),
    ])


def state_schema(features: Sequence[str] = DEFAULT_FEATURES) -> T.StructType:
    """Schema of the per-drive state rows."""
    probe = reading_type(features)
    return T.StructType([
        T.StructField(KEY, T.StringType()),
        T.StructField("ever_failed", T.LongType()),
        T.StructField("failure_date", T.DateType()),
        T.StructField("latest", probe),
        T.StructField("chosen", probe),
        T.StructField("label", T.IntegerType()),
    ])


def previous_state(spark: SparkSession, out: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """State written by the latest batch before ``batch_id`` (empty at the start)."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    log = read_batches(spark, f"{out}/state", schema).where(F.col(BATCH_COL) < batch_id)
    last = log.agg(F.max(BATCH_COL)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return log.where(F.col(BATCH_COL) == last).drop(BATCH_COL)


def _best_before(rows: DataFrame, cutoffs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per drive of ``cutoffs`` (serial_number, failure_date): the greatest
    reading of ``rows`` dated before its failure day."""
    return (
        rows.join(cutoffs, KEY)
        .where(F.col("date") < F.col("failure_date"))
        .groupBy(KEY)
        .agg(F.max(reading_order(features)).alias("r"))
    )


def snapshot_batch_handler(out: str, features: Sequence[str] = DEFAULT_FEATURES, buckets: int = BUCKETS):
    """``foreachBatch`` handler maintaining the drive state under ``out``."""
    features = list(features)
    cols = [KEY, "date", "ingest_ts", "failure", "model", *features]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*cols)
        write_batch(rows.withColumn("bucket", bucket_of(KEY, buckets)), f"{out}/landing", batch_id, ["bucket"])
        rows = read_batches(spark, f"{out}/landing", landing_schema(features)).where(
            F.col(BATCH_COL) == batch_id
        ).select(*cols)
        prev = previous_state(spark, out, batch_id, state_schema(features))

        part = rows.groupBy(KEY).agg(
            F.max("failure").alias("n_ever"),
            F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("n_fdate"),
            F.max(reading_order(features)).alias("n_latest"),
        )
        merged = prev.join(part, KEY, "full_outer").select(
            KEY,
            F.col("n_latest").isNotNull().alias("touched"),
            F.col("failure_date").alias("old_fdate"),
            F.col("chosen").alias("old_chosen"),
            F.col("label").alias("old_label"),
            F.greatest("ever_failed", "n_ever").alias("ever_failed"),
            F.least("failure_date", "n_fdate").alias("failure_date"),
            F.greatest("latest", "n_latest").alias("latest"),
        ).persist()
        try:
            failed = F.col("touched") & F.col("failure_date").isNotNull()
            same_day = merged.where(failed & (F.col("failure_date") == F.col("old_fdate")))
            new_day = merged.where(failed & (F.col("old_fdate").isNull() | (F.col("failure_date") != F.col("old_fdate"))))

            # Failure day unchanged: stored choice vs. this batch's earlier readings.
            kept = same_day.where(F.col("old_chosen").isNotNull()).select(KEY, F.col("old_chosen").alias("r"))
            from_batch = _best_before(rows, same_day.select(KEY, "failure_date"), features)
            # New or earlier failure day: the drive's whole landed history, its buckets only.
            need = new_day.select(KEY, "failure_date", bucket_of(KEY, buckets).alias("bucket"))
            wanted = [r[0] for r in need.select("bucket").distinct().collect()]
            history = read_batches(spark, f"{out}/landing", landing_schema(features)).where(
                (F.col(BATCH_COL) <= batch_id) & F.col("bucket").isin(wanted)
            )
            from_history = _best_before(history.select(*cols), need.select(KEY, "failure_date"), features)
            chosen_failed = kept.unionByName(from_batch).unionByName(from_history).groupBy(KEY).agg(F.max("r").alias("new_chosen"))

            state = merged.join(chosen_failed, KEY, "left").select(
                KEY,
                "ever_failed",
                "failure_date",
                "latest",
                F.when(~F.col("touched"), F.col("old_chosen"))
                .when(F.col("failure_date").isNotNull(), F.col("new_chosen"))
                .when(F.col("ever_failed") == 0, F.col("latest"))
                .alias("chosen"),
                F.when(~F.col("touched"), F.col("old_label"))
                .when(F.col("failure_date").isNotNull(), F.when(F.col("new_chosen").isNotNull(), F.lit(1)))
                .when(F.col("ever_failed") == 0, F.lit(0))
                .cast("int")
                .alias("label"),
            )
            write_batch(state, f"{out}/state", batch_id)
        finally:
            merged.unpersist()

    return handle


def current_snapshot(spark: SparkSession, out: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """The stored snapshot: drives with a chosen reading, in the batch snapshot's columns."""
    features = list(features)
    state = read_batches(spark, f"{out}/state", state_schema(features))
    last = state.agg(F.max(BATCH_COL)).first()[0]
    current = state.where(F.col(BATCH_COL) == F.lit(last)).where(F.col("chosen").isNotNull())
    return current.select(KEY, *unpack_reading("chosen", features), F.col("label"))
