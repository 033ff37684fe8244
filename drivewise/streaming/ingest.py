"""Streaming curation of delivered readings.

Each micro-batch lands its valid rows in ``landing/batch=<id>/date=<d>``
and its invalid rows in ``quarantine_invalid/batch=<id>``.  The curated table
and the conflict quarantine are partitioned by date; a batch recomputes, with
the batch curation rules, only the dates it touched, from every row landed for
those dates, and replaces exactly those partitions.  This makes the result the
same as curating the whole table at once, whatever the order or grouping of
deliveries, and a replayed batch rewrites the same folders.

Work per batch grows with the rows of the dates it touches (a late row
touches one more day), not with the history of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.operators.ingest import curate, invalid_reason
from drivewise.sources.tables import DRIVE_DAY_SCHEMA
from drivewise.streaming.tables import read_batches, read_dated, rewrite_dates, write_batch


def ingest_batch_handler(out: str):
    """``foreachBatch`` handler maintaining ``<out>/curated`` and the quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marked = batch.withColumn("reason", invalid_reason(batch)).persist()
        try:
            write_batch(marked.where(F.col("reason").isNotNull()), f"{out}/quarantine_invalid", batch_id)
            valid = marked.where(F.col("reason").isNull()).drop("reason")
            write_batch(valid, f"{out}/landing", batch_id, partition_by=["date"])
            dates = sorted(r[0] for r in valid.select("date").distinct().collect())
        finally:
            marked.unpersist()
        if not dates:
            return
        landed = landing_rows(spark, out).where(F.col("date").isin(dates))
        curated, conflicts = curate(landed)
        rewrite_dates(curated, f"{out}/curated", dates, dealt=True)
        rewrite_dates(conflicts, f"{out}/quarantine_conflict", dates)

    return handle


def landing_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every valid row landed so far, in the drive-day column order."""
    cols = DRIVE_DAY_SCHEMA.fieldNames()
    return read_batches(spark, f"{out}/landing", DRIVE_DAY_SCHEMA).select(*cols)


def curated_table(spark: SparkSession, out: str) -> DataFrame:
    """The curated drive-day table as it stands."""
    return read_dated(spark, f"{out}/curated", DRIVE_DAY_SCHEMA).select(*DRIVE_DAY_SCHEMA.fieldNames())


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Invalid and conflicting rows, with their reason."""
    schema = T.StructType([*DRIVE_DAY_SCHEMA.fields, T.StructField("reason", T.StringType())])
    cols = schema.fieldNames()
    invalid = read_batches(spark, f"{out}/quarantine_invalid", schema).select(*cols)
    conflict = read_dated(spark, f"{out}/quarantine_conflict", schema).select(*cols)
    return invalid.unionByName(conflict)
