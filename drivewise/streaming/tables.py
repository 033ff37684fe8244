"""Parquet tables maintained by micro-batches.

Update log: a streaming aggregation in update mode emits, per micro-batch,
the new value of every key it changed.  Each batch's rows go to their own
folder ``batch=<id>`` with overwrite, so a batch replayed after a restart
replaces its own rows instead of adding to them.  The current table is, per
key, the row of the highest batch -- merge on read, one aggregation.  Every
``compact_every`` batches the current rows are stored once more as a
compacted table, and reads start from the latest one, so a read touches the
batches since then, not the whole history.

Date-partitioned tables: a batch rewrites only the date partitions it touched
(dynamic partition overwrite), recomputed from every row landed for those
dates; a placeholder row per touched date makes sure a date left with no rows
is rewritten too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``<path>/batch=<batch_id>`` (replacing a replay)."""
    if partition_by:
        # Rebalance on the partition columns: adaptive execution coalesces
        # small partitions and splits large ones, so each folder gets a few
        # well-sized files instead of one per shuffle partition.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a log, with the ``batch`` column."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    return spark.read.schema(full).parquet(path)


def current_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the highest batch (without the batch column)."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


COMPACT_EVERY = 50
COMPACTED = "_compacted"
COMPACTED_DONE = "_compacted_done"


def _last_compaction(spark: SparkSession, path: str) -> int | None:
    """Highest batch id whose compaction finished, or None.

    A compaction is finished once its marker row is committed; folders whose
    names start with ``_`` are invisible to the batch log itself.
    """
    schema = T.StructType([T.StructField("upto", T.LongType())])
    try:
        return spark.read.schema(schema).parquet(f"{path}/{COMPACTED_DONE}").agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def current_table(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Current row per key of an update log: the last compacted table plus
    the batches written after it (only those are read)."""
    last = _last_compaction(spark, path)
    log = read_batches(spark, path, schema)
    if upto is not None:
        log = log.where(F.col(BATCH_COL) <= upto)
        if last is not None and last > upto:
            last = None
    if last is None:
        return current_rows(log, keys)
    base = spark.read.schema(schema).parquet(f"{path}/{COMPACTED}/upto={last}").withColumn(BATCH_COL, F.lit(last).cast("long"))
    return current_rows(base.unionByName(log.where(F.col(BATCH_COL) > last)), keys)


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], upto: int) -> None:
    """Store the current rows as of batch ``upto`` so later reads skip older
    batches.  Rerunning it for the same batch rewrites the same folders."""
    current_table(spark, path, schema, keys, upto).select(*schema.fieldNames()).write.mode("overwrite").parquet(
        f"{path}/{COMPACTED}/upto={upto}"
    )
    spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").parquet(f"{path}/{COMPACTED_DONE}/upto={upto}")


def update_log_writer(path: str, keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` handler that stores each batch of updated keys and,
    every ``compact_every`` batches, compacts the log by ``keys``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, path, batch.schema, keys, batch_id)

    return handle


PLACEHOLDER = "_placeholder"


def with_placeholders(result: DataFrame, dates: Sequence, date_col: str = "date", dealt: bool = False) -> DataFrame:
    """The rows and one placeholder per date, with each date in few partitions."""
    marks = result.sparkSession.createDataFrame([(d,) for d in dates], T.StructType([T.StructField(date_col, T.DateType())]))
    filled = result.withColumn(PLACEHOLDER, F.lit(False)).unionByName(
        marks.withColumn(PLACEHOLDER, F.lit(True)), allowMissingColumns=True
    )
    return filled if dealt else filled.hint("rebalance", date_col)


def rewrite_dates(result: DataFrame, path: str, dates: Sequence, date_col: str = "date", dealt: bool = False) -> None:
    """Replace the ``date_col`` partitions listed in ``dates`` with ``result``.

    ``result`` holds the complete new rows of exactly those dates.  Partitions
    of other dates are left alone.  Each listed date also gets one placeholder
    row, so a date left with no rows is still rewritten (to the placeholder
    alone) in the same job and stale rows never survive; ``read_dated`` drops
    the placeholders.  With ``dealt``, the rows of a date already lie in few
    partitions and are written from there, without another shuffle.
    """
    (
        with_placeholders(result, dates, date_col, dealt)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def read_dated(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table kept by ``rewrite_dates``, without its placeholder rows."""
    full = T.StructType([*schema.fields, T.StructField(PLACEHOLDER, T.BooleanType())])
    return spark.read.schema(full).parquet(path).where(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)
