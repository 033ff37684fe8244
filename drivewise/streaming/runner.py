"""Starting drive-day streams and running them to the end of their input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from drivewise.sources.tables import DRIVE_DAY_SCHEMA, table_path


def drive_day_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of drive-day rows from ``<base_dir>/drive_days.parquet``.

    The table may be one file or a folder that deliveries are added to; the
    glob covers both.  The schema is pinned, so no inference pass runs and a
    delivery with another layout fails instead of flowing on.
    """
    reader = spark.readStream.schema(DRIVE_DAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(table_path(base_dir, "drive_days") + "*")


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Rerunning with the same checkpoint continues after the last committed
    batch, which is how a stopped job resumes.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None], output_mode: str = "append") -> DataStreamWriter:
    """Writer that hands each micro-batch (and its id) to ``handler``."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(handler)
