"""Streaming jobs over delivered drive-day files.

Each job reads ``<base_dir>/drive_days.parquet`` (a file, or a folder that
deliveries are added to) as a stream, processes everything available, and
returns its result table as it stands.  Pass the same ``out_dir`` again to
continue after new deliveries or after a stop: the checkpoint under it holds
the committed progress.  Without ``out_dir`` a new folder under the session's
shared folder is used.  The running aggregates compact their update logs
every ``compact_every`` micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from drivewise.operators.snapshot import DEFAULT_FEATURES
from drivewise.session import fresh_path
from drivewise.streaming import counts
from drivewise.streaming.ingest import curated_table, ingest_batch_handler
from drivewise.streaming.runner import drive_day_stream, for_each_batch, run_to_end
from drivewise.streaming.rank_tests import current_tests, rank_test_handler
from drivewise.streaming.snapshot import current_snapshot, snapshot_batch_handler
from drivewise.streaming.tables import COMPACT_EVERY, update_log_writer


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else fresh_path(spark, name)


def _run_aggregate(spark, base_dir, out, build, keys, max_files_per_trigger, compact_every):
    stream = drive_day_stream(spark, base_dir, max_files_per_trigger)
    agg = build(stream)
    writer = update_log_writer(f"{out}/updates", keys, compact_every)
    run_to_end(for_each_batch(agg, writer, "update"), f"{out}/checkpoint")
    return agg.schema


def stream_ingest_drive_days(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Curated drive-day table kept current as deliveries stream in (late and
    repeated rows included); equals the batch curation of every row received."""
    out = _out(spark, out_dir, "stream-ingest")
    stream = drive_day_stream(spark, base_dir, max_files_per_trigger)
    run_to_end(for_each_batch(stream, ingest_batch_handler(out)), f"{out}/checkpoint")
    return curated_table(spark, out)


def stream_failure_summary(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per-model drive-days, failures and failure rate, kept current over a stream."""
    out = _out(spark, out_dir, "stream-failure-summary")
    schema = _run_aggregate(spark, base_dir, out, counts.model_totals, counts.MODEL_KEYS, max_files_per_trigger, compact_every)
    return counts.failure_summary_view(spark, f"{out}/updates", schema)


def stream_daily_failure_counts(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Per day and model: drives reporting, rows and failures; a late row
    updates its own day however late it arrives."""
    out = _out(spark, out_dir, "stream-daily-counts")
    schema = _run_aggregate(spark, base_dir, out, counts.drive_day_totals, counts.DRIVE_DAY_KEYS, max_files_per_trigger, compact_every)
    return counts.daily_counts_view(spark, f"{out}/updates", schema)


def stream_first_failure(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Each drive's first failure day, corrected when an earlier failure arrives late."""
    out = _out(spark, out_dir, "stream-first-failure")
    schema = _run_aggregate(spark, base_dir, out, counts.first_failures, counts.DRIVE_KEYS, max_files_per_trigger, compact_every)
    return counts.first_failure_view(spark, f"{out}/updates", schema)


def stream_latest_reading(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Latest reading of every drive; an older late row never replaces a newer one."""
    out = _out(spark, out_dir, "stream-latest-reading")
    schema = _run_aggregate(spark, base_dir, out, counts.latest_readings, counts.DRIVE_KEYS, max_files_per_trigger, compact_every)
    return counts.latest_reading_view(spark, f"{out}/updates", schema)


def incremental_snapshot_refresh(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Labelled per-drive snapshot over every reading received, merged batch
    by batch into the stored state."""
    out = _out(spark, out_dir, "snapshot-refresh")
    stream = drive_day_stream(spark, base_dir, max_files_per_trigger)
    run_to_end(for_each_batch(stream, snapshot_batch_handler(out, features)), f"{out}/checkpoint")
    return current_snapshot(spark, out, features)


def stream_snapshot_statistics(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    features: Sequence[str] = DEFAULT_FEATURES,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Failed-versus-healthy rank tests over every reading received, stored
    anew after each delivery from what it changed in the snapshot."""
    out = _out(spark, out_dir, "snapshot-statistics")
    stream = drive_day_stream(spark, base_dir, max_files_per_trigger)
    run_to_end(for_each_batch(stream, rank_test_handler(out, features, compact_every)), f"{out}/checkpoint")
    return current_tests(spark, out)
