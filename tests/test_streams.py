"""Streaming jobs end in the same tables as their batch forms, whatever the
order and grouping of deliveries, and resume after a stop without lost or
doubled rows.

Deliveries are built from the odd-row tables (nulls, repeats, re-sent and
conflicting rows): the rows are shuffled and split into several files that
the stream picks up one per micro-batch.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck
from drivewise.plans import streams
from drivewise.plans.reference import reference_sql
from drivewise.streaming import ingest

SQL = reference_sql()


def _odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _deliveries(scratch: str, order: str, parts: int, seed: int = 7) -> list:
    table = pq.read_table(os.path.join(_odd_dir(), "drive_days.parquet"))
    if order == "ingest_ts":
        idx = np.argsort(table.column("ingest_ts").to_numpy(), kind="stable")
    else:
        idx = np.random.default_rng(seed).permutation(table.num_rows)
    return [table.take(chunk) for chunk in np.array_split(idx, parts)]


def _write(folder: str, chunks, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture()
def base(scratch):
    return tempfile.mkdtemp(prefix="deliveries-", dir=scratch)


STREAMS = {
    "stream_failure_summary": streams.stream_failure_summary,
    "stream_daily_failure_counts": streams.stream_daily_failure_counts,
    "stream_first_failure": streams.stream_first_failure,
    "stream_latest_reading": streams.stream_latest_reading,
    "stream_ingest_drive_days": streams.stream_ingest_drive_days,
    "incremental_snapshot_refresh": streams.incremental_snapshot_refresh,
}


def test_conflicts_are_stored_without_reading_the_landed_rows_again(spark, base, monkeypatch):
    sources, rewrite = {}, ingest.rewrite_dates

    def watched(result, path, *args, **options):
        sources[os.path.basename(path)] = " ".join(result.inputFiles())
        rewrite(result, path, *args, **options)

    monkeypatch.setattr(ingest, "rewrite_dates", watched)
    _write(os.path.join(base, "drive_days.parquet"), _deliveries(base, "random", 1))
    streams.stream_ingest_drive_days(spark, base, out_dir=os.path.join(base, "out"))
    assert "/landing/" in sources["curated"] and "/landing/" not in sources["quarantine_conflict"]


@pytest.mark.parametrize("name", ["stream_daily_failure_counts", "stream_latest_reading"])
def test_compacted_logs_give_the_same_result(spark, base, name):
    _write(os.path.join(base, "drive_days.parquet"), _deliveries(base, "random", 5, seed=3))
    # Compacting after every second batch: reads start from a compacted table.
    got = STREAMS[name](spark, base, out_dir=os.path.join(base, "out"), max_files_per_trigger=1, compact_every=2)
    assert os.path.isdir(os.path.join(base, "out", "updates", "_compacted", "upto=3"))
    assert_same(got, duck(_odd_dir(), SQL[name]))
