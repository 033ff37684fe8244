"""Rank tests refreshed by changes equal those over all rows received so far."""

from __future__ import annotations

import os

from drivewise.operators import stats
from drivewise.operators.snapshot import DEFAULT_FEATURES
from drivewise.plans import streams
from drivewise.streaming.snapshot import current_snapshot
from test_streams import _deliveries, _write


def rounded(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in df.collect())


def test_each_delivery_refreshes_the_tests(spark, tmp_path):
    base, out = str(tmp_path), str(tmp_path / "out")
    folder = os.path.join(base, "drive_days.parquet")
    for start, chunks in enumerate([x] for x in _deliveries(base, "random", 3, seed=5)):
        _write(folder, chunks, start)
        # A new call after a stop goes on from what is stored.
        got = streams.stream_snapshot_statistics(spark, base, out_dir=out, compact_every=2)
        # The snapshot itself is compared with the reference SQL elsewhere.
        want = stats.mann_whitney_p(current_snapshot(spark, out), list(DEFAULT_FEATURES))
        assert got.dtypes == want.dtypes
        assert rounded(got) == rounded(want) and got.count() > 0


def test_one_delivery_equals_many(spark, tmp_path):
    found = []
    for parts in (1, 3):
        base = str(tmp_path / str(parts))
        _write(os.path.join(base, "drive_days.parquet"), _deliveries(base, "random", parts, seed=parts))
        found.append(rounded(streams.stream_snapshot_statistics(spark, base, out_dir=f"{base}/out", max_files_per_trigger=1)))
    assert found[0] == found[1] != []
