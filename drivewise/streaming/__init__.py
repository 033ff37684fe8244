"""Streaming forms of the ingest, counting and snapshot jobs.

Every stream reads delivered drive-day files with the pinned schema and runs
with a checkpoint in the shared folder, so a stopped job resumes from its last
committed micro-batch.  Results are kept as Parquet tables that each
micro-batch updates idempotently (a replayed batch rewrites its own folders),
so no row is lost or counted twice.
"""
