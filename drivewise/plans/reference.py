"""Reference SQL for DuckDB, one file per computation in ``sql/``.

Each file states, over the raw tables registered as views by name, what a
query returns; the tests run it and compare its rows with the Spark job.
Most files carry the name of their query; the streaming jobs end in the same
tables as batch computations and share their files.
"""

from __future__ import annotations

from importlib import resources

# Queries whose reference SQL file has another name than the query.
SHARED_SQL = {
    "exploration_job": "eligible_models",
    "ingest_drive_days": "curated_drive_days",
    "stream_ingest_drive_days": "curated_drive_days",
    "stream_failure_summary": "failure_summary",
    "stream_daily_failure_counts": "daily_failure_counts",
    "stream_first_failure": "first_failure_all_models",
    "stream_latest_reading": "latest_reading",
    "incremental_snapshot_refresh": "snapshot_all_models",
}


def sql_text(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("drivewise.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_files() -> list[str]:
    """Names of all reference SQL files, without the extension."""
    folder = resources.files("drivewise.plans").joinpath("sql")
    return sorted(i.name[: -len(".sql")] for i in folder.iterdir() if i.name.endswith(".sql"))


def reference_sql(query_names: set[str] | None = None) -> dict[str, str]:
    """Query name -> reference SQL text, for the queries that have one.

    With ``query_names`` only those queries are considered (files named after
    a helper computation, not a query, are then left out).
    """
    files = set(sql_files())
    out = {name: sql_text(name) for name in files if query_names is None or name in query_names}
    for query, file in SHARED_SQL.items():
        if file in files and (query_names is None or query in query_names):
            out[query] = sql_text(file)
    return dict(sorted(out.items()))
