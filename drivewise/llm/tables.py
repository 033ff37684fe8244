"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from drivewise.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once as Parquet and read them back.

    Later steps reuse the files instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
