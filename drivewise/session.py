"""Session-level helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  Every executor must be able to read
    it, so a machine-local temporary folder is never chosen here.  Where the
    setting is absent, a folder under the session's warehouse directory is
    used: Spark writes managed tables there, so it is already a location the
    whole cluster shares.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if warehouse:
            base = warehouse.rstrip("/") + "/_drivewise_shared"
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a shared folder"
        )
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder, one per call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
