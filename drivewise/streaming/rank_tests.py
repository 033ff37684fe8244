"""Rank tests on the snapshot, kept current by the changes of each delivery.

A rank test needs only how many failed and healthy drives have each value.
These counts are stored.  A delivery changes the snapshot rows of the drives
it mentions: their old values are taken off the counts and the new ones added,
so no reading and no other drive is looked at again.  A replayed batch starts
from the counts before it and so gives the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.operators.snapshot import DEFAULT_FEATURES, KEY
from drivewise.operators.stats import ranked_tests
from drivewise.streaming.snapshot import landing_schema, previous_state, snapshot_batch_handler, state_schema
from drivewise.streaming.tables import BATCH_COL, COMPACT_EVERY, compact, current_table, read_batches, write_batch

COUNT_KEYS = ["attribute", "value", "label"]
COUNTS = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("drives", T.LongType()),
    ]
)


def signed_values(state: DataFrame, features: Sequence[str], sign: int) -> DataFrame:
    """attribute, value, label and `sign` for each value of the drives that have a snapshot row."""
    wide = state.where("chosen is not null").select("label", *(F.col("chosen")[c].alias(c) for c in features))
    return wide.unpivot(["label"], list(features), "attribute", "value").where("value is not null").select(*COUNT_KEYS, F.lit(sign).alias("drives"))


def rank_test_handler(out: str, features: Sequence[str] = DEFAULT_FEATURES, compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` handler that refreshes the snapshot, the value counts and the tests under ``out``."""
    features = list(features)
    refresh = snapshot_batch_handler(out, features)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        refresh(batch, batch_id)
        named = read_batches(spark, f"{out}/landing", landing_schema(features)).where(F.col(BATCH_COL) == batch_id).select(KEY).distinct()
        after = read_batches(spark, f"{out}/state", state_schema(features)).where(F.col(BATCH_COL) == batch_id)
        before = previous_state(spark, out, batch_id, state_schema(features))
        new, old = (signed_values(x.join(named, KEY, "left_semi"), features, sign) for x, sign in ((after, 1), (before, -1)))
        changes = new.union(old).groupBy(*COUNT_KEYS).agg(F.sum("drives").alias("change")).where("change != 0")
        known = current_table(spark, f"{out}/counts", COUNTS, COUNT_KEYS, batch_id - 1) if batch_id else spark.createDataFrame([], COUNTS)
        totals = changes.join(known, COUNT_KEYS, "left").select(*COUNT_KEYS, (F.coalesce("drives", F.lit(0)) + F.col("change")).alias("drives"))
        write_batch(totals, f"{out}/counts", batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(spark, f"{out}/counts", COUNTS, COUNT_KEYS, batch_id)
        counts = current_table(spark, f"{out}/counts", COUNTS, COUNT_KEYS, batch_id).where("drives > 0")
        write_batch(ranked_tests(counts, "drives"), f"{out}/tests", batch_id)

    return handle


def current_tests(spark: SparkSession, out: str) -> DataFrame:
    """The tests stored after the last delivery."""
    log = spark.read.parquet(f"{out}/tests")
    return log.where(F.col(BATCH_COL) == log.agg(F.max(BATCH_COL)).first()[0]).drop(BATCH_COL)
