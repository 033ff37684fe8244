"""Curating delivered readings into one row per drive and day.

Rules:

* a row is invalid if failure is not null, 0 or 1, or a smart_N_normalized
  value lies outside 1-253; invalid rows go to quarantine;
* among valid rows of one (serial_number, date) the greatest ingest_ts wins;
  exact repeats count once;
* if distinct rows share the greatest ingest_ts of a key, every row of that
  key is quarantined as a conflict.

The winner is an ordinary aggregate per key, ``max(struct(ingest_ts, mark,
row))``, where ``mark`` is a hash of the whole row.  Distinct rows tie exactly
when the greatest and the least mark at the greatest ingest_ts differ.  A null
ingest_ts is less than any other.  Each row is shuffled once, by day.

Only rows that break a rule or whose drive-day was delivered more than once
can end in quarantine.  They are picked out in one pass and stored, and the
conflicts are looked for among them; where they are few, picking them out
needs no shuffle of the other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.functions.columns import normalized_columns
from drivewise.functions.numeric import ntz_micros
from drivewise.operators.snapshot import write_once
from drivewise.session import fresh_path

KEYS = ["serial_number", "date"]
#: Parts of a day, by drive, that tasks curate and write on their own.
PARTS = 4


def invalid_reason(df: DataFrame) -> F.Column:
    """Null for a valid row, else the first rule it breaks."""
    failure_ok = F.col("failure").isNull() | F.col("failure").isin(0, 1)
    reason = F.when(~failure_ok, F.lit("invalid_failure"))
    norms = normalized_columns(df.columns)
    if norms:
        out_of_range = F.lit(False)
        for c in norms:
            out_of_range = out_of_range | F.coalesce((F.col(c) < 1) | (F.col(c) > 253), F.lit(False))
        reason = reason.when(out_of_range, F.lit("normalized_out_of_range"))
    return reason


def row_mark(cols: list[str]) -> F.Column:
    """A hash of the whole row, which also tells where its nulls are."""
    return F.xxhash64(*cols, F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in cols]))


def repeated_keys(rows: DataFrame) -> DataFrame:
    """Hashes of the keys that more than one row has; only these hashes are shuffled, and nothing is sorted."""
    return rows.groupBy(F.xxhash64(*KEYS).alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key")


def doubtful_rows(marked: DataFrame) -> DataFrame:
    """The rows that have a `reason` or share their drive-day with another row."""
    repeated = write_once(repeated_keys(marked), fresh_path(marked.sparkSession, "repeated-days"))
    return marked.join(repeated, F.xxhash64(*KEYS) == F.col("key"), "left").where("reason is not null or key is not null").drop("key")


def curate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (curated, quarantine).

    curated: one row per surviving (serial_number, date), the input's columns
    unchanged.  quarantine: the rejected rows with a ``reason`` column.
    """
    cols = df.columns
    marked = df.withColumn("reason", invalid_reason(df))
    valid = marked.where("reason is null").drop("reason")

    row = F.struct(*[F.col(c) for c in cols])
    micros = ntz_micros(F.col("ingest_ts"))
    mark = row_mark(cols)
    least = F.min(F.struct(micros.isNull().alias("unknown"), (-micros).alias("k"), mark.alias("mark"))).alias("lo")
    conflict = F.col("hi.mark") != F.col("lo.mark")
    greatest = F.max(F.struct(F.col("ingest_ts").alias("k"), mark.alias("mark"), row.alias("r"))).alias("hi")
    # Dealt out by day, the rows can be written to their days without another shuffle.
    dealt = valid.withColumn("_part", F.pmod(F.xxhash64("serial_number"), F.lit(PARTS))).repartition("date", "_part")
    # Grouped by day first, they are also in the order in which they are written.
    latest = dealt.groupBy("date", "_part", "serial_number").agg(greatest, least).where(~conflict)
    winners = latest.select(*[F.col(c) if c in KEYS else F.col(f"hi.r.{c}").alias(c) for c in cols])

    doubtful = write_once(doubtful_rows(marked), fresh_path(df.sparkSession, "doubtful-rows"))
    marks = doubtful.where("reason is null").groupBy(*KEYS).agg(F.max(F.struct(F.col("ingest_ts").alias("k"), mark.alias("mark"))).alias("hi"), least)
    conflicts = write_once(marks.where(conflict).select(*KEYS, F.lit("conflicting_latest").alias("conflict")), fresh_path(df.sparkSession, "conflicting-days"))
    reason = F.coalesce("reason", "conflict").alias("reason")
    quarantine = doubtful.join(conflicts, KEYS, "left").select(*cols, reason).where("reason is not null")
    return winners, quarantine


def write_curated(curated: DataFrame, quarantine: DataFrame, out_dir: str) -> DataFrame:
    """Write the curated table partitioned by date and the quarantine beside it.

    Both writes overwrite their folder, so running again -- or again after a
    stop, since a failed write leaves no committed files -- gives the same
    tables.  Returns the curated table re-read with the input column order.
    """
    cols = curated.columns
    # Each day comes in a few parts, so its folder gets a few files rather
    # than one per shuffle partition.
    curated.write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/curated")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    spark = curated.sparkSession
    return spark.read.schema(curated.schema).parquet(f"{out_dir}/curated").select(*cols)
