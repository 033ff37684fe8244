"""Profiling of the raw drive-day panel.

Every function takes DataFrames and returns a DataFrame; nothing is collected
except schema-level lists (column names).

Grouped results here have one row per model text or per column, so the final
ranking windows (which run over the whole, already-aggregated result) stay
small however large the panel is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivewise.functions.columns import raw_columns, smart_columns
from drivewise.functions.numeric import pct, round_half_away

DEFAULT_THRESHOLDS = (5, 10, 15, 20, 30, 50)
DEFAULT_MIN_FAILURES = 30


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` unchanged rows, in no particular order."""
    return df.limit(n)


_TYPE_NAMES = {"timestamp_ntz": "timestamp"}


def schema_describe(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, column_type, nullable.

    Built from the schema alone; no data is read.  Timestamps without a time
    zone are listed as ``timestamp``.
    """
    rows = [
        (i + 1, f.name, _TYPE_NAMES.get(f.dataType.simpleString(), f.dataType.simpleString()), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("column_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def row_count(df: DataFrame) -> DataFrame:
    """One row: n = number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def date_range(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: min_date, max_date and the number of distinct dates present."""
    d = F.col(date_col)
    return df.agg(
        F.min(d).alias("min_date"),
        F.max(d).alias("max_date"),
        F.count_distinct(d).alias("n_days"),
    )


def panel_overview(df: DataFrame) -> DataFrame:
    """One-row health check: size, width, time span, models, drives, failures.

    The three distinct counts are exact; Spark plans them with one expand and
    two aggregation levels, all partial before the shuffle.
    """
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("date").alias("n_days"),
        F.count_distinct("model").alias("n_models"),
        F.count_distinct("serial_number").alias("n_drives"),
        F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("total_failures"),
    )


def unique_models(df: DataFrame, model_col: str = "model") -> DataFrame:
    """Per model text: distinct drives, rows, and rank by rows (ties by model)."""
    agg = df.groupBy(F.col(model_col).alias("model")).agg(
        F.count_distinct("serial_number").alias("n_drives"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("model")))
    return agg.withColumn("rank", rank.cast("int"))


def failure_summary(df: DataFrame) -> DataFrame:
    """Per model text: drive_days, failures and failure_rate_pct (4 decimals).

    failures ignores null failure values and is null when all of a model's
    are null; drive_days counts every row.
    """
    agg = df.groupBy("model").agg(
        F.count(F.lit(1)).alias("drive_days"),
        F.sum("failure").cast("bigint").alias("failures"),
    )
    return agg.withColumn("failure_rate_pct", pct(F.col("failures"), F.col("drive_days"), 4))


def failure_rate_rank(summary: DataFrame) -> DataFrame:
    """failure_summary rows ranked by failure rate, highest first, nulls last."""
    w = Window.orderBy(F.desc_nulls_last("failure_rate_pct"), F.asc("model"))
    return summary.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "model",
        "drive_days",
        "failures",
        "failure_rate_pct",
    )


def threshold_sensitivity(spark: SparkSession, summary: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """For each failure minimum Y (in list order): models with failures >= Y,
    the failures they cover and their share of all failures (1 decimal).

    The thresholds are merged into the per-model rows and one running sum in
    failure order answers every threshold at once, without pairing each
    threshold with each model.
    """
    marks = spark.createDataFrame(
        [(i + 1, int(y)) for i, y in enumerate(thresholds)],
        "position int, min_failures bigint",
    )
    models = summary.where(F.col("failures").isNotNull()).select(
        F.lit(None).cast("int").alias("position"),
        F.col("failures").cast("bigint").alias("value"),
        F.lit(0).alias("kind"),
    )
    points = marks.select("position", F.col("min_failures").alias("value"), F.lit(1).alias("kind"))
    merged = models.unionByName(points)
    running = Window.orderBy(F.desc("value"), F.asc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    is_model = F.col("kind") == 0
    out = (
        merged.withColumn("models_kept", F.sum(F.when(is_model, 1).otherwise(0)).over(running))
        .withColumn("failures_covered", F.sum(F.when(is_model, F.col("value")).otherwise(0)).over(running))
        .withColumn("total", F.sum(F.when(is_model, F.col("value"))).over(everything))
        .where(F.col("kind") == 1)
    )
    share = F.when(F.coalesce(F.col("total"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        round_half_away(F.lit(100.0) * F.col("failures_covered") / F.col("total"), 1)
    )
    return out.select(
        F.col("position").cast("int").alias("position"),
        F.col("value").cast("bigint").alias("min_failures"),
        F.col("models_kept").cast("bigint").alias("models_kept"),
        F.col("failures_covered").cast("bigint").alias("failures_covered"),
        share.alias("pct_of_failures"),
    )


def coverage_statement(spark: SparkSession, summary: DataFrame, min_failures: int = DEFAULT_MIN_FAILURES) -> DataFrame:
    """Threshold sensitivity at one minimum, with a one-line sentence."""
    row = threshold_sensitivity(spark, summary, [min_failures])
    return row.select(
        "min_failures",
        "models_kept",
        "pct_of_failures",
        F.concat(
            F.col("models_kept").cast("string"),
            F.lit(" models covering "),
            F.format_number(F.col("pct_of_failures"), 1),
            F.lit("% of failures"),
        ).alias("statement"),
    )


def eligible_models(summary: DataFrame, min_failures: int = 5) -> DataFrame:
    """failure_summary rows with failures >= min_failures (nulls excluded)."""
    return summary.where(F.col("failures") >= F.lit(min_failures))


def restrict_to_models(df: DataFrame, models: DataFrame, model_col: str = "model") -> DataFrame:
    """Rows of ``df`` whose model text equals one of ``models.model`` exactly.

    The models are joined to the readings; adaptive execution broadcasts them
    where their measured size allows, so that the readings aren't shuffled.
    """
    return df.join(models.select(model_col).distinct(), model_col, "left_semi").select(*df.columns)


def null_fraction(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: share of rows where it is null (4 decimals) and rank, highest first.

    One pass over the data computes every column's fraction.
    """
    cols = list(columns) if columns is not None else smart_columns(df.columns)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, null_fraction double, rank int")
    wide = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column", "null_fraction")
    long = long.withColumn("null_fraction", round_half_away(F.col("null_fraction"), 4))
    w = Window.orderBy(F.desc("null_fraction"), F.asc("column"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def null_fraction_by_model(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (model text, raw column): rows of the model and the null share (4 decimals)."""
    cols = list(columns) if columns is not None else raw_columns(df.columns)
    agg = df.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in cols],
    )
    long = agg.unpivot(["model", "n_rows"], cols, "column", "n_null")
    return long.select(
        "model",
        "column",
        "n_rows",
        round_half_away(F.col("n_null") / F.col("n_rows"), 4).alias("null_fraction"),
    )


def sparse_columns(null_fractions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Columns whose rounded null fraction is strictly above ``threshold``."""
    return null_fractions.where(F.col("null_fraction") > F.lit(float(threshold))).select("column", "null_fraction")


def raw_norm_pairs(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Pairs (raw_col, normalized_col) of smart_ stems that have both columns.

    position orders raw_col as text, so smart_10_raw precedes smart_1_raw.
    """
    names = set(columns)
    pairs = []
    for c in columns:
        if c.startswith("smart_") and c.endswith("_raw"):
            twin = c[: -len("_raw")] + "_normalized"
            if twin in names:
                pairs.append((c, twin))
    pairs.sort()
    rows = [(i + 1, r, n) for i, (r, n) in enumerate(pairs)]
    return spark.createDataFrame(rows, "position int, raw_col string, normalized_col string")


def choose_features(columns: Sequence[str], sparse: Sequence[str]) -> list[str]:
    """Raw smart columns that are not sparse, in table order."""
    drop = set(sparse)
    return [c for c in raw_columns(columns) if c not in drop]


def sparse_names(sparse: DataFrame) -> list[str]:
    """Column names of a sparse_columns result (one row per table column, so small)."""
    return [r[0] for r in sparse.select("column").collect()]


def feature_columns(spark: SparkSession, df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The chosen feature columns with their position among the chosen ones."""
    sparse = sparse_names(sparse_columns(null_fraction(df), threshold))
    chosen = choose_features(df.columns, sparse)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(chosen)], "position int, column string")


def class_balance(snapshot: DataFrame, label_col: str = "label") -> DataFrame:
    """Per label present: n and pct of the non-null-label rows (2 decimals)."""
    counts = snapshot.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        F.col("label").cast("int").alias("label"),
        "n",
        round_half_away(F.lit(100.0) * F.col("n") / total, 2).alias("pct"),
    )
