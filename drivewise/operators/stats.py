"""Failed-versus-healthy statistics on the labelled snapshot.

The snapshot is unpivoted once to (attribute, label, value) and every feature
is handled in the same jobs; per-feature results are one row per attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivewise.functions.numeric import round_half_away, two_sided_normal_p
from drivewise.operators.ranks import exact_quantiles, rank_sum_table
from drivewise.operators.sizing import broadcast_if_small

SIGNIFICANCE = 0.05


def long_values(snap: DataFrame, features: Sequence[str], extra_keys: Sequence[str] = ()) -> DataFrame:
    """(extra_keys..., label, attribute, value) for non-null feature values."""
    long = snap.select(*extra_keys, "label", *features).unpivot(
        [*extra_keys, "label"], list(features), "attribute", "value"
    )
    return long.where(F.col("value").isNotNull() & F.col("label").isNotNull())


def _medians(long: DataFrame, keys: Sequence[str], small_groups: bool, weight: str | None = None) -> DataFrame:
    q = exact_quantiles(long, [*keys, "label"], "value", [0.5], ["median"], small_groups=small_groups, weight=weight)
    return q.groupBy(*keys).agg(
        F.max(F.when(F.col("label") == 0, F.col("median"))).alias("healthy_median"),
        F.max(F.when(F.col("label") == 1, F.col("median"))).alias("failed_median"),
    )


def mann_whitney_long(
    long: DataFrame, keys: Sequence[str] = ("attribute",), small_groups: bool = True, weight: str | None = None
) -> DataFrame:
    """Rank test per group of a long (keys..., label, value) table, each row
    of which may stand for ``weight`` values.

    Columns: keys..., u_stat, effect, n_healthy, n_failed, healthy_median,
    failed_median, tie_term.
    """
    keys = list(keys)
    u = rank_sum_table(long, keys, small_groups=small_groups, weight=weight)
    effect = round_half_away(F.lit(2.0) * F.col("u_stat") / (F.col("n_failed") * F.col("n_healthy")) - F.lit(1.0), 4)
    med = _medians(long, keys, small_groups, weight)
    return u.join(med, keys, "left").select(
        *keys,
        "u_stat",
        effect.alias("effect"),
        "n_healthy",
        "n_failed",
        "healthy_median",
        "failed_median",
        "tie_term",
    )


def with_p_values(mw: DataFrame) -> DataFrame:
    """Add z and p_value: normal approximation with tie and continuity corrections."""
    n1 = F.col("n_failed").cast("double")
    n0 = F.col("n_healthy").cast("double")
    n = n1 + n0
    var = n1 * n0 / F.lit(12.0) * ((n + 1) - F.col("tie_term") / (n * (n - 1)))
    sigma = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = F.when(sigma > 0, (F.abs(F.col("u_stat") - n1 * n0 / 2) - F.lit(0.5)) / sigma).otherwise(F.lit(0.0))
    out = mw.withColumn("z", z)
    return out.withColumn("p_value", F.when(sigma > 0, two_sided_normal_p(F.col("z"))).otherwise(F.lit(1.0)))


def mann_whitney(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: u_stat, effect (rank-biserial, 4 decimals), group sizes and medians."""
    return mann_whitney_long(long_values(snap, features)).drop("tie_term")


def mann_whitney_p(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """mann_whitney plus z, p_value and rank by p_value (ties by attribute)."""
    return ranked_tests(long_values(snap, features))


def ranked_tests(long: DataFrame, weight: str | None = None) -> DataFrame:
    """`mann_whitney_p` of a long (attribute, label, value) table, each row of
    which may stand for ``weight`` values."""
    tested = with_p_values(mann_whitney_long(long, weight=weight)).drop("tie_term")
    w = Window.orderBy(F.asc("p_value"), F.asc("attribute"))
    return tested.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "attribute",
        "u_stat",
        "effect",
        "n_healthy",
        "n_failed",
        "healthy_median",
        "failed_median",
        "z",
        "p_value",
    )


def mann_whitney_by_model(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """The rank test per (model text, feature) on each model's snapshot rows."""
    long = long_values(snap, features, ["model"])
    tested = with_p_values(mann_whitney_long(long, ["model", "attribute"], small_groups=False))
    return tested.select(
        "model", "attribute", "u_stat", "effect", "n_healthy", "n_failed",
        "healthy_median", "failed_median", "z", "p_value",
    )


def roc_auc_by_attribute(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: u_stat / (n_failed n_healthy), higher values scoring as failed."""
    u = rank_sum_table(long_values(snap, features), ["attribute"])
    return u.select(
        "attribute",
        (F.col("u_stat") / (F.col("n_failed").cast("double") * F.col("n_healthy"))).alias("auc"),
        "n_healthy",
        "n_failed",
    )


def group_quantiles(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: exact median and 0.9 quantile for healthy and failed drives."""
    long = long_values(snap, features)
    q = exact_quantiles(long, ["attribute", "label"], "value", [0.5, 0.9], ["median", "p90"])
    return _by_label(snap, features, q)


def approx_group_quantiles(snap: DataFrame, features: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As group_quantiles, from ``percentile_approx`` sketches (rank error
    about 1 / accuracy of each group's size); each value is a group value."""
    long = long_values(snap, features)
    q = long.groupBy("attribute", "label").agg(
        F.percentile_approx(F.col("value"), [0.5, 0.9], accuracy).alias("q")
    )
    q = q.select("attribute", "label", F.col("q")[0].cast("double").alias("median"), F.col("q")[1].cast("double").alias("p90"))
    return _by_label(snap, features, q)


def _by_label(snap: DataFrame, features: Sequence[str], q: DataFrame) -> DataFrame:
    spark = snap.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "attribute string")
    wide = q.groupBy("attribute").agg(
        F.max(F.when(F.col("label") == 0, F.col("median"))).alias("healthy_median"),
        F.max(F.when(F.col("label") == 0, F.col("p90"))).alias("healthy_p90"),
        F.max(F.when(F.col("label") == 1, F.col("median"))).alias("failed_median"),
        F.max(F.when(F.col("label") == 1, F.col("p90"))).alias("failed_p90"),
    )
    return names.join(wide, "attribute", "left").select(
        "attribute", "healthy_median", "healthy_p90", "failed_median", "failed_p90"
    )


def boxplot_stats(snap: DataFrame, attributes: DataFrame) -> DataFrame:
    """Box-plot figures per (attribute, group) for the given attributes.

    ``attributes`` has an ``attribute`` column naming snapshot columns (at
    most one row per table column).  Quartiles are exact; whiskers are the
    extreme values within 1.5 IQR of the box.
    """
    names = [r[0] for r in attributes.select("attribute").collect()]
    spark = snap.sparkSession
    schema = (
        "attribute string, group string, n bigint, q1 double, median double, q3 double, "
        "whisker_low double, whisker_high double, n_outliers bigint"
    )
    if not names:
        return spark.createDataFrame([], schema)
    long = long_values(snap, names)
    q = exact_quantiles(long, ["attribute", "label"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fence_lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    fence_hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col("value").cast("double")
    joined = long.join(F.broadcast(q), ["attribute", "label"])
    inside = (v >= fence_lo) & (v <= fence_hi)
    agg = joined.groupBy("attribute", "label", "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("n_outliers"),
    )
    group = F.when(F.col("label") == 0, F.lit("Healthy")).otherwise(F.lit("Failed"))
    return agg.select(
        "attribute", group.alias("group"), F.col("n").cast("bigint").alias("n"),
        "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers",
    )


def significant_attributes(tested: DataFrame) -> DataFrame:
    """mann_whitney_p rows with p_value < 0.05, renumbered in p-value order."""
    w = Window.orderBy(F.asc("rank"))
    return tested.where(F.col("p_value") < SIGNIFICANCE).select(
        F.row_number().over(w).cast("int").alias("rank"), "attribute", "p_value"
    )


def effect_bars(tested: DataFrame) -> DataFrame:
    """Effect per feature with a significance flag, smallest |effect| first."""
    w = Window.orderBy(F.abs("effect").asc(), F.asc("attribute"))
    return tested.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "attribute",
        "effect",
        "p_value",
        (F.col("p_value") < SIGNIFICANCE).alias("significant"),
    )


def shortlist(tested: DataFrame, min_effect: float = 0.0) -> DataFrame:
    """Significant features by |effect|, largest first (ties by attribute)."""
    w = Window.orderBy(F.abs("effect").desc(), F.asc("attribute"))
    kept = tested.where((F.col("p_value") < SIGNIFICANCE) & (F.abs("effect") >= F.lit(float(min_effect))))
    return kept.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "attribute", "effect", "p_value", "healthy_median", "failed_median",
    )


def attribute_report(tested: DataFrame, smart_attributes: DataFrame) -> DataFrame:
    """Rank-test rows labelled with the dictionary's attribute number and name.

    The dictionary is broadcast after a size check.
    """
    names = smart_attributes.select(
        F.col("raw_column").alias("attribute"), "attribute_id", "attribute_name"
    )
    return tested.join(broadcast_if_small(names), "attribute", "left").select(
        "attribute", "attribute_id", "attribute_name", "effect", "p_value",
        (F.col("p_value") < SIGNIFICANCE).alias("significant"),
        "healthy_median", "failed_median",
    )
