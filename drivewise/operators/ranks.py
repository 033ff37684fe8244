"""Rank statistics on Spark: cumulative counts, mid-ranks, exact quantiles,
and the Mann-Whitney rank-sum table.

Everything starts from value counts: rows are first aggregated to one row per
(group, value), so a value shared by a large share of the rows -- most SMART
error counters are 0 on most drives -- is one row, never a hot key.

Cumulative counts ("how much weight lies below this value") need an ordered
scan.  Instead of one window over a whole group, each group's values are cut
into range buckets at approximate quantiles (``percentile_approx``, a
mergeable sketch), the bucket totals are summed into offsets on a table of
groups x buckets rows, and the ordered running sum runs inside each
(group, bucket).  The result is exact; only the balance of the buckets is
approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _maybe_broadcast(df: DataFrame, enabled: bool) -> DataFrame:
    return F.broadcast(df) if enabled else df


def cumulative_before(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
    small_groups: bool = True,
) -> DataFrame:
    """Add ``<w>_before`` for each weight column: the total weight of rows of
    the same group with a smaller ``value``.

    ``counts`` must have at most one row per (keys, value).  ``small_groups``
    says the number of distinct key groups is bounded by the schema (features,
    feature pairs, labels), so the per-group bucket tables are broadcast;
    otherwise adaptive execution picks the join.
    """
    keys = list(keys)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(F.col(value), probs, 10 * n_buckets)).alias("_bounds")
    )
    bucketed = counts.join(_maybe_broadcast(bounds, small_groups), keys).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value)))
    ).drop("_bounds")
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{w}").over(prior), F.lit(0)).alias(f"_o_{w}") for w in weights],
    )
    joined = bucketed.join(_maybe_broadcast(offsets, small_groups), [*keys, "_bucket"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for w in weights:
        joined = joined.withColumn(
            f"{w}_before", F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0))
        )
    return joined.drop("_bucket", *[f"_o_{w}" for w in weights])


def value_counts(long: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """(keys..., value, c): number (or total ``weight``) of non-null values."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(w.alias("c"))


def midranks(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None = None,
    small_groups: bool = True,
) -> DataFrame:
    """(keys..., value, c, midrank): the mean 1-based rank of each distinct
    value within its group; tied values share the mean of their ranks."""
    counts = value_counts(long, keys, value, weight)
    cum = cumulative_before(counts, keys, value, ["c"], small_groups=small_groups)
    return cum.select(*keys, value, "c", (F.col("c_before") + (F.col("c") + F.lit(1)) / F.lit(2.0)).alias("midrank"))


def exact_quantiles(
    long: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    small_groups: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation, per group, over non-null values.

    For n sorted values and q: h = (n - 1) q, result = x[floor h] + (h -
    floor h)(x[floor h + 1] - x[floor h]) with 0-based positions.  Output:
    keys..., n, and one double column per name.  With ``weight``, each row of
    ``long`` stands for that many values.  The order statistics are
    read off the cumulative counts, so no group is gathered into one task.
    """
    keys = list(keys)
    counts = value_counts(long, keys, value, weight)
    cum = cumulative_before(counts, keys, value, ["c"], small_groups=small_groups)
    sizes = counts.groupBy(*keys).agg(F.sum("c").alias("n"))
    cum = cum.join(_maybe_broadcast(sizes, small_groups), keys)
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        covers_lo = (F.col("c_before") <= lo) & (lo < F.col("c_before") + F.col("c"))
        covers_hi = (F.col("c_before") <= hi) & (hi < F.col("c_before") + F.col("c"))
        aggs += [
            F.min(F.when(covers_lo, F.col(value))).alias(f"_lo{i}"),
            F.min(F.when(covers_hi, F.col(value))).alias(f"_hi{i}"),
        ]
    picked = cum.groupBy(*keys, "n").agg(*aggs)
    out = []
    for i, (p, name) in enumerate(zip(probs, names)):
        h = (F.col("n") - 1) * F.lit(float(p))
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        out.append((lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*keys, "n", *out)


def rank_sum_table(
    long: DataFrame,
    keys: Sequence[str],
    value: str = "value",
    label: str = "label",
    small_groups: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Mann-Whitney U of label 1 over label 0 per group, from value counts.

    ``long`` has keys..., label (0/1) and value; null values are ignored.
    Output: keys..., u_stat (pairs x1 > x0 plus half the ties), n_healthy,
    n_failed, tie_term (sum of t^3 - t over tied value groups).  Groups where
    either label has no value are left out.  With ``weight``, each row of
    ``long`` stands for that many values.
    """
    keys, times = list(keys), F.lit(1) if weight is None else F.col(weight)
    counts = (
        long.where(F.col(value).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*keys, value)
        .agg(
            F.sum(F.when(F.col(label) == 0, times).otherwise(0)).cast("double").alias("c0"),
            F.sum(F.when(F.col(label) == 1, times).otherwise(0)).cast("double").alias("c1"),
        )
    )
    cum = cumulative_before(counts, keys, value, ["c0"], small_groups=small_groups)
    t = F.col("c0") + F.col("c1")
    table = cum.groupBy(*keys).agg(
        F.sum(F.col("c1") * (F.col("c0_before") + F.lit(0.5) * F.col("c0"))).alias("u_stat"),
        F.sum("c0").cast("bigint").alias("n_healthy"),
        F.sum("c1").cast("bigint").alias("n_failed"),
        F.sum(t * t * t - t).alias("tie_term"),
    )
    return table.where((F.col("n_healthy") > 0) & (F.col("n_failed") > 0))
