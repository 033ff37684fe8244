"""Pairwise-complete correlation of feature columns.

Rows are turned into (pair, x, y) for each requested column pair where both
values are present.  Pearson is then one grouped aggregate of centred
moments.  Spearman needs ranks within each pair's complete rows: the (x, y)
combinations are counted first (so repeated combinations, such as two error
counters that are both 0 on most drives, are one row).  The values of y are
mid-ranked with the shared rank kernel and their ranks summed up per value of
x, which is then ranked in turn.  Ranks are centred on their known mean
(n + 1) / 2 before the products are summed, which keeps the sums small and
exact for tied data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewise.functions.numeric import round_half_away
from drivewise.operators.ranks import cumulative_before, midranks
from drivewise.operators.sizing import broadcast_if_small
from drivewise.operators.snapshot import write_once
from drivewise.session import fresh_path


def upper_pairs(features: Sequence[str]) -> list[tuple[str, str]]:
    """(a, b) with a at or before b in feature order, diagonal included."""
    return [(a, b) for i, a in enumerate(features) for b in features[i:]]


def pair_values(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(pair, x, y) rows for each pair whose two values are both present; `pair` is its position in `pairs`."""
    items = [
        F.when(
            F.col(a).isNotNull() & F.col(b).isNotNull(),
            F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    exploded = df.select(F.explode(F.array(*items)).alias("p")).where(F.col("p").isNotNull())
    return exploded.select("p.pair", "p.x", "p.y")


def wanted_pairs(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(pair, a, b): the requested pairs with their positions."""
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, a string, b string")


def _clamp(rho: F.Column) -> F.Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), rho))


def spearman_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(a, b, n, rho) for each requested pair; rho null if n < 2 or a side is constant."""
    spark = df.sparkSession
    # Both sides' ranks and the sums start from these counts, so they are made once.
    counted = pair_values(df, pairs).groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("w"))
    combos = write_once(counted, fresh_path(spark, "value-pairs"))
    sizes = F.broadcast(combos.groupBy("pair").agg(F.sum("w").alias("n")))
    centre = (F.col("n") + F.lit(1)) / F.lit(2.0)
    ry = midranks(combos, ["pair"], "y", weight="w").join(sizes, "pair").select("pair", "y", "c", (F.col("midrank") - centre).alias("dy"))
    ry = write_once(ry, fresh_path(spark, "second-ranks"))

    # Summed up per first value, the second side's ranks need no row per combination any more.
    # Stored ranks take little space on disk, but may be too many to broadcast.
    joined = combos.hint("merge").join(broadcast_if_small(ry.select("pair", "y", "dy")), ["pair", "y"])
    summed = joined.groupBy("pair", "x").agg(F.sum("w").alias("c"), F.sum(F.col("w") * F.col("dy")).alias("dy_sum"))
    by_x = write_once(summed, fresh_path(spark, "first-values"))
    dx = F.col("c_before") + (F.col("c") + F.lit(1)) / F.lit(2.0) - centre
    ranked = cumulative_before(by_x, ["pair"], "x", ["c"]).join(sizes, "pair").select("pair", "n", "c", "dy_sum", dx.alias("dx"))
    moments = ranked.groupBy("pair", "n").agg(
        F.sum(F.col("dx") * F.col("dy_sum")).alias("sxy"),
        F.sum(F.col("c") * F.col("dx") * F.col("dx")).alias("sxx"),
    )
    spread = ry.groupBy("pair").agg(F.sum(F.col("c") * F.col("dy") * F.col("dy")).alias("syy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    rho = F.when(ok & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        ok, _clamp(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    )
    found = wanted_pairs(spark, pairs).join(moments, "pair", "left").join(spread, "pair", "left")
    return found.select("a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho"))


def pearson_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(a, b, n, rho): Pearson correlation of the values over complete rows."""
    found = pair_values(df, pairs).groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("cov"),
        F.stddev_pop("x").alias("sx"),
        F.stddev_pop("y").alias("sy"),
        # Merged partial deviations of a constant aren't exactly 0; its extremes are equal.
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"),
    )
    ok = (F.col("n") >= 2) & F.col("varied")
    rho = F.when(ok & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        ok, _clamp(F.col("cov") / (F.col("sx") * F.col("sy")))
    )
    return wanted_pairs(df.sparkSession, pairs).join(found, "pair", "left").select(
        "a", "b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), rho.alias("rho")
    )


def _mirror(upper: DataFrame) -> DataFrame:
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "rho")
    return upper.unionByName(lower)


def spearman_long(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every ordered feature pair (a, b), diagonal included: n and Spearman rho."""
    return _mirror(spearman_pairs(snap, upper_pairs(list(features))))


def pearson_long(snap: DataFrame, features: Sequence[str]) -> DataFrame:
    """Every ordered feature pair (a, b), diagonal included: n and Pearson rho."""
    return _mirror(pearson_pairs(snap, upper_pairs(list(features))))


def correlation_matrix(long: DataFrame, features: Sequence[str]) -> DataFrame:
    """Square layout: one row per feature a, one column per feature b."""
    spark = long.sparkSession
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "pos int, attribute string")
    wide = long.groupBy(F.col("a").alias("attribute")).pivot("b", list(features)).agg(F.first("rho"))
    out = names.join(wide, "attribute", "left").orderBy("pos")
    return out.select("attribute", *[F.col(f).cast("double").alias(f) for f in features])


def _positions(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "attribute string, pos int")


def high_corr_pairs(long: DataFrame, features: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Upper-triangle pairs with |rho| >= threshold; correlation at 3 decimals."""
    pos = _positions(long.sparkSession, features)
    pa = pos.select(F.col("attribute").alias("a"), F.col("pos").alias("pa"))
    pb = pos.select(F.col("attribute").alias("b"), F.col("pos").alias("pb"))
    tri = long.join(F.broadcast(pa), "a").join(F.broadcast(pb), "b").where(F.col("pa") < F.col("pb"))
    hits = tri.where(F.col("rho").isNotNull() & (F.abs("rho") >= F.lit(float(threshold))))
    w = Window.orderBy(F.abs("rho").desc(), F.asc("pa"), F.asc("pb"))
    return hits.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("a").alias("attribute_a"),
        F.col("b").alias("attribute_b"),
        round_half_away(F.col("rho"), 3).alias("correlation"),
    )


def heatmap_cells(long: DataFrame) -> DataFrame:
    """Every ordered pair with rho rounded to 2 decimals."""
    return long.select("a", "b", round_half_away(F.col("rho"), 2).alias("value"))


def shortlist_dedup(short: DataFrame, long: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Shortlist without redundant features.

    Rows are visited in rank order; a row is kept unless its attribute has
    |rho| >= threshold with an attribute kept before it.  The visit is
    inherently sequential, and both inputs have at most one row per feature
    or feature pair, so it runs on the collected per-feature rows.
    """
    spark = short.sparkSession
    rows = short.orderBy("rank").collect()
    strong = {
        (r["a"], r["b"])
        for r in long.where(F.col("rho").isNotNull() & (F.abs("rho") >= F.lit(float(threshold)))).select("a", "b").collect()
    }
    kept: list = []
    for r in rows:
        if any((r["attribute"], k["attribute"]) in strong or (k["attribute"], r["attribute"]) in strong for k in kept):
            continue
        kept.append(r)
    data = [
        (i + 1, r["attribute"], r["effect"], r["p_value"], r["healthy_median"], r["failed_median"])
        for i, r in enumerate(kept)
    ]
    return spark.createDataFrame(
        data,
        "rank int, attribute string, effect double, p_value double, healthy_median double, failed_median double",
    )


def raw_norm_correlation(drive_days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Spearman rho of each (raw_col, normalized_col) pair at drive-day grain."""
    names = [(r["raw_col"], r["normalized_col"]) for r in pairs.select("raw_col", "normalized_col").collect()]
    spark = drive_days.sparkSession
    if not names:
        return spark.createDataFrame([], "raw_col string, normalized_col string, n bigint, rho double")
    cols = sorted({c for p in names for c in p})
    res = spearman_pairs(drive_days.select(*cols), names)
    return res.select(F.col("a").alias("raw_col"), F.col("b").alias("normalized_col"), "n", "rho")
