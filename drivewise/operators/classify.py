"""The classification check: does a simple model separate failed drives?

Listwise-complete snapshot rows are split into train and test parts per
label, standardised with the training rows' mean and population standard
deviation, and a class-balanced, L2-penalised logistic regression is fitted
with Spark ML.  The test rows are scored and summarised by ROC-AUC and a
per-class report.

Only per-feature numbers (means, deviations, coefficients) reach the driver;
rows never do.  Joins of one row per drive are merge joins: stored serial
numbers compress so well that a broadcast chosen by file size would bring
whole tables to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewise.operators.ranks import cumulative_before, rank_sum_table

KEY = "serial_number"


def test_counts(label_counts: DataFrame, test_size: float) -> DataFrame:
    """Per label: n_l and its test count.

    n_test = ceil(test_size * n); each label gets floor(n_test * n_l / n); a
    remaining row goes to the label with the larger fractional part, ties to
    label 0.  ``label_counts`` has one row per label (label, n_l).
    """
    everything = Window.partitionBy()
    n = F.sum("n_l").over(everything)
    n_test = F.ceil(F.lit(float(test_size)) * n)
    share = n_test * F.col("n_l") / n
    base = label_counts.withColumn("_share", share).withColumn("_floor", F.floor("_share"))
    base = base.withColumn("_frac", F.col("_share") - F.col("_floor")).withColumn("_n_test", n_test)
    left = F.col("_n_test") - F.sum("_floor").over(everything)
    pick = Window.orderBy(F.desc("_frac"), F.asc("label"))
    base = base.withColumn("_order", F.row_number().over(pick))
    extra = F.when(F.col("_order") <= left, 1).otherwise(0)
    return base.select("label", "n_l", (F.col("_floor") + extra).cast("bigint").alias("k_test"))


def stratified_split(rows: DataFrame, test_size: float = 0.3, seed: int = 42, label_col: str = "label") -> DataFrame:
    """(serial_number, label, is_test): a seeded split that keeps class shares.

    Within a label, rows are ordered by a seeded 64-bit hash of the serial
    number (then the serial number itself), so the choice depends on the
    seed and the data only, never on row order or partitioning.  Positions in
    that order come from the bucketed cumulative-count kernel, not from one
    window over a whole label.
    """
    keyed = rows.select(KEY, F.col(label_col).cast("int").alias("label")).withColumn(
        "_h", F.xxhash64(F.lit(int(seed)), F.col(KEY))
    )
    counts = keyed.groupBy("label", "_h").agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_before(counts, ["label"], "_h", ["c"]).select("label", "_h", "c_before")
    quota = test_counts(keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n_l")), test_size)
    tie = Window.partitionBy("label", "_h").orderBy(KEY)
    placed = keyed.join(cum.hint("merge"), ["label", "_h"]).withColumn("_pos", F.col("c_before") + F.row_number().over(tie) - 1)
    placed = placed.join(F.broadcast(quota.select("label", "k_test")), "label")
    return placed.select(KEY, "label", (F.col("_pos") < F.col("k_test")).alias("is_test"))


def split_sizes(split: DataFrame) -> DataFrame:
    """(part, label, n) for train/test x labels 0/1, zero where empty."""
    spark = split.sparkSession
    grid = spark.createDataFrame(
        [("train", 0), ("train", 1), ("test", 0), ("test", 1)], "part string, label int"
    )
    counts = split.groupBy(
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("part"), "label"
    ).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["part", "label"], "left").select(
        "part", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Per label in the train part: n and balanced weight n_train / (2 n)."""
    train = split.where(~F.col("is_test")).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return train.select("label", "n", (total / (F.lit(2.0) * F.col("n"))).alias("weight"))


def train_scaling(rows: DataFrame, split: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Per feature (mean, std) over train rows; a constant feature's std becomes 1.

    One small aggregate; only a few numbers per feature reach the driver.
    """
    train = rows.join(split.where(~F.col("is_test")).select(KEY).hint("merge"), KEY, "left_semi")
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
        aggs.append((F.min(f) < F.max(f)).alias(f"v_{f}"))
    stats = train.agg(*aggs).collect()[0]
    out = {}
    for f in features:
        mean, std = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None:
            mean, std = 0.0, 1.0
        out[f] = (float(mean), float(std) if stats[f"v_{f}"] else 1.0)
    return out


def scaled_wide(rows: DataFrame, split: DataFrame, features: Sequence[str], scaling: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows with label, is_test and each feature standardised in place."""
    cols = [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f) for f, (m, s) in scaling.items()]
    return rows.join(split.select(KEY, "is_test").hint("merge"), KEY).select(KEY, F.col("label").cast("int").alias("label"), "is_test", *cols)


def scaled_long(wide: DataFrame, features: Sequence[str]) -> DataFrame:
    """(serial_number, feature, is_test, scaled)."""
    return wide.unpivot([KEY, "is_test"], list(features), "feature", "scaled").select(KEY, "feature", "is_test", "scaled")


def fit_logistic(wide: DataFrame, weights: DataFrame, features: Sequence[str]) -> tuple[list[float], float] | None:
    """Fit the class-balanced L2 logistic regression on the train rows.

    Minimises 0.5 |w|^2 + sum_i weight(label_i) logloss_i with an
    unpenalised intercept.  Spark ML minimises the weight-averaged loss plus
    regParam / 2 |w|^2, so regParam = 1 / (sum of weights) gives the same
    minimiser.  Features are already standardised, so Spark's own
    standardisation is off.  Returns None when the train rows do not hold
    both labels, where no such model exists.
    """
    present = {r[0] for r in weights.select("label").collect()}
    if not {0, 1} <= present:
        return None
    train = wide.where(~F.col("is_test")).join(F.broadcast(weights.select("label", F.col("weight").alias("w"))), "label")
    total_weight = train.agg(F.sum("w")).collect()[0][0] or 0.0
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="w",
        regParam=1.0 / total_weight if total_weight else 0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        family="binomial",
    )
    model = lr.fit(assembled)
    return [float(c) for c in model.coefficients.toArray()], float(model.intercept)


def coefficient_table(spark: SparkSession, features: Sequence[str], coefficients: Sequence[float], intercept: float) -> DataFrame:
    """(rank, feature, coefficient) by |coefficient|, plus an '(intercept)' row."""
    if intercept is None:
        return spark.createDataFrame([], "rank int, feature string, coefficient double")
    order = sorted(range(len(features)), key=lambda i: (-abs(coefficients[i]), features[i]))
    rows = [(r + 1, features[i], coefficients[i]) for r, i in enumerate(order)]
    rows.append((None, "(intercept)", intercept))
    return spark.createDataFrame(rows, "rank int, feature string, coefficient double")


def score(wide: DataFrame, features: Sequence[str], coefficients: Sequence[float], intercept: float) -> DataFrame:
    """Test rows: serial_number, label, probability, prediction (none without a model)."""
    if intercept is None:
        return wide.sparkSession.createDataFrame([], "serial_number string, label int, probability double, prediction int")
    margin = F.lit(float(intercept))
    for f, c in zip(features, coefficients):
        margin = margin + F.lit(float(c)) * F.col(f)
    # Beyond a margin of 36 a double would round the probability to 0 or 1.
    margin = F.least(F.greatest(margin, F.lit(-36.0)), F.lit(36.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    test = wide.where(F.col("is_test")).select(KEY, "label", prob.alias("probability"))
    return test.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))


def roc_auc(scores: DataFrame, split: DataFrame) -> DataFrame:
    """One row: roc_auc of the test probabilities (null with one label), n_train, n_test."""
    spark = scores.sparkSession
    u = rank_sum_table(scores.select(F.lit("all").alias("g"), "label", F.col("probability").alias("value")), ["g"])
    auc = u.select("g", (F.col("u_stat") / (F.col("n_failed").cast("double") * F.col("n_healthy"))).alias("roc_auc"))
    sizes = split.agg(
        F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("bigint").alias("n_test"),
    ).withColumn("g", F.lit("all"))
    return sizes.join(auc, "g", "left").select("roc_auc", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"))


def classification_report(scores: DataFrame) -> DataFrame:
    """Precision, recall, f1, support per class, accuracy and averages."""
    c = scores.agg(
        *[
            F.count_if((F.col("label") == a) & (F.col("prediction") == p)).cast("double").alias(f"c{a}{p}")
            for a in (0, 1)
            for p in (0, 1)
        ]
    )

    def ratio(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    p0 = ratio(F.col("c00"), F.col("c00") + F.col("c10"))
    r0 = ratio(F.col("c00"), F.col("c00") + F.col("c01"))
    p1 = ratio(F.col("c11"), F.col("c11") + F.col("c01"))
    r1 = ratio(F.col("c11"), F.col("c11") + F.col("c10"))
    s0 = F.col("c00") + F.col("c01")
    s1 = F.col("c10") + F.col("c11")
    total = s0 + s1
    c = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        ratio(F.col("c00") + F.col("c11"), total).alias("acc"), total.alias("tot"),
    )
    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("tot"))

    def entry(name, precision, recall, f1_score, support):
        return F.struct(
            F.lit(name).alias("row_name"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1_score.cast("double").alias("f1"),
            support.cast("double").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        entry("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        entry("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        entry("accuracy", none, none, F.col("acc"), F.col("tot")),
        entry("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("tot")),
        entry("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("tot")),
    )
    out = c.select(F.explode(rows).alias("r"))
    return out.select(
        "r.row_name",
        F.col("r.precision").cast("double").alias("precision"),
        F.col("r.recall").cast("double").alias("recall"),
        F.col("r.f1").cast("double").alias("f1"),
        F.col("r.support").cast("bigint").alias("support"),
    )
