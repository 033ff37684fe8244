"""The classification check on the listwise-complete snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from drivewise.operators import classify
from drivewise.operators.snapshot import DEFAULT_FEATURES, listwise_rows, write_once
from drivewise.plans.snapshots import snapshot
from drivewise.session import fresh_path

TEST_SIZE = 0.3
SEED = 42


@dataclass
class Check:
    """Intermediate products of one classification check."""

    rows: DataFrame
    split: DataFrame
    wide: DataFrame
    weights: DataFrame
    features: list[str]


def prepare(
    spark: SparkSession,
    snap: DataFrame,
    features: Sequence[str],
    test_size: float = TEST_SIZE,
    seed: int = SEED,
) -> Check:
    """Listwise rows, split and scaled features (written once, so every later
    step sees the same rows and joins nothing again) and class weights."""
    features = list(features)
    rows = listwise_rows(snap, features)
    split = write_once(classify.stratified_split(rows, test_size, seed), fresh_path(spark, "split"))
    scaling = classify.train_scaling(rows, split, features)
    wide = write_once(classify.scaled_wide(rows, split, features, scaling), fresh_path(spark, "scaled"))
    return Check(rows, split, wide, classify.class_weights(split), features)


def _check(spark: SparkSession, base_dir: str, features: Sequence[str]) -> Check:
    return prepare(spark, snapshot(spark, base_dir, features=features), features)


def stratified_split(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Seeded train/test split of the complete snapshot rows."""
    rows = listwise_rows(snapshot(spark, base_dir, features=features), features)
    return classify.stratified_split(rows, TEST_SIZE, SEED)


def split_sizes(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Train and test sizes per label."""
    return classify.split_sizes(stratified_split(spark, base_dir, features))


def class_weights(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Balanced class weights of the train rows."""
    return classify.class_weights(stratified_split(spark, base_dir, features))


def scaled_features(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Standardised features of train and test rows, in long form."""
    c = _check(spark, base_dir, features)
    return classify.scaled_long(c.wide, c.features)


def _fit(c: Check) -> tuple[list[float] | None, float | None]:
    fitted = classify.fit_logistic(c.wide, c.weights, c.features)
    return fitted if fitted is not None else (None, None)


def logistic_coefficients(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression."""
    c = _check(spark, base_dir, features)
    coef, intercept = _fit(c)
    return classify.coefficient_table(spark, c.features, coef, intercept)


def logistic_scores(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Failure probability and predicted class of the test rows."""
    c = _check(spark, base_dir, features)
    coef, intercept = _fit(c)
    return classify.score(c.wide, c.features, coef, intercept)


def logistic_roc_auc(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """ROC-AUC of the test scores with the split sizes."""
    c = _check(spark, base_dir, features)
    coef, intercept = _fit(c)
    return classify.roc_auc(classify.score(c.wide, c.features, coef, intercept), c.split)


def classification_report(spark: SparkSession, base_dir: str, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages."""
    c = _check(spark, base_dir, features)
    coef, intercept = _fit(c)
    return classify.classification_report(classify.score(c.wide, c.features, coef, intercept))
