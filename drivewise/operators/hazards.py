"""How much each attribute raises the daily risk of failure, adjusted for the others.

On every day, the drives that fail are compared with all drives at risk on
that day, by what each had reported last.  The coefficients maximise the
partial likelihood less a quadratic penalty.  Each Newton step is one pass over
the rows, which are reduced to sums per day before anything is moved.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def risk_rows(days: DataFrame, features: Sequence[str]) -> DataFrame:
    """date, fails and the features of the drive's previous row, for each drive and day at risk.

    `days` has one row per drive and day.  A drive is at risk up to its first
    failure, on days before which its latest row has all features.
    """
    drive = Window.partitionBy("serial_number")
    before = F.lag(F.struct(*(F.col(c).cast("double").alias(c) for c in features))).over(drive.orderBy("date"))
    failed = F.min(F.when(F.col("failure") == 1, F.col("date"))).over(drive)
    known = days.select("date", failed.alias("failed"), before.alias("x")).where("x is not null and (failed is null or date <= failed)")
    return known.select("date", F.coalesce(F.col("date") == F.col("failed"), F.lit(False)).alias("fails"), "x.*").dropna(subset=list(features))


def standardised(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features less their mean, over their population deviation; one that never varies is 0."""
    kinds = {"mean": F.avg, "deviation": F.stddev_pop, "low": F.min, "high": F.max}
    found = rows.agg(*(how(c).alias(f"{kind} {c}") for kind, how in kinds.items() for c in features)).first()

    def scaled(c: str):
        if found[f"low {c}"] == found[f"high {c}"]:
            return F.lit(0.0)
        return (F.col(c) - found[f"mean {c}"]) / found[f"deviation {c}"]

    return rows.select("date", "fails", *(scaled(c).alias(c) for c in features))


def daily_sums(rows: DataFrame, features: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """For each day: sums over drives at risk of exp(w.x), x exp(w.x) and xx' exp(w.x), then failures and their sum of x."""
    size = len(features)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in features], 1)
            fails = batch.column("fails").to_numpy(zero_copy_only=False)
            days, of = np.unique(batch.column("date").cast(pa.int32()).to_numpy(), return_inverse=True)
            with np.errstate(over="ignore"):
                risk = np.exp(x @ weights)
            for i, day in enumerate(days.tolist()):
                own = of == i
                part, scale, lost = x[own], risk[own], x[own & fails]
                sums = np.concatenate([[scale.sum()], scale @ part, ((part * scale[:, None]).T @ part).ravel(), [len(lost)], lost.sum(0)])
                found[day] = found.get(day, 0) + sums
        cells = np.array(list(found.values())).reshape(-1, 2 + 2 * size + size**2)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(list(cells), pa.list_(pa.float64()))], ["day", "sums"])

    parts = rows.mapInArrow(work, "day int, sums array<double>").select("day", F.posexplode("sums").alias("place", "value"))
    table = parts.groupBy("day", "place").agg(F.sum("value").alias("value")).toPandas()
    return table.pivot(index="day", columns="place", values="value").to_numpy().reshape(-1, 2 + 2 * size + size**2)


def fit(rows: DataFrame, features: Sequence[str], tolerance: float = 1e-9, passes: int = 60) -> np.ndarray:
    """The coefficients for standardised rows, by Newton's method with halved steps where one goes too far.

    Days without a failure say nothing and are left out.  Only sums per day
    come to the driver, however many drives there are.
    """
    size = len(features)
    informative = rows.join(F.broadcast(rows.where("fails").select("date").distinct()), "date", "left_semi")
    at, step, best = np.zeros(size), np.zeros(size), np.inf
    for _ in range(passes):
        sums = daily_sums(informative, features, at + step)
        risk, first, second, failures, lost = np.split(sums, np.cumsum([1, size, size**2, 1]), axis=1)
        with np.errstate(all="ignore"):
            value = 0.5 * np.sum((at + step) ** 2) + np.sum(failures * np.log(risk)) - lost.sum(0) @ (at + step)
        if not value <= best + 1e-12 * abs(best):
            step /= 2
            continue
        at, best, mean = at + step, value, first / risk
        spread = (failures / risk * second).sum(0).reshape(size, size) - (failures * mean).T @ mean
        step = -np.linalg.solve(np.eye(size) + spread, at + (failures * mean).sum(0) - lost.sum(0))
        if np.abs(step).max(initial=0) < tolerance:
            return at + step
    raise RuntimeError(f"no convergence within {passes} passes")


def hazard_table(spark: SparkSession, features: Sequence[str], weights: np.ndarray) -> DataFrame:
    """feature, coefficient and hazard_ratio: the factor on the daily risk for one deviation more."""
    rows = [(c, float(w), float(np.exp(w))) for c, w in zip(features, weights, strict=True)]
    return spark.createDataFrame(rows, "feature string, coefficient double, hazard_ratio double")
