"""The chance that a drive fails within the next two weeks, learnt from earlier days.

A drive is described as it stood on some day, by the level and the recent rise
of each attribute.  The same description on earlier days, with what happened
in the two weeks after each, is what the model learns from; so it sees nothing
that wasn't known on the day of the forecast.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days ahead, days whose readings describe a drive, and days in which it must have reported.
HORIZON, HISTORY, RECENT = 14, 14, 7
#: Days between the earlier days learnt from; each reading belongs to HISTORY / STEP of them.
STEP = 7
#: Strengths of the penalty to choose from.
PENALTIES = (0.001, 0.01, 0.1)


def standings(days: DataFrame, attributes: Sequence[str], as_of: datetime.date, last: datetime.date) -> DataFrame:
    """serial_number, day, reading_date, failed_on and features, for drives in service on `as_of` and every STEP days before.

    `days` has one row per drive and day; failures after `last` are unknown.
    """
    behind = F.datediff(F.lit(as_of), "date")
    first, latest = F.greatest(F.ceil((behind - HISTORY + 1) / STEP), F.lit(0)), F.floor(behind / STEP)
    marked = days.where(F.col("date") <= F.lit(as_of)).where(first <= latest).withColumn("back", F.explode(F.sequence(first, latest)))
    kinds = [how(c).alias(f"{name} {c}") for c in attributes for name, how in (("most", F.max), ("least", F.min))]
    found = marked.groupBy("serial_number", "back").agg(F.max("date").alias("reading_date"), *kinds)
    day = F.date_sub(F.lit(as_of), (F.col("back") * STEP).cast("int"))
    failures = days.where((F.col("failure") == 1) & (F.col("date") <= F.lit(last))).groupBy("serial_number").agg(F.min("date").alias("failed_on"))
    # Counters span many orders of magnitude, and a null says something too: the drive doesn't report the attribute.
    features = []
    for c in attributes:
        most, least = F.col(f"most {c}").cast("double"), F.col(f"least {c}").cast("double")
        level, rise = F.log1p(F.greatest(most, F.lit(0.0))), F.log1p(most - least)
        features += [F.coalesce(level, F.lit(0.0)).alias(f"level_{c}"), F.coalesce(rise, F.lit(0.0)).alias(f"rise_{c}"), most.isNull().cast("double").alias(f"no_{c}")]
    return (
        found.join(failures, "serial_number", "left")
        .withColumn("day", day)
        .where((F.datediff("day", "reading_date") < RECENT) & (F.col("failed_on").isNull() | (F.col("failed_on") > F.col("day"))))
        .select("serial_number", "day", "reading_date", "failed_on", *features)
    )


def outcome(known_to: datetime.date):
    """1 if the drive fails within HORIZON days, 0 if it doesn't, null if `known_to` comes too early to tell."""
    end = F.date_add("day", HORIZON)
    return F.when(F.col("failed_on") <= end, 1.0).when(end <= F.lit(known_to), 0.0)


@dataclass
class Forecast:
    """A fitted model, or the plain share of failures where there was nothing to tell apart."""

    model: PipelineModel | None
    share: float
    penalty: float | None = None

    def apply(self, rows: DataFrame) -> DataFrame:
        if self.model is None:
            return rows.withColumn("probability", F.lit(self.share))
        return self.model.transform(rows).withColumn("probability", vector_to_array("probability")[1])


def learn(points: DataFrame) -> Forecast:
    """Fit on drives described on earlier days, each with its outcome (`label`).

    The penalty is the one that, learnt on all days but the last, ranks the
    last day's drives best; the model is then fitted on all days.
    """
    features = [c for c in points.columns if c.startswith(("level_", "rise_", "no_"))]
    n, failed, last = points.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0)), F.max("day")).first()
    if not 0 < failed < n:
        return Forecast(None, (failed + 1) / (n + 2))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    ready = assembler.transform(points)
    earlier, latest = ready.where(F.col("day") < F.lit(last)), ready.where(F.col("day") == F.lit(last))
    judge, best = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction"), (0.0, PENALTIES[1])
    if all(x.select("label").distinct().count() == 2 for x in (earlier, latest)):
        best = max((judge.evaluate(LogisticRegression(regParam=p, maxIter=50).fit(earlier).transform(latest)), p) for p in PENALTIES)
    fitted = LogisticRegression(regParam=best[1], maxIter=50).fit(ready)
    return Forecast(PipelineModel([assembler, fitted]), failed / n, best[1])


def quality(scored: DataFrame, alarm: float) -> DataFrame:
    """One row: drives with a known outcome, failures, ROC-AUC, and precision and recall of alarms from this probability on."""
    known = scored.where("failed is not null").select(F.col("failed").cast("double").alias("label"), "probability")
    both = known.select("label").distinct().count() == 2
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(known) if both else None
    raised, hit = F.count_if(F.col("probability") >= alarm), F.count_if((F.col("probability") >= alarm) & (F.col("label") == 1))
    failures = F.count_if(F.col("label") == 1)
    return known.agg(
        F.count("*").alias("drives"),
        failures.alias("failures"),
        F.lit(auc).cast("double").alias("roc_auc"),
        F.try_divide(hit, raised).alias("precision"),
        F.try_divide(hit, failures).alias("recall"),
    )
