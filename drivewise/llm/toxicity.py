"""Toxicity scores from two Kneser-Ney character models, one per class.

One model learns from toxic documents and one from ordinary ones.  Both share
their lower orders: the continuation counts of all labelled text.  An
expression's evidence is the difference of its two log-likelihoods, divided
by its length; spellings that neither class has seen fall back to the shared
counts, where the difference vanishes.  A text is as toxic as its most toxic
expression, so a slur in a long article counts as much as in a short one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.llm.words import PerWord, utf8

ORDER, SHARED, DISCOUNT = 5, 3, 0.75


@dataclass
class Model:
    """`ratio`: log of toxic over ordinary probability of a last character after
    those before it, where either class has seen them.  `backoff`: what else is
    added for a context before the next shorter one is asked.  `slope` and
    `shift` turn evidence into a probability."""

    ratio: dict[str, float]
    backoff: dict[str, float]
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, word: bytes) -> float:
        text, total = f"^{word.decode('utf-8', 'replace')}$", 0.0
        for end in range(2, len(text) + 1):
            gram = text[max(0, end - ORDER) : end]
            while len(gram) > SHARED:
                if (known := self.ratio.get(gram)) is not None:
                    total += known
                    break
                total += self.backoff.get(gram[:-1], 0.0)
                gram = gram[1:]
        return total / (len(text) - 1)


def fit_ratio(grams: dict[int, dict[str, int]]) -> Model:
    """Build the two models from each class's character n-gram counts (orders up to `ORDER`)."""

    def contexts(counts: dict[str, int]) -> dict[str, list[int]]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for gram, n in counts.items():
            total = found[gram[:-1]]
            total[0] += n
            total[1] += 1
        return found

    preceded = Counter(x[1:] for x in grams[0].keys() | grams[1].keys() if len(x) > 1)
    shared_contexts, known = contexts(preceded), {"": 1e-3}
    for gram in sorted((x for x in preceded if len(x) <= SHARED), key=len):
        n, kinds = shared_contexts[gram[:-1]]
        known[gram] = max(preceded[gram] - DISCOUNT, 0) / n + DISCOUNT * kinds / n * known.get(gram[1:], 1e-3)
    probability, own = ({}, {}), [contexts(grams[0]), contexts(grams[1])]

    def weight(side: int, context: str) -> float:
        n, kinds = own[side].get(context, (0, 0))
        return DISCOUNT * kinds / n if n else 1.0

    # Shorter grams first: each probability rests on that of the next shorter one.
    for gram in sorted((x for x in grams[0].keys() | grams[1].keys() if len(x) > SHARED), key=len):
        for side in (0, 1):
            shorter = gram[1:]
            low = known.get(shorter, 1e-3) if len(shorter) <= SHARED else probability[side].get(shorter, 1e-3)
            n = own[side].get(gram[:-1], (0, 0))[0]
            probability[side][gram] = (max(grams[side].get(gram, 0) - DISCOUNT, 0) / n if n else 0) + weight(side, gram[:-1]) * low
    ratio = {x: math.log(p / probability[0][x]) for x, p in probability[1].items()}
    backoff = {x: math.log(weight(1, x) / weight(0, x)) for x in own[0].keys() | own[1].keys() if len(x) >= SHARED}
    return Model(ratio, backoff)


def count_grams(labelled: DataFrame) -> dict[int, dict[str, int]]:
    """Character n-gram counts of each class, added up on the executors.

    A word counts once per document, so one text that repeats a name doesn't
    make the name typical of its class.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = (Counter(), Counter()), Counter()
        for batch in batches:
            for side, text in zip(batch.column("toxic").to_pylist(), utf8(batch), strict=True):
                words[side].update(set(text.lower().split()))
        for side in (0, 1):
            for word, n in words[side].items():
                text = f"^{word.decode('utf-8', 'replace')}$"
                for end in range(2, len(text) + 1):
                    for start in range(max(0, end - ORDER), end):
                        grams[side, text[start:end]] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in grams], pa.int32()), pa.array([x[1] for x in grams], pa.string()), pa.array(grams.values(), pa.int64())],
            ["toxic", "gram", "n"],
        )

    counts: dict[int, dict[str, int]] = {0: {}, 1: {}}
    rows = labelled.mapInArrow(work, "toxic int, gram string, n long").groupBy("toxic", "gram").agg(F.sum("n").alias("n"))
    for side, gram, n in rows.toPandas().itertuples(index=False):
        counts[side][gram] = n
    return counts


def measure(docs: DataFrame, model: Model, keep: str) -> DataFrame:
    """The column `keep` and each text's greatest evidence; 0 for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[keep].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PerWord(lambda words: map(shared.value.evidence, words), limit=500_000)
        for batch in batches:
            found = [max(table.values_of(list(set(x.lower().split()))), default=0.0) for x in utf8(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(found, pa.float64())], [keep, "evidence"])

    return docs.select(keep, "text").mapInArrow(work, f"{keep} {kind}, evidence double")


def calibrate(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton's method with a small penalty.

    Both classes weigh the same, so the score doesn't follow the share of
    toxic rows in the sample.  With one class only, the curve is flat.
    """
    if not (0 < toxic.sum() < len(toxic)):
        return 0.0, -2.0
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    weight = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    at = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + [0.1 * at[0], 0]
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-6])
        step = np.linalg.solve(bend, slope)
        at -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return float(at[0]), float(at[1])


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000) -> Model:
    """Fit a model on labelled documents: columns doc_id, text and doc_id, toxic.

    The sample is bounded: at most `max_documents` labelled documents, chosen
    by a hash of their id.  A quarter of them sets the threshold curve and
    takes no part in the counts.  Repeated labels count once, a document
    marked toxic anywhere is toxic, and null labels or ids are left out.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_documents)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    held = F.pmod("draw", F.lit(4)) == 0
    model = fit_ratio(count_grams(rows.where(~held).select("toxic", "text")))
    checked = measure(rows.where(held), model, "toxic").toPandas()
    model.slope, model.shift = calibrate(checked["evidence"].to_numpy(float), checked["toxic"].to_numpy(float))
    return model


def score(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from `threshold` on), for every row.

    Null and empty texts have no evidence and get the score of none.
    """
    margin = F.lit(model.slope) * F.col("evidence") + F.lit(model.shift)
    return (
        measure(docs.withColumn("doc_id", F.col("doc_id").cast("long")), model, "doc_id")
        .select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )
