"""Quality rules judged for whole hosts as well as for single documents.

Every document is measured and held against simple rules.  Failures are
counted by host, and each host's failure rate is pulled towards the rate of
all hosts by a beta prior that is fitted to the hosts themselves, so that a
host with three documents isn't condemned by two bad ones.  Hosts whose rate
stays above the limit lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.llm.tables import stored
from drivewise.llm.words import SEPARATORS, utf8

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    w = np.fromiter((number.setdefault(x, len(number)) for x in words), np.int64, len(words))
    # Pairs are numbered densely first, so that a triple fits 64 bits exactly.
    _, pair = np.unique(w[:-1] * len(number) + w[1:], return_inverse=True)
    _, first, count = np.unique(pair[:-1] * len(number) + w[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(count[first] > 1)
    marked = np.zeros(len(w), bool)
    for k in range(3):
        marked[at + k] = True
    return int(marked.sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The values of `MEASURES` for one text."""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    separators = sum(text.count(x.encode()) for x in SEPARATORS)
    return (
        len(words),
        len(text.decode("utf-8", "replace")) - separators,
        sum(text.count(x) for x in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the measures of each document; a null text counts as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure_text(x) for x in utf8(batch)], np.int64).reshape(-1, len(MEASURES))
            columns = [batch.column("doc_id"), batch.column("host"), *(pa.array(rows[:, i]) for i in range(rows.shape[1]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", *MEASURES])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text")
    return chosen.mapInArrow(work, "doc_id long, host string, " + ", ".join(f"{x} long" for x in MEASURES))


def judge(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_symbols_per_word: float = 0.5,
    max_mean_word: float = 40.0,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """One row per document with its measures, its host's rate and the verdict.

    `base_failed` holds the two rules that reject a document by themselves:
    too few words, or too many repeated ones.  `rule_failed` adds crowds of
    symbols and overlong words.  A document is kept if it fails no rule and
    its host's shrunk failure rate is at most `max_host_rate`.  Documents of
    no known host (null) form no group: only their own rules count.  Repeated
    rows are each judged, and an empty table gives an empty result.
    """
    rows = stored(
        measure(docs, host)
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        )
        .withColumn(
            "rule_failed",
            F.col("base_failed")
            | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
            | (F.col("word_chars") > max_mean_word * F.col("n_words")),
        ),
        "document-measures",
    )
    hosts = rows.where("host is not null").groupBy("host").agg(
        F.count("*").alias("host_docs"), F.sum(F.col("rule_failed").cast("long")).alias("host_failed")
    )
    alpha, beta = beta_prior(hosts)
    rate = (F.col("host_failed") + alpha) / (F.col("host_docs") + alpha + beta)
    return (
        rows.join(hosts.withColumn("host_rate", rate), "host", "left")
        .withColumn("kept", ~F.col("rule_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))
        .select("doc_id", *MEASURES, "base_failed", "kept", "rule_failed", "host", "host_docs", "host_failed", "host_rate")
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta parameters that match the mean and spread of the hosts' failure rates.

    The spread that chance alone gives hosts of their size is taken off first.
    Without enough hosts to see a spread, the prior weighs two documents.
    """
    rate = F.col("host_failed") / F.col("host_docs")
    n, mean, spread, chance = hosts.agg(
        F.count("*"), F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    if not n:
        return 1.0, 1.0
    mean = min(max(mean, 0.001), 0.999)
    true = (spread or 0.0) - mean * (1 - mean) * chance
    weight = min(max(mean * (1 - mean) / true - 1, 2.0), 1000.0) if true > 0 else (1000.0 if n > 2 else 2.0)
    return mean * weight, (1 - mean) * weight
