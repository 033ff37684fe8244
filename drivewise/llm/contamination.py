"""Benchmark items that leaked into training documents.

The benchmark is the index and every passage of every document is a query
against it.  Items are ranked by BM25 as a share of the score that an item
gets from its own words.  As in block-max WAND, upper bounds decide what is
worth scoring: first a passage's words must be able to reach the threshold at
all, then only blocks of items whose own bound reaches it are scored.  No
item above the threshold is missed.  What is retrieved is then verified by
the word sequences that passage and item share, in the question and in its
last sentence, the answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.llm.words import WordTable, runs, shingles, utf8, word_hashes

#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: Items that share an upper bound.
BLOCK = 32
#: Items per index; larger benchmarks are searched one such part at a time.
PART = 20_000


@dataclass
class Index:
    """Impacts of words on items, by word: row w of the postings runs from start[w] to start[w + 1]."""

    items: list[int]
    numbers: dict[bytes, int]  # of words; 0 is any other word
    start: np.ndarray
    item: np.ndarray
    impact: np.ndarray
    bounds: np.ndarray  # by word and block
    essential: np.ndarray  # greatest impact of a word, 0 for the common ones
    common: float  # what the common words of an item add at most
    longest: int
    questions: list[np.ndarray]
    runs: list[int]  # words per shingle of the question, fewer for short items
    answers: list[np.ndarray]


def build(items: list[tuple[int, str]], size: int, threshold: float) -> Index:
    """Index (id, text) items; `size` is the shingle size that verification uses."""
    words = [text.encode().lower().split() for _, text in items]
    mean = sum(map(len, words)) / len(words)
    spread = Counter(w for x in words for w in set(x))
    numbers = {w: i for i, w in enumerate(sorted(spread), 1)}
    postings: list[list[tuple[int, float]]] = [[] for _ in range(len(numbers) + 1)]
    for i, x in enumerate(words):
        impact = {}
        for w, n in Counter(x).items():
            rarity = math.log(1 + (len(words) - spread[w] + 0.5) / (spread[w] + 0.5))
            impact[w] = rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(x) / mean))
        total = sum(impact.values())
        for w, value in impact.items():
            postings[numbers[w]].append((i, value / total))
    start = np.cumsum([0, *map(len, postings)])
    item = np.array([i for x in postings for i, _ in x], np.int64)
    impact = np.array([v for x in postings for _, v in x])
    word = np.repeat(np.arange(len(postings)), np.diff(start))
    bounds = np.zeros((len(postings), -(-len(items) // BLOCK)), np.float32)
    np.maximum.at(bounds, (word, item // BLOCK), impact)
    # The most widespread words are common, as long as they can't carry any item to half the threshold.
    essential, added = bounds.max(1).astype(float), np.zeros(len(items))
    for w in sorted(range(1, len(postings)), key=lambda w: start[w] - start[w + 1]):
        own = slice(start[w], start[w + 1])
        if (added[item[own]] + impact[own]).max() > threshold / 2:
            break
        added[item[own]] += impact[own]
        essential[w] = 0
    table = word_hashes()
    cuts = [re.search(r"(?s)^(.*[.!?\n])\s*(\S.*)$", text.rstrip(" \t\n\r.!?")) for _, text in items]
    answers = [shingles((m[2] if m else text).encode().lower().split(), table, 1) for m, (_, text) in zip(cuts, items, strict=True)]
    return Index(
        [i for i, _ in items], numbers, start, item, impact, bounds, essential, float(added.max()), max(map(len, words)),
        [shingles(x, table, size) for x in words], [min(size, len(x)) for x in words], answers,
    )


def search(index: Index, numbers: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """(first word, end, item's place, score) of each passage and item at or above the threshold.

    Passages are twice the longest item and start that item's length apart, so
    any item that stands in a text lies whole in one of them.
    """
    weight = index.essential[numbers]
    if weight.sum() + index.common < threshold:
        return
    total = np.concatenate([[0.0], np.cumsum(weight)])
    first = np.arange(0, max(len(numbers) - index.longest, 1), index.longest)
    end = np.minimum(first + 2 * index.longest, len(numbers))
    for k in np.flatnonzero(total[end] - total[first] + index.common >= threshold - 1e-9):
        query = np.unique(numbers[first[k] : end[k]])
        query = query[query > 0]
        blocks = index.bounds[query].sum(0) >= threshold - 1e-6
        if not blocks.any():
            continue
        at = np.concatenate([np.arange(index.start[w], index.start[w + 1]) for w in query])
        at = at[blocks[index.item[at] // BLOCK]]
        scores = np.bincount(index.item[at], index.impact[at])
        for i in np.flatnonzero(scores >= threshold - 1e-9):
            yield int(first[k]), int(end[k]), int(i), float(scores[i])


def find(docs: DataFrame, benchmark: DataFrame, words: int = 5, overlap: float = 0.75, threshold: float = 0.5) -> DataFrame:
    """doc_id, item_id, word_no, bm25, question_overlap, answer_overlap for every leaked item.

    An item has leaked into a document if one passage holds at least `overlap`
    of its `words`-word shingles and at least half the words of its answer.
    Each pair comes once per row of `docs`, with its best passage.  Items and
    documents that are null or have no words match nothing.  The benchmark is
    read to the driver in parts of a fixed number of items.
    """
    spark = docs.sparkSession
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    found, part = [], []
    for row in rows.toLocalIterator():
        if row.text.encode().split():
            part.append((row.item_id, row.text))
        if len(part) == PART:
            found.append(part)
            part = []
    if part or not found:
        found.append(part)
    schema = "doc_id long, item_id long, word_no long, bm25 double, question_overlap double, answer_overlap double"
    names = [x.split()[0] for x in schema.split(", ")]
    result = None
    for part in found:
        index = spark.sparkContext.broadcast(build(part, words, threshold) if part else None)

        def work(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own, hashes = index.value, word_hashes()
            for batch in batches:
                out = []
                for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                    out += [(doc, *x) for x in leaks(own, text, hashes, overlap, threshold)] if own else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], pa.int64() if k < 3 else pa.float64()) for k in range(6)], names
                )

        one = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, schema)
        result = one if result is None else result.union(one)
    return result


def leaks(index: Index, text: bytes, hashes: WordTable, overlap: float, threshold: float) -> list[tuple]:
    """The verified items of one text."""
    words = text.lower().split()
    if not words:
        return []
    numbers = np.fromiter(map(index.numbers.get, words, [0] * len(words)), np.int64, len(words))
    best: dict[int, tuple] = {}
    for first, end, i, score in search(index, numbers, threshold):
        h = np.array(hashes.values_of(words[first:end]), np.uint64)
        own = runs(h, index.runs[i]) if len(h) >= index.runs[i] else h[:0]
        question = float(np.isin(index.questions[i], own).mean())
        answer = float(np.isin(index.answers[i], runs(h, 1)).mean())
        if question >= overlap and answer >= 0.5 and question > best.get(i, (0, 0, 0, 0))[3]:
            best[i] = (index.items[i], first, score, question, answer)
    return list(best.values())
