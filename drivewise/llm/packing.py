"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the length of a piece matters for where it can go, and there are no more
lengths than tokens in a sequence.  So the packing problem is a histogram of
that many counts, whatever the size of the corpus: it is solved once for the
counts, and the pieces then look up their places in parallel.

The plan first fixes bins that are sure to be part of a best packing
(Martello and Toth's dominance), which shrinks the instance, and then packs
what is left by best-fit, longest pieces first.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivewise.llm.tables import stored
from drivewise.llm.tokens import broadcast_vocabulary, id_bytes
from drivewise.llm.words import utf8

#: Identical bins: ((length, how many), ...) and the number of such bins.
Bins = tuple[tuple[tuple[int, int], ...], int]


def dominating_bins(left: np.ndarray) -> list[Bins]:
    """Fix bins that some best packing contains, and take them off `left`.

    `left[n]` counts the pieces of length n; the capacity is its last index.
    For a piece, a partner that fills the bin exactly dominates every other
    choice; so does the longest partner that fits when no two pieces fit
    beside the first, or when at most two do and none of these pairs is
    longer than that partner.  A piece beside which nothing fits is alone.
    """
    capacity, found = len(left) - 1, []

    def fix(long: int, partner: int) -> None:
        if not partner:
            bins, pattern = int(left[long]), ((long, 1),)
        elif partner == long:
            bins, pattern = int(left[long]) // 2, ((long, 2),)
        else:
            bins, pattern = int(min(left[long], left[partner])), ((long, 1), (partner, 1))
        for length, copies in pattern:
            left[length] -= bins * copies
        if bins:
            found.append((pattern, bins))

    for long in range(capacity, 0, -1):
        while left[long]:
            room, before = capacity - long, left[long]
            others = left.copy()
            others[long] -= 1
            fitting = np.flatnonzero(others[: room + 1])
            if not len(fitting):
                fix(long, 0)
                continue
            best = int(fitting[-1])
            small = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
            if best == room or small[:2].sum() > room or len(small) == 1:
                fix(long, best)
            elif (small.sum() > room or len(small) == 2) and best >= longest_pair(others, room):
                fix(long, best)
            if left[long] == before:
                break
    return found


def longest_pair(counts: np.ndarray, room: int) -> int:
    """The greatest total length, at most `room`, of two of the counted pieces."""
    lengths = np.flatnonzero(counts[: room + 1])
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    # A single piece can't be paired with itself: the next shorter length is.
    at = np.where((at >= 0) & (lengths[at] == lengths) & (counts[lengths] < 2), at - 1, at)
    sums = (lengths + lengths[at])[at >= 0]
    return int(sums.max()) if len(sums) else 0


def best_fit_bins(left: np.ndarray) -> list[Bins]:
    """Best-fit decreasing over counts: each piece goes to the fullest bin that has room."""
    capacity = len(left) - 1
    open_bins: dict[int, list[Bins]] = defaultdict(list)  # by free room
    for length in map(int, np.flatnonzero(left)[::-1]):
        n = int(left[length])
        while n:
            room = next((r for r in range(length, capacity) if open_bins[r]), capacity)
            pattern, bins = open_bins[room].pop() if room < capacity else ((), n)
            copies = min(room // length, n)
            filled = min(bins, n // copies)
            if filled < bins and room < capacity:
                open_bins[room].append((pattern, bins - filled))
            open_bins[room - copies * length].append(((*pattern, (length, copies)), filled))
            n -= filled * copies
    return [x for same in open_bins.values() for x in same]


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Each row is one run of equally long pieces: length, first rank, copies
    per sequence, first sequence, offset of the first copy.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    rows, rank, sequence = [], Counter(), 0
    for pattern, bins in dominating_bins(left) + best_fit_bins(left):
        offset = 0
        for length, copies in pattern:
            rows.append((length, rank[length], copies, sequence, offset))
            rank[length] += copies * bins
            offset += copies * length
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def cut(docs: DataFrame, vocabulary: str, capacity: int, end: int) -> DataFrame:
    """Tokenise whole texts and cut those that are longer than a sequence.

    `task` and `nth` number the pieces of each length within the task that
    made them, which later gives each piece a rank without sorting them.
    """
    text = broadcast_vocabulary(docs.sparkSession, vocabulary)
    last = np.array([end], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, task = id_bytes(text.value), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc, content in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                ids = b"".join(map(table.__getitem__, content.split())) + last
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 7, PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, ", ".join(f"{x} long" for x in PIECE))


PIECE = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """One row per piece with its sequence and its place there.

    `vocabulary` is the file of a tokenizer that drops white space; `end` is
    the id appended to each document.  A null or empty text is one piece that
    holds `end` alone; repeated rows are packed each; no rows give no rows.
    """
    pieces = stored(cut(docs, vocabulary, capacity, end), "document-pieces")
    made = pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("n"))
    counts = {length: n for length, n in made.groupBy("length").agg(F.sum("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = made.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        # Lengths and ranks share one sorted key; the widest rank decides its scale.
        scale = int(table[:, 1].max(initial=0)) + 2
        keys = table[:, 0] * scale + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            _, start, copies, sequence, offset = table[np.searchsorted(keys, length * scale + np.minimum(rank, scale - 1), side="right") - 1].T
            bins, nth = np.divmod(rank - start, copies)
            columns = [*map(batch.column, PIECE[:5]), pa.array(sequence + bins), pa.array(offset + nth * length)]
            yield pa.RecordBatch.from_arrays(columns, [*PIECE[:5], "sequence_id", "offset"])

    return (
        pieces.join(first, ["task", "length"])
        .select(*PIECE[:5], (F.col("first") + F.col("nth")).alias("rank"))
        .mapInArrow(place, ", ".join(f"{x} long" for x in [*PIECE[:5], "sequence_id", "offset"]))
        .withColumn("piece", F.col("piece").cast("int"))
    )
