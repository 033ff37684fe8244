"""Language-model scores by logistic context mixing.

Every word is coded bit by bit, along a binary tree of the corpus's words.
Several predictors guess each bit: the corpus as a whole, what followed the
previous word, what goes with the last very common word (which gives the
language away), and what this text has said so far, at all and after the same
word.  Their log-odds are combined by weights that a gate chooses by how much
each has seen; the weights are learnt online.  Words outside the tree share one
leaf: those the corpus knows are told apart by their counts, new ones are
spelt by predictors of characters.  The result is the log-probability of the
whole text, and from it the bits per byte.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivewise.llm.tables import stored
from drivewise.llm.words import utf8

#: Characters that each predictor of spellings sees, and the slots of its table (a power of 2).
ORDERS, SLOTS = (1, 2, 3, 5), 1 << 19
#: Places in a spelling, by byte and bit, that have weights of their own.
GATES = 12 * 8
#: Words in the tree at most, the most frequent ones; all others share a leaf and keep their counts.
DICTIONARY = 200_000
#: Words that count as very common.
COMMON = 64
#: The hashed table has eight slots per training token, within these powers of 2, in so many regions.
SLOT_BITS, REGIONS = (16, 24), 32
#: Words and texts predicted together, and words after which a long text's own counts begin afresh.
WORDS_TOGETHER, TEXTS_TOGETHER, OWN_WORDS = 5_000, 128, 40_000
#: Words between two steps of the weights.
STEP_WORDS = 1_500
#: How many unlisted words a text must have said before it rather repeats one than brings a new one.
TRUST = 5.0
CACHE = 600_000
#: By predictor, place and bit.
SPELLING_WEIGHTS = (len(ORDERS), GATES // 8, 8)
#: By gate and predictor, the weights that learning starts from.
FIRST_WEIGHTS = np.full((5 * 4 * 4, 5), 0.25)
#: How often a context was seen, as gates tell it apart.
SEEN = np.array([1, 2, 4, 16], np.float32)
LEARNT = "place int, weight double, seen double"
#: Logarithms of the counts inside a text.
LOGS = np.log(np.arange(1 << 20) + 0.3).astype(np.float32)


def bits_of(words: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Spelt words, each closed by a space, with one row per byte and a column per bit.

    Returns each predictor's slots, the bits, and by byte its place and where words start.
    """
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    sizes = np.array([len(x) + 1 for x in words])
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    prefix = np.stack([(1 << b) | (data >> (8 - b)) for b in range(8)], 1).astype(np.uint32) * np.uint32(0x9E3779B1)
    shift, context, slots = np.uint32(33 - SLOTS.bit_length()), np.zeros(len(data), np.uint32), []
    for back in range(1, max(ORDERS) + 1):
        seen = np.zeros(len(data), np.uint32)
        seen[back:] = data[:-back] + 1
        context = (context ^ np.where(place >= back, seen, 0).astype(np.uint32)) * np.uint32(0x85EBCA6B)
        context ^= context >> np.uint32(15)
        if back in ORDERS:
            slots.append((context[:, None] + prefix) >> shift)
    bits = (data[:, None] >> np.arange(7, -1, -1, dtype=np.uint32)) & np.uint32(1)
    return slots, bits.astype(np.int64), np.minimum(place, GATES // 8 - 1), starts


def stretched(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-odds of a one after such counts; 0 where nothing was seen."""
    return np.log((ones + 0.3) / (zeros + 0.3)).astype(np.float32)


def learn_weights(counts: np.ndarray, chunks: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights (predictor, place, bit), learnt online over lists of words in turn, and the bytes seen by place.

    Each word is taken out of the counts while it is predicted, as the tables
    have seen it before.
    """
    weights, seen = np.full(SPELLING_WEIGHTS, 1 / len(ORDERS)), np.zeros(GATES // 8)
    for turn, words in enumerate(chunks):
        slots, bits, place, _ = bits_of(words)
        inputs = [stretched(np.maximum(counts[k, 0, s] - 1 + bits, 0), np.maximum(counts[k, 1, s] - bits, 0)) for k, s in enumerate(slots)]
        p = 1 / (1 + np.exp(-np.clip(sum(x * w[place] for x, w in zip(inputs, weights, strict=True)), -20, 20)))
        rows = np.bincount(place, minlength=len(seen))
        seen += rows
        for x, w in zip(inputs, weights, strict=True):
            push = np.zeros_like(w)
            np.add.at(push, place, (bits - p) * x)
            w += 0.1 / math.sqrt(1 + turn / 20) * push / np.maximum(rows, 1)[:, None]
    return weights, seen


def weight_rows(weights: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    """What one task has learnt: each weight, and how much it has seen there."""
    seen = np.broadcast_to(seen, weights.shape).ravel()
    return pa.RecordBatch.from_arrays([pa.array(range(weights.size), pa.int32()), pa.array(weights.ravel(), pa.float64()), pa.array(seen, pa.float64())], ["place", "weight", "seen"])


def mean_weights(learnt: DataFrame, start: np.ndarray) -> np.ndarray:
    """The mean of all tasks' weights, by how much each has seen; those of `start` where none has seen any."""
    weights = start.astype(np.float32).ravel()
    mean = F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")
    for place, weight in learnt.where("seen > 0").groupBy("place").agg(mean).collect():
        weights[place] = weight
    return weights.reshape(start.shape)


def spelling_weights(words: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Weights of spellings, learnt from all given words by tasks that each go through their own."""
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = (batch.column("word").slice(at, 256).to_pylist() for batch in batches for at in range(0, batch.num_rows, 256))
        weights, seen = learn_weights(shared.value, lists)
        yield weight_rows(weights, seen[:, None])

    found = mean_weights(words.select("word").mapInArrow(work, LEARNT), np.full(SPELLING_WEIGHTS, 1 / len(ORDERS)))
    shared.destroy()
    return found


@dataclass
class Speller:
    odds: np.ndarray  # by predictor and slot
    weights: np.ndarray  # by predictor, place and bit

    def log10(self, words: list[bytes], step: int = 2048) -> np.ndarray:
        """Log-probability of each word's spelling."""
        out = [np.empty(0)]
        for at in range(0, len(words), step):
            slots, bits, place, starts = bits_of(words[at : at + step])
            mixed = sum(odds[own] * weights[place] for odds, own, weights in zip(self.odds, slots, self.weights, strict=True))
            loss = np.log(1 + np.exp(np.clip(np.where(bits, -mixed, mixed), -30, 30)))
            out.append(-np.add.reduceat(loss.sum(1, dtype=np.float64), starts) / math.log(10))
        return np.concatenate(out)


def count_words(docs: DataFrame) -> DataFrame:
    """word and n over all texts; the empty word stands for the end of a text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch):
                found.update(text.lower().split())
                found[b""] += 1
                if len(found) > CACHE:
                    yield rows()
                    found.clear()
        yield rows()

    return docs.select("text").mapInArrow(work, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bits(words: DataFrame) -> np.ndarray:
    """How often each slot saw a 0 and a 1, over all given words: order, bit, slot.

    Every task fills tables of fixed size; these are added up in parallel, by
    pieces and by groups of tasks.
    """
    pieces, schema = 8, "piece int, task long, counts binary"
    names = ["piece", "task", "counts"]

    def rows(counts: np.ndarray, task: int) -> pa.RecordBatch:
        cut = [x.tobytes() for x in counts.reshape(pieces * len(ORDERS), -1)]
        return pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int32()), pa.array([task] * len(cut), pa.int64()), pa.array(cut, pa.binary())], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 2 * SLOTS), np.int32)
        for batch in batches:
            words = [x.as_py() for x in batch.column("word")]
            for at in range(0, len(words), 16384):
                slots, bits, _, _ = bits_of(words[at : at + 16384])
                for k, own in enumerate(slots):
                    counts[k] += np.bincount((own + SLOTS * bits).ravel(), minlength=2 * SLOTS).astype(np.int32)
        if counts.any():
            yield rows(counts.astype(np.int64), TaskContext.get().partitionId())

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in group.column("counts"))
        return pa.table([group.column("piece")[:1], group.column("task")[:1], pa.array([total.tobytes()], pa.binary())], names)

    parts = words.select("word").mapInArrow(work, schema)
    some = parts.groupBy("piece", F.floor(F.col("task") / 64)).applyInArrow(add, schema)
    total = np.zeros((pieces * len(ORDERS), 2 * SLOTS // pieces), np.float32)
    for piece, _, counts in some.groupBy("piece").applyInArrow(add, schema).toLocalIterator():
        total[piece] = np.frombuffer(counts, np.int64)
    return total.reshape(len(ORDERS), 2, SLOTS)


def level(n: np.ndarray) -> np.ndarray:
    """Counts on a scale of 256 steps: exact below 16, then within 3 %."""
    return np.where(n < 16, n, np.minimum(16 + np.log(np.maximum(n, 16) / 16) * 16, 255)).astype(np.uint16)


def level_count(step: np.ndarray) -> np.ndarray:
    return np.where(step < 16, step, 16 * np.exp((step - 15.5) / 16))


class Tree:
    """The bits of each word: five for the length of its rank in binary, then the rank's other bits.

    `counts` are those of the words by falling frequency.  `nodes`, `bits` and
    `odds` (of a one, in the whole corpus) lie one word after the other.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        rank = np.arange(1, len(counts) + 1, dtype=np.int32)
        length = np.frexp(rank.astype(float))[1].astype(np.int32)
        self.sizes = length + 4
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.nodes, self.bits = np.empty(self.sizes.sum(), np.int32), np.empty(self.sizes.sum(), np.int8)
        seen = np.zeros((2, 32 + (1 << length[-1])))
        # Bit by bit, so that little more than the result is ever held.
        for at in range(self.sizes[-1]):
            own = self.sizes > at
            field, left, base = (length[own], 5 - at, 0) if at < 5 else (rank[own], length[own] + 4 - at, 32)  # bits from here to the end of the field
            bits = (field >> (left - 1)) & 1
            # A node is named by the first number of its right half.
            nodes = (((field >> left) * 2 + 1) << (left - 1)) + base
            for bit in (0, 1):
                seen[bit] += np.bincount(nodes, counts[own] * (bits == bit), seen.shape[1])
            self.nodes[self.starts[own] + at], self.bits[self.starts[own] + at] = nodes, bits
        self.odds = stretched(*seen)[self.nodes]

    def steps(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the bits of these words lie, and how many each has."""
        sizes = self.sizes[words]
        return np.arange(sizes.sum()) + np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes), sizes


@dataclass
class Seed:
    """Counts that become a tree where they arrive, so that only they travel and the driver never holds the bits."""

    counts: np.ndarray

    def __reduce__(self) -> tuple:
        return Tree, (self.counts,)


def contexts(words: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word the last very common one before it and the previous one; `end` where a text begins.

    `first` is the place where each word's text begins.
    """
    place = np.arange(len(words))
    common = np.r_[-1, np.maximum.accumulate(np.where(words < COMMON, place, -1))[:-1]]
    return np.where(common >= first, words[common], end), np.where(place > first, np.r_[end, words[:-1]], end)


def hashed(kind: int | np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each context and its region of the table."""
    mixed = (context * 2 + kind + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return mixed, ((mixed >> np.uint64(20)) % np.uint64(REGIONS)).astype(np.int64)


def slots_of(kind: int | np.ndarray, context: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, inner: int) -> np.ndarray:
    """The slot of each node in a word's context; regions have 2 ** `inner` slots."""
    mixed, region = hashed(kind, context)
    own = (np.repeat(mixed, sizes) + nodes.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    return (own >> np.uint64(64 - inner)).astype(np.int64) | np.repeat(region << inner, sizes)


def said(keys: np.ndarray, bits: np.ndarray, every: bool = False) -> np.ndarray:
    """How often a 0 and a 1 came with the same key before each place or, with `every`, in all.

    Keys take up to 43 bits and the places the next 20.
    """
    order = np.sort((keys << 20) | np.arange(len(keys)))
    at = order & ((1 << 20) - 1)
    starts = np.flatnonzero(np.r_[True, (order[1:] >> 20) != (order[:-1] >> 20)]).astype(np.int32)
    ends = np.r_[starts[1:], np.int32(len(keys))]
    ones = np.r_[np.int32(0), np.cumsum(bits[at], dtype=np.int32)]
    sizes = ends - starts
    if every:
        n, one = np.repeat(sizes, sizes), np.repeat(ones[ends] - ones[starts], sizes)
    else:
        n, one = np.arange(len(keys), dtype=np.int32) - np.repeat(starts, sizes), ones[:-1] - np.repeat(ones[starts], sizes)
    out = np.empty((2, len(keys)), np.int32)
    out[0, at], out[1, at] = n - one, one
    return out


@dataclass
class Mixer:
    tree: Tree
    end: int  # the word that ends a text
    table: np.ndarray  # by slot, the steps of both counts
    weights: np.ndarray  # by gate and predictor

    def __post_init__(self) -> None:
        counts = level_count(np.arange(256))
        self.counts = counts.astype(np.float32)
        self.odds = stretched(counts[None, :], counts[:, None]).ravel()
        self.seen = np.digitize(counts[None, :] + counts[:, None], SEEN).ravel().astype(np.int8)

    def inputs(self, words: np.ndarray, sizes: np.ndarray, known: bool = False) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Each predictor's log-odds, gates, bits and bits per word of texts of these `sizes`.

        With `known`, the corpus has counted these texts, and they are taken out again.
        """
        at, steps = self.tree.steps(words)
        nodes, bits = self.tree.nodes[at].astype(np.int64), self.tree.bits[at]
        text = np.repeat(np.arange(len(sizes)), sizes)
        common, previous = contexts(words, np.repeat(np.cumsum(sizes) - sizes, sizes), self.end)
        inner = (len(self.table) // REGIONS).bit_length() - 1

        def keys(context: np.ndarray | int) -> np.ndarray:
            return np.repeat(((text << 18) | context) << 18, steps) | nodes

        own = [said(keys(0), bits), said(keys(previous), bits)]
        found = [self.table[slots_of(kind, x, nodes, steps, inner)] for kind, x in enumerate((common, previous))]
        if known:
            both = [said(keys(x), bits, every=True) for x in (common, previous)]
            rest = [[np.maximum(self.counts[x] - n, 0) for x, n in zip((x & 255, x >> 8), mine, strict=True)] for x, mine in zip(found, both, strict=True)]
            odds, seen = [stretched(*x) for x in rest], np.searchsorted(SEEN, rest[1][0] + rest[1][1], "right")
        else:
            odds, seen = [self.odds[x] for x in found], self.seen[found[1]]
        inputs = [self.tree.odds[at], *odds, *(LOGS[x[1]] - LOGS[x[0]] for x in own)]
        often = [np.minimum(x[0] + x[1], 3) for x in own]
        return inputs, (seen * 4 + often[0]) * 4 + often[1], bits, steps

    def log10(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log-probability of each text."""
        inputs, gates, bits, steps = self.inputs(words, sizes)
        mixed = sum(x * w[gates] for x, w in zip(inputs, self.weights.T, strict=True))
        loss = np.log(1 + np.exp(np.clip(mixed * (1 - 2 * bits), -14, 14)))
        ends = np.cumsum(steps)[np.cumsum(sizes) - 1]
        return -np.add.reduceat(loss, np.r_[0, ends[:-1]], dtype=np.float64) / math.log(10)

    def learn(self, groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Go on learning the weights, a group of texts at a time; returns how much each has seen.

        Each step is scaled by what the gate's inputs weigh.
        """
        seen = np.zeros(self.weights.shape)
        for turn, (words, sizes) in enumerate(groups):
            inputs, gates, bits, _ = self.inputs(words, sizes, known=True)
            mixed = sum(x * w[gates] for x, w in zip(inputs, self.weights.T, strict=True))
            miss = bits - 1 / (1 + np.exp(-np.clip(mixed, -14, 14)))
            for k, x in enumerate(inputs):
                push, weight = (np.bincount(gates, v, len(self.weights)) for v in (miss * x, x * x))
                self.weights[:, k] += 0.5 / math.sqrt(1 + turn / 20) * push / (0.25 * weight + 100)
                seen[:, k] += weight
        return seen


def together(texts: Iterable[np.ndarray], most: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Whole texts, the longest in parts, in groups of about `most` words: each part's text, all words and the parts' sizes."""
    group, size = [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), OWN_WORDS):
            part = text[at : at + OWN_WORDS]
            if group and (size + len(part) > most or len(group) == TEXTS_TOGETHER):
                yield [k for k, _ in group], np.concatenate([x for _, x in group]), np.array([len(x) for _, x in group])
                group, size = [], 0
            group.append((i, part))
            size += len(part)
    if group:
        yield [k for k, _ in group], np.concatenate([x for _, x in group]), np.array([len(x) for _, x in group])


def mixing_weights(docs: DataFrame, codes: Broadcast, table: Broadcast) -> np.ndarray:
    """Weights of the predictors of words, learnt from all texts by tasks that each go through their own."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, other, end, tree = codes.value
        mixer = Mixer(tree, end, table.value, FIRST_WEIGHTS.copy())
        texts = (np.fromiter(map(known.get, [*x.lower().split(), b""], repeat(other)), np.int64) for batch in batches for x in utf8(batch))
        seen = mixer.learn((words, sizes) for _, words, sizes in together(texts, STEP_WORDS))
        yield weight_rows(mixer.weights, seen)

    return mean_weights(docs.select("text").mapInArrow(work, LEARNT), FIRST_WEIGHTS)


def count_contexts(docs: DataFrame, shared: Broadcast, tokens: int) -> np.ndarray:
    """The hashed table: what each context saw at each node, over all texts of `docs`.

    Tasks add up pairs of context and word.  A context belongs to one region of
    the table, and each region is filled by one task from a stream of pairs.
    """
    inner = min(max((8 * tokens).bit_length(), SLOT_BITS[0]), SLOT_BITS[1]) - REGIONS.bit_length() + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, other, end, _ = shared.value
        kept, waiting = [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            keys, n = np.unique(np.concatenate(kept), return_counts=True)
            kind, context = keys >> 40, (keys >> 20) & 0xFFFFF
            yield pa.RecordBatch.from_arrays([pa.array(hashed(kind, context)[1], pa.int32()), pa.array(keys), pa.array(n, pa.int32())], ["region", "pair", "n"])

        for batch in batches:
            for text in utf8(batch):
                words = np.fromiter(map(known.get, [*text.lower().split(), b""], repeat(other)), np.int64)
                common, previous = contexts(words, np.zeros(len(words), np.int64), end)
                kept += [(common << 20) | words, (1 << 40) | (previous << 20) | words]
                waiting += 2 * len(words)
                if waiting > 8_000_000:
                    yield from rows()
                    kept, waiting = [], 0
        if kept:
            yield from rows()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = shared.value[3], set()
        # Only the pages of this task's regions take up memory.
        counts = np.zeros(REGIONS << inner + 1, np.int32)
        for batch in batches:
            region, keys, n = (x.to_numpy() for x in batch.columns)
            held.update(np.unique(region).tolist())
            at, steps = tree.steps(keys & 0xFFFFF)
            slots = slots_of(keys >> 40, (keys >> 20) & 0xFFFFF, tree.nodes[at], steps, inner)
            np.add.at(counts, 2 * slots + tree.bits[at], np.repeat(n, steps))
        for r in held:
            zeros, ones = counts[r << inner + 1 : (r + 1) << inner + 1].reshape(-1, 2).T
            packed = level(zeros) | (level(ones) << 8)
            yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["region", "counts"])

    found = docs.select("text").mapInArrow(pairs, "region int, pair long, n int").repartition(REGIONS, "region")
    table = np.zeros((REGIONS, 1 << inner), np.uint16)
    for region, counts in found.mapInArrow(fill, "region int, counts binary").toLocalIterator():
        table[region] = np.frombuffer(counts, np.uint16)
    return table.ravel()


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document, learnt from the rows where `training` holds.

    Columns: doc_id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte.  Tokens are the words, A to Z lower-cased, and one end;
    `base_score` is the log10-probability under add-0.1 word frequencies,
    `score` that of the model.  A null text counts as empty, which is one end
    token.  Repeated rows are scored each.  All counts and weights are learnt
    from all training rows.  Tasks learn weights on their own, which are then
    averaged, so scores differ a little with how the rows are dealt out.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    sc = docs.sparkSession.sparkContext
    counts = stored(count_words(docs.where(training)), "word-counts")
    total, kinds, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    # The words of the highest counts that still fit the tree.  Words seen once
    # stay outside and teach what unseen words look like.
    least, fitting = None, 0
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        fitting += words
        if fitting > DICTIONARY or n == 1:
            break
        least = n
    in_tree = (F.col("n") >= F.lit(least or total + 1)) | (F.length("word") == 0)
    rare = counts.where(~in_tree)
    rare_tokens = rare.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bits = count_bits(rare)
    speller = Speller(stretched(bits[:, 0], bits[:, 1]), spelling_weights(rare, bits))
    del bits

    top = counts.where(in_tree).orderBy(F.desc("n"), "word").toArrow()
    words, seen = top["word"].to_pylist(), top["n"].to_numpy().astype(float)
    if b"" not in words:
        words, seen = [*words, b""], np.append(seen, 0)
    # One leaf stands for all words outside the tree.
    other = int(np.searchsorted(-seen, -rare_tokens))
    seen = np.insert(seen, other, rare_tokens)
    known = {w: i + (i >= other) for i, w in enumerate(words)}
    end = known[b""]
    del top, words

    codes = sc.broadcast((known, other, end, Seed(seen)))
    del known
    table = sc.broadcast(count_contexts(docs.where(training), codes, total))
    weights = mixing_weights(docs.where(training), codes, table)
    spelling = sc.broadcast(speller)
    scale = total + 0.1 * (kinds + 1)
    # Words at a rank have been seen, but for the end of a text where there was none.
    base = np.where(seen > 0, np.log10((seen + 0.1) / scale), math.log10(0.1 / scale))
    base[other] = 0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, other, end, tree = codes.value
        mixer = Mixer(tree, end, table.value, weights)
        task, nth = TaskContext.get().partitionId(), 0

        def rows(texts: list[bytes]) -> Iterator[tuple]:
            """What is known of each text; parts of texts are predicted together."""
            split = [[*x.lower().split(), b""] for x in texts]
            ids = [np.fromiter(map(known.get, x, repeat(other)), np.int64, len(x)) for x in split]
            log = np.zeros(len(texts))
            for group, words, sizes in together(ids, WORDS_TOGETHER):
                np.add.at(log, group, mixer.log10(words, sizes))
            others = [Counter([x[i] for i in np.flatnonzero(own == other)]) for x, own in zip(split, ids, strict=True)]
            for text, own, found, rest in zip(texts, ids, log, others, strict=True):
                # Which of the unlisted words comes: one the text has said, by how often, or another.
                m = sum(rest.values())
                which = sum(math.lgamma(n) for n in rest.values()) + len(rest) * math.log(TRUST) + math.lgamma(TRUST) - math.lgamma(m + TRUST)
                unlisted = [{"word": w, "times": n} for w, n in rest.items()]
                yield len(own), len(text), len(own) - m - (seen[end] == 0), float(base[own].sum()), float(found) + which / math.log(10), unlisted

        kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                out = list(rows(list(utf8(batch))))
                columns = [pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([task] * len(out), pa.int64()), pa.array(range(nth, nth + len(out)), pa.int64()), *columns],
                    ["doc_id", "task", "nth", "n_tokens", "n_bytes", "known", "base", "score", "rest"],
                )
                nth += len(out)

    schema = (
        "doc_id long, task long, nth long, n_tokens long, n_bytes long, known long, base double, score double,"
        "rest array<struct<word: binary, times: long>>"
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the log-probability of the spelling of words that the corpus lacks."""
        for batch in batches:
            new = batch.column("n").is_null().to_numpy(zero_copy_only=False)
            found = np.zeros(batch.num_rows)
            found[new] = spelling.value.log10(batch.column("word").filter(pa.array(new)).to_pylist())
            rest = batch.select(["task", "nth", "times", "n"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found)], [*rest.schema.names, "spelling"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(work, schema), "text-scores")
    n, new = F.coalesce("n", F.lit(0)), max(once, 1)
    # As many tokens are new as were seen once.
    corpus = F.when(n > 0, F.log10(n / (rare_tokens + new))).otherwise(F.col("spelling") + math.log10(new / (rare_tokens + new)))
    rest = (
        rows.select("task", "nth", F.inline("rest"))
        .join(rare, "word", "left")
        .mapInArrow(spell, "task long, nth long, times long, n long, spelling double")
        .groupBy("task", "nth")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more"),
            F.sum(F.col("times") * F.log10((n + 0.1) / scale)).alias("more_base"),
            F.sum(corpus).alias("more_score"),
        )
    )
    zero = F.lit(0.0)
    return (
        rows.join(rest, ["task", "nth"], "left")
        .withColumn("score", F.col("score") + F.coalesce("more_score", zero))
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
            "score",
            F.when(F.col("n_bytes") > 0, -F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )
