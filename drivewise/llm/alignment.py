"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes.  Where both cut at the same place, a group
of tokens ends: the smallest unit that either vocabulary can express.  Groups
are found by pointer jumping: each token points to the farthest token that it
overlaps, and doubling these pointers leads every token to the last one of its
group, for all texts of a block at once.

How often two ids are linked in the whole corpus tells which translation of an
id is the usual one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from drivewise.llm.tables import stored
from drivewise.llm.tokens import byte_alphabet

#: Where byte-level vocabularies may cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together; pairs of ids are counted once per block.  A task holds about 100 bytes for each.
BLOCK_BYTES = 1_000_000


@lru_cache(maxsize=1)
def byte_level(vocabulary: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoder of a byte-level tokenizer file and the bytes of each id."""
    alphabet, rules = byte_alphabet(), json.loads(vocabulary)
    special = {x["content"] for x in rules["added_tokens"]}
    ranks = {bytes(map(alphabet.__getitem__, x)): i for x, i in rules["model"]["vocab"].items() if x not in special}
    spelt = [b""] * (max(ranks.values()) + 1)
    for text, i in ranks.items():
        spelt[i] = text
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), spelt


@lru_cache(maxsize=1)
def pieces(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The encoder of a piece model and the bytes of each id."""
    encoder = SentencePieceProcessor(model_proto=model)
    names = [encoder.id_to_piece(i) for i in range(encoder.get_piece_size())]
    return encoder, [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in names]


def last_of_group(end_a: np.ndarray, start_a: np.ndarray, end_b: np.ndarray, start_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the token of A that ends its group.

    Tokens of each side follow each other without gaps, and both sides end at
    the same place.
    """
    size = len(end_a)
    over_a = np.searchsorted(start_b, end_a) - 1
    over_b = np.searchsorted(start_a, end_b) - 1
    # A token of A that no token of B outreaches is the end of its group.
    to = np.concatenate([np.where(end_b[over_a] > end_a, size + over_a, np.arange(size)), over_b])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


class Spelling:
    """Ids in decimal, followed by a comma or by what ends their group's side."""

    def __init__(self, size: int, end: str):
        self.size, self.text = size, np.array([f"{i}{x}" for x in (",", end) for i in range(size)], object)

    def of(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self.text[ids + self.size * last]


class Aligner:
    """Two tokenizers and the lengths and spellings of their ids."""

    def __init__(self, vocabulary: str, model: bytes):
        (self.a, self.bytes_a), (self.b, self.bytes_b) = byte_level(vocabulary), pieces(model)
        self.sizes = [np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b)]
        self.spell_a, self.spell_b = Spelling(len(self.bytes_a), "|"), Spelling(len(self.bytes_b), ";")

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both sides' ids, or none if either doesn't give back the text."""
        if text:
            a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text, num_threads=1), b" " + text.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> tuple[list[list], np.ndarray, np.ndarray]:
        """Per text [n_a, n_b, n_groups, n_links, groups_sha256, links], and the pairs of ids with their counts.

        `links` are places in the list of pairs; a pair is id A times the size of B, plus id B.
        """
        found = [self.tokens(x) for x in texts]
        cut_a, cut_b = (np.cumsum([0, *(len(x[side]) for x in found)]) for side in (0, 1))
        a, b = (np.fromiter((i for x in found for i in x[side]), np.int64, cut[-1]) for side, cut in ((0, cut_a), (1, cut_b)))
        if not len(a):
            return [[0, 0, 0, 0, "", b""] for _ in texts], a, b
        end_a, end_b = self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()
        start_a, start_b = end_a - self.sizes[0][a], end_b - self.sizes[1][b]
        to = last_of_group(end_a, start_a, end_b, start_b)
        ends = to[: len(a)] == np.arange(len(a))
        group = (np.cumsum(ends) - 1)[to]
        group_a, group_b = group[: len(a)], group[len(a) :]
        # In the written form, the tokens of A in a group come before those of B.
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = self.spell_a.of(a, ends)
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = self.spell_b.of(b, np.append(group_b[1:] != group_b[:-1], True))
        first = np.searchsorted(end_b, start_a, "right")
        times = np.searchsorted(start_b, end_a) - first
        before = np.cumsum(times) - times
        partner = np.arange(times.sum()) + np.repeat(first - before, times)
        pairs, link, counts = np.unique(np.repeat(a, times) * len(self.bytes_b) + b[partner], return_inverse=True, return_counts=True)
        cut_links, cut_groups = np.append(before, len(partner))[cut_a], np.concatenate([[0], np.cumsum(ends)])[cut_a]
        rows = []
        for i in range(len(texts)):
            n_a, n_b = int(cut_a[i + 1] - cut_a[i]), int(cut_b[i + 1] - cut_b[i])
            text = "".join(written[cut_a[i] + cut_b[i] : cut_a[i + 1] + cut_b[i + 1]])[:-1]
            own = np.sort(link[cut_links[i] : cut_links[i + 1]]).astype("<u4")
            rows.append([n_a, n_b, int(cut_groups[i + 1] - cut_groups[i]), len(own), sha256(text.encode()).hexdigest() if text else "", own.tobytes()])
        return rows, pairs, counts


ROW = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"


def aligned(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """One row per document: doc_id, block, the columns of `ROW`, and on a block's first row its pairs and their counts."""
    shared = docs.sparkSession.sparkContext.broadcast((Path(vocabulary).read_text(encoding="utf-8"), Path(model).read_bytes()))
    schema = f"doc_id long, block long, {ROW}, pairs array<long>, counts array<long>"
    names = [x.split()[0] for x in schema.split(", ")]
    types = [pa.int64()] * 6 + [pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        block, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                block.append((doc, text.as_py()))
                size += len(text.as_buffer() or b"") + 1
                if size >= BLOCK_BYTES:
                    yield block
                    block, size = [], 0
        if block:
            yield block

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(*shared.value), TaskContext.get().partitionId()
        for nth, block in enumerate(blocks(batches)):
            rows, pairs, counts = aligner.align([x for _, x in block])
            number, rest = (task << 32) + nth, [None] * (len(block) - 1)
            columns = [[doc for doc, _ in block], [number] * len(block), *zip(*rows), [pairs, *rest], [counts, *rest]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, schema)


def weigh(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links."""
    order = known.sort_by("place")
    count, best = order["count"].to_numpy(), order["best"].to_numpy().astype(np.int64)
    links = [np.frombuffer(x, "<u4") for x in rows["links"].to_pylist()]
    sums = [[int(table[x].sum()) for x in links] for table in (best, count)]
    return rows.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", [sums[0]]).append_column("count_sum", [sums[1]]).append_column(
        "groups_sha256", rows["groups_sha256"]
    )


def align(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each text.

    `vocabulary` is the file of a byte-level tokenizer (A), which reads each
    text after a space, and `model` that of a piece model (B), which adds
    this space itself.  Names of special tokens are read as ordinary text.

    Returns per row: doc_id; n_a, n_b and n_groups; n_links, the pairs of
    overlapping tokens; n_best, those whose ids are linked as often in the
    corpus as B's id is with any; count_sum, how often the ids of all links
    are linked in the corpus; and groups_sha256, over all groups in order.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by
    byte, have no tokens.  Repeated rows count each; other columns take no
    part; no rows give no rows.
    """
    rows = stored(aligned(docs, vocabulary, model), "aligned-texts")
    pairs = rows.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "x")).select("block", "place", "x.*")
    width = pieces(Path(model).read_bytes())[0].get_piece_size()
    totals = stored(pairs.groupBy("pairs").agg(F.sum("counts").alias("count")).withColumn("b", F.col("pairs") % width), "linked-ids")
    # One row per id of B: never more than its vocabulary has.
    most = F.broadcast(totals.groupBy("b").agg(F.max("count").alias("most")))
    known = pairs.join(totals.join(most, "b"), "pairs").select("block", "place", "count", (F.col("count") == F.col("most")).alias("best"))
    known = stored(known, "block-links")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.drop("pairs", "counts").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(weigh, schema)
