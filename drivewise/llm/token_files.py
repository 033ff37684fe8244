"""Token counts of the documents in flat token files that have no index.

A token file is one long run of ids, cut into blocks of equal size; documents
follow each other, each closed by the id that ends documents, and no list
says where.  The blocks are searched for that id in parallel.  A prefix scan
over the blocks' totals then stitches the documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivewise.llm.tables import stored
from drivewise.llm.tokens import broadcast_vocabulary, id_bytes
from drivewise.llm.words import utf8


def flatten(docs: DataFrame, vocabulary: str, end: int, block_tokens: int = 1 << 20) -> DataFrame:
    """Write the documents' ids as flat files: file, block, tokens.

    Ids are little-endian 16-bit integers.  `doc_ids` lists the documents in
    the order of the file; it tells nothing about their places.  A null or
    empty text is a document of no tokens.
    """
    text = broadcast_vocabulary(docs.sparkSession, vocabulary)
    last, size = np.array([end], "<u2").tobytes(), 2 * block_tokens

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, file = id_bytes(text.value, plain=True, width=2), TaskContext.get().partitionId()
        buffer, ids, block = bytearray(), [], 0
        names = ["file", "block", "tokens", "doc_ids"]

        def row(tokens: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file], pa.int64()), pa.array([block], pa.int64()), pa.array([tokens]), pa.array([ids], pa.list_(pa.int64()))], names
            )

        for batch in batches:
            for doc, content in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                buffer += b"".join(map(table.__getitem__, content.split())) + last
                ids.append(doc)
                while len(buffer) >= size:
                    yield row(bytes(buffer[:size]))
                    del buffer[:size]
                    ids, block = [], block + 1
        if buffer or ids:
            yield row(bytes(buffer))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "file long, block long, tokens binary, doc_ids array<long>"
    )


def find_ends(blocks: DataFrame, end: int) -> DataFrame:
    """For each block its number of tokens and the places of the end id in it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x.as_py(), "<u2") for x in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("file"),
                    batch.column("block"),
                    pa.array(map(len, tokens), pa.int64()),
                    pa.array([np.flatnonzero(x == end) for x in tokens], pa.list_(pa.int64())),
                ],
                ["file", "block", "n", "ends"],
            )

    return blocks.select("file", "block", "tokens").mapInArrow(work, "file long, block long, n long, ends array<long>")


def count_tokens(blocks: DataFrame, end: int) -> DataFrame:
    """One row per document: file, nth, start, n_tokens (without the end id).

    Tokens after a file's last end id belong to no finished document and are
    left out; empty documents count 0.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def prior(total: Column) -> Column:
        return F.coalesce(total.over(before), F.lit(0))

    return (
        find_ends(blocks, end)
        .withColumn("origin", prior(F.sum("n")))
        .withColumn("ends", F.transform("ends", lambda x: x + F.col("origin")))
        .withColumn("open", prior(F.max(F.array_max("ends") + 1)))
        .withColumn("first", prior(F.sum(F.size("ends"))))
        .select(
            "file",
            "first",
            F.posexplode(F.arrays_zip(F.concat(F.array("open"), F.transform("ends", lambda x: x + 1)).alias("start"), F.col("ends").alias("stop"))),
        )
        .where("col.stop is not null")
        .select("file", (F.col("first") + F.col("pos")).alias("nth"), "col.start", (F.col("col.stop") - F.col("col.start")).alias("n_tokens"))
    )


def document_tokens(docs: DataFrame, vocabulary: str, end: int, block_tokens: int = 1 << 20) -> DataFrame:
    """Flatten documents into token files and count each one's tokens from these.

    Returns doc_id, n_tokens, file, start; repeated rows are counted each.
    """
    blocks = stored(flatten(docs, vocabulary, end, block_tokens), "token-files")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    names = (
        blocks.select("file", "doc_ids", F.coalesce(F.sum(F.size("doc_ids")).over(before), F.lit(0)).alias("first"))
        .select("file", "first", F.posexplode("doc_ids").alias("pos", "doc_id"))
        .select("file", (F.col("first") + F.col("pos")).alias("nth"), "doc_id")
    )
    return names.join(count_tokens(blocks, end), ["file", "nth"]).select("doc_id", "n_tokens", "file", "start")
