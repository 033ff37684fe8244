"""Documents that share most of their word n-grams, by an exact grouped prefix join.

Documents whose n-grams start alike, rarest first, and that are equally many
form one group; groups are compared in place of documents, and what passes is
expanded and verified on whole sets.  Most documents have too many n-grams of
their own to be similar to any other, which a part of the n-grams shows
before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.llm import similar_sets
from drivewise.llm.tables import stored
from drivewise.llm.words import shingles, utf8, word_hashes

#: One n-gram in so many, chosen by its hash, is looked up before the join.
SHARE = 4


def measured(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, and for texts with words a digest of the set and the part of it to look up first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes(600_000)
        for batch in batches:
            found = [shingles(x.lower().split(), table, words) for x in utf8(batch)]
            digests = [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in found]
            parts = [x[x % np.uint64(SHARE) == 0].view(np.int64) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(digests, pa.binary()), pa.array(parts, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "part"],
            )

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, digest binary, part array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """node, n and content: the digest of each text's set, its size and the set itself."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes(600_000)
        for batch in batches:
            for text in utf8(batch):
                found = shingles(text.lower().split(), table, words)
                columns = [[xxhash.xxh3_128_digest(found.tobytes())], [len(found)], [found.view(np.int64)]]
                types = [pa.binary(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["node", "n", "content"])

    return docs.select("text").mapInArrow(work, "node binary, n long, content array<long>")


def sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The sets of the texts `wanted` (digest, first_id), each once."""
    ids = wanted.select("first_id").distinct()
    rows = docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi")
    sets = shingle_sets(rows, words).join(wanted.select(F.col("digest").alias("node")), "node", "left_semi")
    return stored(sets.dropDuplicates(["node"]), "shingle-sets")


def promising(texts: DataFrame, percent: int) -> DataFrame:
    """The texts that may be similar to another: few enough of their n-grams are theirs alone."""
    parts = texts.select("digest", F.explode("part").alias("shingle"))
    shared = stored(parts.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-ngrams")
    found = parts.join(shared, "shingle", "left_semi").groupBy("digest").agg(F.count("*").alias("found"))
    alone = F.size("part") - F.coalesce("found", F.lit(0))
    return texts.join(found, "digest", "left").where(100 * (F.col("n") - alone) >= percent * F.col("n")).select("digest", "first_id")


def group(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Texts are linked if their sets of `words`-word shingles (letters A to Z
    lower-cased) have a Jaccard similarity of at least `percent` hundredths;
    no link is missed.  A shorter text is one shingle; null texts and texts
    without words are linked with nothing.  `component_id` is the smallest id
    that links lead to.  Repeated rows each get a row with the same answer; a
    null id counts only where a group has no other.  Other columns take no
    part; no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(measured(docs, words), "ngram-digests")
    firsts = rows.where("digest is not null").groupBy("digest")
    texts = stored(firsts.agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.any_value("part").alias("part")), "distinct-texts")
    sets = sets_of(docs, stored(promising(texts, percent), "promising-texts"), words)
    starts = similar_sets.prefixes(sets, percent)
    labels, left = similar_sets.compare(starts.select(F.col("shingle").alias("bucket"), "node"), sets, percent)
    # Only lists of documents that are too long to compare all pairs, and that hold several components, are left to the join of groups.
    rest = stored(starts.join(left.select(F.col("bucket").alias("shingle")).distinct(), "shingle", "left_semi"), "open-starts")
    return similar_sets.grouped_rows(rows.drop("part"), texts, similar_sets.settle(rest, sets, labels, percent))
