"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

A signature keeps both the smallest and the largest value that each
permutation gives a document's shingles: two samples for one pass of hashing.
Documents that agree on all rows of a band land in one bucket.  A bucket's
documents are compared with one of them, and those of buckets that this
doesn't settle by their rarest shingles, which misses no pair among them.
Equal sets are one node from the start, so copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivewise.llm import similar_sets
from drivewise.llm.ngram_join import sets_of
from drivewise.llm.tables import stored
from drivewise.llm.words import runs, shingles, utf8, word_hashes

#: At a similarity of exactly 0.75, a pair shares no band in one of 6,000 cases; above, far fewer.
BANDS, ROWS = 32, 5
PERMUTATIONS = BANDS * ROWS // 2
#: Documents that a large bucket's others are compared with in one turn; near copies share many buckets, so more would mostly repeat links.
CENTRES = 2

FACTORS = np.random.default_rng(2166136261).integers(1, 2**32, (PERMUTATIONS, 1), np.uint32) | np.uint32(1)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band from the minima and maxima under all permutations."""
    top = (found >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(top), 4096):
        values = top[at : at + 4096] * FACTORS
        np.minimum(low, values.min(1), out=low)
        np.maximum(high, values.max(1), out=high)
    # A band holds minima or maxima only, never both values of one permutation.
    rows = np.concatenate([low, high]).astype(np.uint64).reshape(BANDS, ROWS)
    return np.array([runs(row + np.uint64(band), ROWS)[0] for band, row in enumerate(rows)], np.uint64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, and for texts with words a digest of the set and its band keys."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes(600_000)
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in utf8(batch):
                found = shingles(text.lower().split(), table, words)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(found).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, digest binary, bands array<long>")


def group(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Texts are linked if their sets of `words`-word shingles (letters A to Z
    lower-cased) have a Jaccard similarity of at least `percent` hundredths;
    a shorter text is one shingle, and texts without words are linked with
    nothing.  `component_id` is the smallest id that links lead to, and
    `kept` tells whether it is the row's own.  Repeated rows each get a row
    with the same answer; a null id counts only where a group has no other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = stored(signatures(docs, words), "signatures")
    texts = stored(
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n"), F.max("bands").alias("bands")),
        "distinct-texts",
    )
    banded = texts.select("digest", F.posexplode("bands").alias("band", "key"))
    # Near copies meet in many bands; of the buckets with the same members, one is enough.
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("digest")).alias("mark"))
        .where("size > 1")
        .groupBy("size", "mark")
        .agg(F.min(F.struct("band", "key")).alias("at"))
        .select("at.*", F.xxhash64("at").alias("bucket"))
    )
    members = stored(banded.join(buckets, ["band", "key"]).select("bucket", F.col("digest").alias("node")), "buckets")
    sets = sets_of(docs, texts.join(members.select(F.col("node").alias("digest")).distinct(), "digest").select("digest", "first_id"), words)
    labels = similar_sets.link(members, sets, percent, centres=CENTRES)
    return similar_sets.grouped_rows(rows.drop("bands"), texts, labels).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
