"""Removal of repeated and nearly repeated lines across documents.

A line's shingles are its runs of eight characters.  MinHash bands over them
find lines that may be alike, their Jaccard similarity is then computed
exactly, and of every connected group of lines one occurrence stays: the first
by document id.  All of it is built-in functions and joins.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivewise.llm import similar_sets
from drivewise.llm.tables import stored

#: At a similarity of 0.75, a pair shares no band in one of 1,300 cases; at 0.8, in one of 22,000.
BANDS, ROWS = 19, 4
#: Any character and the shingle that it starts; a line of fewer than eight characters is one shingle.
SHINGLE = r"(?s)(?=(.{8}|\A.{1,7}\z))."
#: Hashes and factors have 31 bits, so that their product fits a long.
MASK = 2**31 - 1
FACTORS = [random.Random(i).randrange(2**30 + 1, 2**31, 2) for i in range(BANDS * ROWS)]


def occurrences(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, line_no, digest and line for every line that has a visible character."""
    return (
        docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.btrim("line", F.lit(" \t\r\x0b\x0c")) != "")
        .withColumn("digest", F.unhex(F.md5("line")))
    )


def shingles(line: Column) -> Column:
    """All different runs of eight characters."""
    return F.array_distinct(F.regexp_extract_all(line, F.lit(SHINGLE), F.lit(1)))


def line_id(digest: str) -> Column:
    """A number of 40 bits, half as wide as a digest to shuffle; the few lines that share one are only compared once more."""
    return F.shiftrightunsigned(F.xxhash64(digest), 24).alias("line_id")


def signatures(lines: DataFrame) -> DataFrame:
    """digest and one bucket per band, of 40 bits each.

    Rows (digest, line) that are already dealt out by digest stay where they
    are, so neither shingles nor minima are shuffled.
    """
    # With four bytes to each character, a shingle is cut out without reading what comes before it.
    wide = lines.select("digest", F.encode("line", "UTF-32").alias("wide"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("wide") - 31, F.lit(1)), F.lit(4))
    parts = wide.select("digest", "wide", F.explode(starts).alias("at"))
    hashed = parts.select("digest", F.xxhash64(F.substring("wide", F.col("at"), 32)).bitwiseAND(MASK).alias("h"))
    least = [F.min(F.shiftright(F.col("h") * factor, 20).bitwiseAND(MASK)).alias(f"m{i}") for i, factor in enumerate(FACTORS)]
    bands = [F.shiftrightunsigned(F.xxhash64(F.lit(band), *(f"m{i}" for i in range(band * ROWS, (band + 1) * ROWS))), 24) for band in range(BANDS)]
    return hashed.groupBy("digest").agg(*least).select("digest", F.array(*bands).alias("buckets"))


def candidates(lines: DataFrame) -> DataFrame:
    """line_id and bucket of the lines that share a bucket with another line."""
    banded = signatures(lines).select(line_id("digest"), F.explode("buckets").alias("bucket"))
    # Few buckets are shared, and each is counted where its lines meet, so the others are neither written nor joined.
    return banded.withColumn("size", F.count("*").over(Window.partitionBy("bucket"))).where("size > 1").drop("size")


def probable(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose line_id is among `ids`, and few others.

    The first 26 bits of each id are a place in a bitmap of at most 8 MB, so
    that no text is shuffled to find out.
    """
    place = F.shiftrightunsigned("line_id", 14) + 1
    known = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("known"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring("known", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("long")
    found = lines.join(F.broadcast(known), F.bitmap_bucket_number(place) == F.col("part"))
    return found.where(F.getbit(byte, at.bitwiseAND(7)) == 1).select(*lines.columns)


def different(found: DataFrame) -> DataFrame:
    """(digest, line): one row per different line, however often it occurs."""
    return found.groupBy("digest").agg(F.any_value("line").alias("line"))


def groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(node, component): the digests of different lines that are alike.

    Equal lines are one from the start.  Lines are then compared within their
    buckets, by the exact similarity of their shingles.  Only lines that share
    a bucket are ever written, so the disk this takes follows what is alike.
    """
    lines = occurrences(docs)
    found = stored(candidates(different(lines)), "line-buckets")
    # Lines that are alike meet in several bands; of buckets with the same lines, one is enough.
    buckets = (
        found.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("line_id")).alias("mark"))
        .groupBy("size", "mark")
        .agg(F.min("bucket").alias("bucket"))
    )
    ids = stored(found.select("line_id").distinct(), "line-ids")
    wanted = different(probable(lines.select("digest", "line", line_id("digest")), ids).join(ids, "line_id", "left_semi"))
    texts = stored(wanted.select(F.col("digest").alias("node"), F.col("line").alias("content"), line_id("digest")), "line-texts")
    parts = texts.select("node", F.explode(shingles(F.col("content"))).alias("part")).select("node", F.xxhash64("part").alias("shingle"))
    sets = stored(texts.withColumn("n", F.size(shingles(F.col("content")))).join(similar_sets.flipped(parts), "node"), "line-sets")
    members = stored(found.join(buckets, "bucket").join(sets.select("line_id", "node"), "line_id").select("bucket", "node"), "line-buckets")
    return similar_sets.link(members, sets.drop("line_id"), percent, shingles)


def deduplicate(docs: DataFrame, percent: int = 75, counts: bool = True) -> DataFrame:
    """The documents with repeated lines taken out of `text`, and n_lines, n_removed.

    Lines count as repeated if they are equal or their shingle sets have a
    Jaccard similarity of at least `percent` hundredths.  Blank lines stay.
    Every document stays, if need be with an empty text; null texts stay null.
    Rows that repeat a document (same id and text) are one document here and
    keep the same lines.  A null id comes before all others.  Other columns
    stay as they are; without `counts`, so do any called n_lines or n_removed.
    """
    found = stored(occurrences(docs).drop("line"), "line-places")
    labels = groups(docs, percent)
    repeated = found.groupBy("digest").agg(F.count("*").alias("n")).join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    named = repeated.where("n > 1 or component is not null").select("digest", F.coalesce("component", "digest").alias("component"))
    place = F.struct("doc_id", "text_hash", "line_no")
    shared = stored(found.join(named, "digest").select("component", place.alias("place")), "shared-lines")
    first = shared.groupBy("component").agg(F.min("place").alias("first"))
    removed = (
        shared.join(first, "component")
        .where("place != first")
        .groupBy("place.doc_id", "place.text_hash")
        .agg(F.collect_set("place.line_no").alias("removed"))
        .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "removed")
    )
    # Where few documents change, Spark knows it from the files and need not shuffle all texts for the join.
    removed = stored(removed, "removed-lines")
    # The caller's columns travel in one, so that their names can't clash with others.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    text, gone = F.col("row")["text"], F.coalesce("removed", F.array().cast("array<int>"))
    cleaned = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    columns = {c: F.col("row")[c] for c in docs.columns} | {"text": F.when(F.size(gone) > 0, cleaned).otherwise(text)}
    if counts:
        columns |= {"n_lines": F.coalesce(F.size(F.split(text, "\n")), F.lit(0)), "n_removed": F.size(gone)}
    joined = rows.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return joined.select(*(x.alias(c) for c, x in columns.items()))
