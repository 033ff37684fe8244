"""Search for licence texts and notices in documents, by built-in DataFrame functions only.

Texts are cut into overlapping windows of words.  MinHash bands over a
window's runs of three words retrieve the wordings that it may contain; how
much of a wording is there is then counted exactly.  Wordings of similar length
share a window length, so a short notice isn't lost in a long window.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivewise.llm.tables import stored

#: Words per run.
RUN = 3
#: A run that names a version, as in "version 2 of" or "by 4 0": a licence of another version doesn't have it.
VERSION = r"\b(version|v) \d|\d \d"
#: Wordings of up to so many runs, of up to this many times as many, and so on share a window length.
SHORTEST, GROWTH = 16, 4


def wordings() -> list[tuple[str, str]]:
    """Licences to look for: name and wording, one of several per licence."""
    files = sorted(resources.files("drivewise.llm").joinpath("notices").iterdir(), key=lambda x: x.name)
    return [(x.name.removesuffix(".txt"), part) for x in files for part in x.read_text(encoding="utf-8").strip().split("\n\n")]


def word_runs(table: DataFrame, *keep: str | Column) -> DataFrame:
    """at and run for each three neighbouring words in `text`, without case and punctuation."""
    kept = table.select(*keep, F.filter(F.split(F.lower("text"), r"[\x00-/:-@\[-`{-~]+"), lambda x: x != "").alias("words"))
    later = [F.slice("words", F.lit(i + 1), F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}") for i in range(RUN)]
    runs = kept.select(*kept.columns[:-1], F.posexplode(F.arrays_zip(*later)).alias("at", "x")).where(f"x.w{RUN - 1} is not null")
    return runs.select(*kept.columns[:-1], "at", F.concat_ws(" ", *(f"x.w{i}" for i in range(RUN))).alias("run"))


def wording_table(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """license, wording, h, versioned, n, n_versioned and size class, one row per distinct run of a wording."""
    table = spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(known)], "license string, wording int, text string")
    runs = word_runs(table, "license", "wording").select("license", "wording", "run").distinct().withColumn("versioned", F.col("run").rlike(VERSION))
    whole = Window.partitionBy("wording")
    counted = runs.withColumn("n", F.count("*").over(whole)).withColumn("n_versioned", F.count_if("versioned").over(whole))
    size = F.greatest(F.ceil(F.log(F.col("n") / SHORTEST) / math.log(GROWTH)), F.lit(0)).cast("int")
    return counted.select("license", "wording", F.xxhash64("run").alias("h"), "versioned", "n", "n_versioned", size.alias("size"))


def bands_for(similarity: float, recall: float) -> int:
    """How many one-row bands find a pair of this similarity with this probability."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def keys(hashes: str, bands: int) -> Column:
    """Band keys of grouped rows: the least hash under each of `bands` random orders."""
    masks = [(0x9E3779B97F4A7C15 * (i + 1) ** 3) % 2**63 for i in range(bands)]
    return F.array(*(F.xxhash64(F.lit(i), F.min(F.col(hashes).bitwiseXOR(F.lit(m)))) for i, m in enumerate(masks)))


def found_in_windows(hits: DataFrame, templates: DataFrame, longest: int, contained: float, recall: float) -> DataFrame:
    """doc_id, text_hash, license, n, containment and places of the wordings of one size class.

    Windows are twice as long as the longest wording and start half a window
    apart, so any wording lies whole in one of them.
    """
    part = F.floor(F.col("at") / (longest + RUN))
    own = hits.join(F.broadcast(templates.select("h").distinct()), "h", "left_semi")
    windows = own.withColumn("window", F.explode(F.array(part - 1, part))).where("window >= 0")
    # A window worth finding holds `contained` of a wording and, beside it, a few times as many runs of others.
    bands = bands_for(contained / GROWTH, recall)
    groups = ["doc_id", "text_hash", "window"]
    banded = windows.groupBy(*groups).agg(keys("h", bands).alias("keys")).select(*groups, F.explode("keys").alias("key"))
    wanted = templates.groupBy("wording").agg(keys("h", bands).alias("keys")).select("wording", F.explode("keys").alias("key"))
    retrieved = banded.join(F.broadcast(wanted), "key").select(F.struct(*groups).alias("place"), "wording").distinct()
    matched = windows.select(F.struct(*groups).alias("place"), "h", "at").join(retrieved, "place").join(F.broadcast(templates), ["wording", "h"])
    counted = matched.groupBy("place", "wording", "license", "n", "n_versioned").agg(
        F.count_distinct("h").alias("found"),
        F.count_distinct(F.when(F.col("versioned"), F.col("h"))).alias("versions"),
        F.collect_set("at").alias("places"),
    )
    enough = (F.col("found") >= contained * F.col("n")) & (F.col("versions") == F.col("n_versioned"))
    return counted.where(enough).select("place.doc_id", "place.text_hash", "license", "n", (F.col("found") / F.col("n")).alias("containment"), "places")


def scan(docs: DataFrame, known: list[tuple[str, str]] | None = None, contained: float = 0.75, recall: float = 0.999) -> DataFrame:
    """doc_id, license, containment, word_no for each licence in each text.

    `known` lists licences and their wordings.  One is found where at least
    `contained` of its runs of three words stand within one window, among them
    all that name its version.  Of licences found in the same words, the one
    contained best counts, then the longer wording; `word_no` is the first of
    these words.  Runs of no wording are left out before hashing, which is why
    few bands reach the wanted recall.  Null and empty texts have no licences;
    repeated rows are found once per id and text.
    """
    templates = stored(wording_table(docs.sparkSession, known or wordings()), "licence-wordings")
    runs = word_runs(docs, "doc_id", F.xxhash64("text").alias("text_hash")).withColumn("h", F.xxhash64("run")).drop("run")
    hits = stored(runs.join(F.broadcast(templates.select("h").distinct()), "h", "left_semi"), "licence-words")
    found = None
    for size, longest in templates.groupBy("size").agg(F.max("n")).orderBy("size").collect():
        part = found_in_windows(hits, templates.where(F.col("size") == size), longest, contained, recall)
        found = part if found is None else found.union(part)
    rank = F.struct("containment", "n", F.negate(F.array_min("places")).alias("first"), "license", "places")
    best = found.groupBy("doc_id", "text_hash", "license").agg(F.max(rank).alias("best"))
    # A text has at most one row per licence here.
    texts = best.groupBy("doc_id", "text_hash").agg(F.collect_list("best").alias("all"))

    def better(x: Column, y: Column) -> Column:
        """Whether y stands in most of x's words and is contained better."""
        ahead = F.struct(y["containment"], y["n"], y["license"]) > F.struct(x["containment"], x["n"], x["license"])
        return ahead & (2 * F.size(F.array_intersect(x["places"], y["places"])) > F.size(x["places"]))

    kept = texts.select("doc_id", F.explode(F.filter("all", lambda x: ~F.exists("all", lambda y: better(x, y)))).alias("x"))
    return kept.select("doc_id", "x.license", "x.containment", F.negate("x.first").alias("word_no"))
