"""Linking similar sets into components by built-in functions, without missing a link and without listing all pairs.

Sets are rows (node, n, content): n distinct shingles, which a function
`members` makes of the content; by default the content is their list.  Two sets
are linked if their Jaccard similarity is at least `percent` hundredths.
Only what links lead to matters, so pairs within one component are never
looked at again.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivewise.llm.components import between, merge
from drivewise.llm.tables import stored

#: Copies of a small table in a join whose other side may hold most rows under one key.
SALTS = 16
#: Nodes of a bucket in which all pairs are compared.
SMALL = 6
#: Nodes of a larger bucket that all others are compared with in one turn.
CENTRES = 6
#: 64 bits each, by which sets are told apart before they are compared.
BITS = [f"bits_{i}" for i in range(8)]
#: Turns go on while one in so many comparisons finds a link.
FEW = 30


Members = Callable[[Column], Column]


def listed(content: Column) -> Column:
    """The members of a set that is kept as their list."""
    return content


def alike(shared: Column, n_a: str, n_b: str, percent: int) -> Column:
    """Whether sets of these sizes that share so many members are similar enough."""
    return (100 + percent) * shared >= percent * (F.col(n_a) + F.col(n_b))


def flipped(shingles: DataFrame) -> DataFrame:
    """node and the columns `BITS` of sets given as rows (node, shingle): each shingle flips one bit.

    Two sets differ in at least as many shingles as in bits.
    """
    flips = F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    word = F.shiftright("shingle", 6).bitwiseAND(len(BITS) - 1)
    return shingles.groupBy("node").agg(*(F.coalesce(F.bit_xor(F.when(word == i, flips)), F.lit(0)).alias(x) for i, x in enumerate(BITS)))


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) without those whose bits differ too often for similar sets."""
    ends = [sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.array(*BITS).alias(f"bits_{x}")) for x in "ab"]
    differ = functools.reduce(Column.__add__, [F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(len(BITS))])
    near = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return pairs.join(ends[0], "a").join(ends[1], "b").where(near).select("a", "b")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, members: Members = listed) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Where the sets come with their `flipped` bits, most other pairs are dropped before any content is joined.
    """
    if BITS[0] in sets.columns:
        pairs = plausible(pairs, sets, percent)
    ends = [sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("content").alias(f"set_{x}")) for x in "ab"]
    shared = F.size(F.array_intersect(members(F.col("set_a")), members(F.col("set_b"))))
    sized = alike(F.least("n_a", "n_b"), "n_a", "n_b", percent)
    return pairs.join(ends[0], "a").join(ends[1], "b").where(sized & alike(shared, "n_a", "n_b", percent)).select("a", "b")


def unlinked(sets: DataFrame) -> DataFrame:
    """Labels (node, component) before any link is known."""
    return sets.select("node", F.col("node").alias("component"))


def mixed_components() -> Column:
    """Whether grouped nodes are of several components."""
    return (F.min("component") != F.max("component")).alias("mixed")


def compare(buckets: DataFrame, sets: DataFrame, percent: int, members: Members = listed, centres: int = CENTRES) -> tuple[DataFrame, DataFrame]:
    """Labels (node, component) after comparing within buckets (bucket, node), and the buckets that are left open.

    In small buckets all pairs are compared.  The nodes of a larger one are
    compared with a few of them, drawn anew in each turn, and only between
    components, so a large group of near copies soon becomes one.  The last
    turn is the first in which few comparisons find a link.  Buckets that then
    still hold several components may hide links.
    """
    sizes = stored(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
    small = buckets.join(sizes.where(F.col("size") <= SMALL), "bucket", "left_semi")
    ends = [small.select("bucket", F.col("node").alias(x)) for x in "ab"]
    pairs = stored(ends[0].join(ends[1], "bucket").where("a < b").select("a", "b").distinct(), "bucket-pairs")
    labels = unlinked(sets)
    labels = merge(labels, between(labels, confirmed(pairs, sets, percent, members)))
    large = stored(buckets.join(sizes.where(F.col("size") > SMALL), "bucket", "left_semi"), "large-buckets")
    turn, found, tried = 0, 1, 0
    while FEW * found > tried:
        drawn = [F.min(F.struct(F.xxhash64("node", F.lit(centres * turn + i)), "node", "component")) for i in range(centres)]
        named = large.join(labels, "node")
        mixed = named.groupBy("bucket").agg(F.array_distinct(F.transform(F.array(*drawn), lambda x: F.struct(x["node"], x["component"]))).alias("centres"), mixed_components())
        mixed = mixed.where("mixed").drop("mixed")
        tries = named.join(mixed, "bucket").select("node", "component", F.explode("centres").alias("centre")).where("component != centre.component")
        pairs = stored(tries.select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "star-pairs")
        links = stored(confirmed(pairs, sets, percent, members), "star-links")
        turn, found, tried = turn + 1, links.count(), pairs.count()
        if found:
            labels = merge(labels, between(labels, links))
    still = large.join(labels, "node").groupBy("bucket").agg(mixed_components()).where("mixed")
    return labels, stored(large.join(still, "bucket", "left_semi"), "open-buckets")


def prefixes(sets: DataFrame, percent: int, members: Members = listed) -> DataFrame:
    """shingle, node, n, after and prefix: the shingles by which a set can be found.

    All sets keep their shingles in one order: those of a single set first,
    then rare ones, and what many sets hold last.  The first shingle that two
    similar sets share must have enough others behind it in both (`after`),
    so each set needs only the start of its list.  `prefix` is equal where
    size and start are.  The columns `BITS` are those of `flipped`.
    """
    shingles = sets.select("node", "n", F.explode(members(F.col("content"))).alias("member"))
    if dict(shingles.dtypes)["member"] != "bigint":
        shingles = shingles.withColumn("member", F.xxhash64("member"))
    shingles = shingles.withColumnRenamed("member", "shingle")
    counts = stored(shingles.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-shingles")
    known = shingles.join(counts, "shingle")
    # Shingles of one set link nothing and come first, so a place from the end needs the others alone.
    order = Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle"))
    starts = known.withColumn("after", F.row_number().over(order) - 1).where(100 * (F.col("after") + 1) >= percent * F.col("n"))
    marks = F.bit_xor(F.xxhash64("shingle", "after")).over(Window.partitionBy("node"))
    bits = sets.select("node", *BITS) if BITS[0] in sets.columns else flipped(shingles)
    return stored(starts.select("shingle", "node", "n", "after", F.xxhash64("n", marks).alias("prefix")).join(bits, "node"), "set-starts")


def crossing(starts: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of nodes in different components that may be similar enough.

    Nodes with the same prefix in the same component are one group.  Groups
    are paired by the shingles they share, filtered by size, by what can
    follow and by their bits, and only then expanded to their members.  In each list of groups,
    those of its largest component aren't paired with each other.
    """
    named = starts.join(labels, "node")
    # Bits that all members have, and those that any has: where one group's are set and the other's aren't, all pairs differ.
    bits = [how(x).alias(f"{name}_{x}") for x in BITS for name, how in (("all", F.bit_and), ("any", F.bit_or))]
    groups = named.groupBy("shingle", "prefix", "component").agg(F.max("n").alias("n"), F.max("after").alias("after"), F.count("*").alias("size"), *bits)
    groups = stored(groups, "prefix-groups")
    main = groups.groupBy("shingle", "component").agg(F.sum("size").alias("size")).groupBy("shingle")
    mixed = main.agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_lists = stored(groups.join(mixed, "shingle").withColumn("minor", F.col("component") != F.col("main.component")), "open-groups")
    ends = [open_lists.select("shingle", "minor", *(F.col(c).alias(f"{c}_{x}") for c in groups.columns if c not in ("shingle", "size"))) for x in "ab"]
    enough = alike(1 + F.least("after_a", "after_b"), "n_a", "n_b", percent)
    split = [F.bit_count(F.col(f"all_{x}_{a}").bitwiseAND(F.bitwise_not(F.col(f"any_{x}_{b}")))) for x in BITS for a, b in ("ab", "ba")]
    near = (100 + percent) * functools.reduce(Column.__add__, split) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    apart = F.col("component_a") != F.col("component_b")
    found = ends[0].where("minor").drop("minor").join(ends[1].drop("minor"), "shingle").where(apart & enough & near)
    pairs = stored(found.select("prefix_a", "component_a", "prefix_b", "component_b").distinct(), "group-pairs")
    members = stored(named.select("prefix", "component", "node").distinct(), "group-members")
    for x in "ab":
        own = members.select(F.col("prefix").alias(f"prefix_{x}"), F.col("component").alias(f"component_{x}"), F.col("node").alias(x))
        pairs = pairs.join(own, [f"prefix_{x}", f"component_{x}"])
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "set-pairs")


def settle(starts: DataFrame, sets: DataFrame, labels: DataFrame, percent: int, members: Members = listed) -> DataFrame:
    """Labels after every link between the sets that share one of the `starts`."""
    return merge(labels, between(labels, confirmed(crossing(starts, labels, percent), sets, percent, members)))


def link(buckets: DataFrame, sets: DataFrame, percent: int, members: Members = listed, centres: int = CENTRES) -> DataFrame:
    """Labels (node, component) after every link between sets that share a bucket."""
    labels, left = compare(buckets, sets, percent, members, centres)
    rest = sets.join(left.select("node").distinct(), "node", "left_semi")
    return settle(prefixes(rest, percent, members), sets, labels, percent, members)


def least_ids(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """digest and component_id, the smallest first_id of its component, for rows (digest, first_id).

    Texts without a label are components of their own.  A component may hold
    any share of the texts, so each joins one of several copies of its answer.
    """
    own = texts.select("digest", "first_id").join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    least = own.where("component is not null").groupBy("component").agg(F.min("first_id").alias("least"), F.count("*").alias("size")).where("size > 1")
    copies = least.select("component", "least", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = own.withColumn("salt", F.pmod(F.xxhash64("digest"), F.lit(SALTS)).cast("int"))
    return salted.join(copies, ["component", "salt"], "left").select("digest", F.coalesce("least", "first_id").alias("component_id"))


def grouped_rows(rows: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row, by its digest; rows without one stand alone."""
    return (
        rows.join(least_ids(texts, labels), "digest", "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id")
    )
