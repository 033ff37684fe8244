"""A Merkle manifest of a dataset, and the check of received rows against it.

Every row is hashed to a leaf.  The leaves of one branch (say, a source) form
a tree in which up to sixteen neighbours share a parent; the branches' roots
form one more tree, whose root stands for the whole dataset.

To prove rows one by one, neighbouring leaves are taken together, as in an
octopus multiproof: a partition of leaves fetches the smallest set of nodes
that it can't derive from its own leaves, derives what lies between them
once, and writes out each row's proof from these.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivewise.llm.tables import stored

#: Children of a node.
FAN = 16
#: Levels of a leaf partition, which holds FAN ** DEPTH leaves at most.
DEPTH = 3
#: What a row consists of, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its length in bytes and its text, a null as a hyphen."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with `at`, their place within their `branch` from 0, and `n`, the branch's size.

    Rows are sorted over all partitions; only the partitions' sizes are then
    added up, so a branch may hold any share of the rows.
    """
    ordered = rows.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
    placed = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves").withColumn("part", F.shiftright("row", 33))
    runs = placed.groupBy("branch", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("branch")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        "branch", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n")
    )
    return placed.join(shifts, ["branch", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def joined(wanted: Column) -> Column:
    """The hashes of the wanted among grouped nodes, at most FAN, in order as one text."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(wanted, F.struct("at", "hash")))), lambda x: x["hash"]), "")


def levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (branch, at, n, hash) of each level, from the leaves to the branches' roots.

    `n` is the number of the branch's nodes on that level; a branch ends at
    the level where it has one.
    """
    found = [leaves.select("branch", "at", "n", "hash")]
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        parents = (
            found[-1]
            .where("n > 1")
            .groupBy("branch", F.expr(f"at div {FAN}").alias("at"))
            .agg(F.expr(f"(max(n) + {FAN - 1}) div {FAN}").alias("n"), F.sha2(joined(F.lit(True)), 256).alias("hash"))
        )
        found.append(stored(parents, "tree-level"))
        widest = -(-widest // FAN)
    return found


def missing_nodes(parts: DataFrame, tree: list[DataFrame], depth: int) -> DataFrame:
    """(branch, part, path): what each whole subtree of `depth` levels needs to reach its branch's root.

    `path` has one entry for each level above the subtree: the hashes of the
    siblings before and after the node that leads to it.
    """
    found = parts.select("branch", "part", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    for level, nodes in enumerate(tree[depth:], depth):
        width, own = f"((n + {FAN**level - 1}) div {FAN**level})", f"(part div {FAN ** (level - depth)})"
        needed = parts.selectExpr("branch", "part", f"{own} as own", f"{width} as width").where("width > 1")
        first = F.expr(f"own div {FAN}") * FAN
        siblings = F.array_remove(F.sequence(first, F.least(first + FAN, "width") - 1), F.col("own"))
        wanted = needed.select("branch", "part", "own", F.explode_outer(siblings).alias("at"))
        fetched = wanted.join(nodes.select("branch", "at", "hash"), ["branch", "at"], "left")
        before, after = joined(F.col("at") < F.col("own")), joined(F.col("at") > F.col("own"))
        step = fetched.groupBy("branch", "part").agg(F.array(F.struct(before.alias("before"), after.alias("after"))).alias("step"))
        found = found.join(step, ["branch", "part"], "left").select("branch", "part", F.concat("path", F.coalesce("step", F.slice("path", 1, 0))).alias("path"))
    return found


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expand(leaves: pa.Table, shared: pa.Table, depth: int) -> pa.Table:
    """Each row's proof and the root that its received leaf leads to, from one partition's leaves and the nodes it fetched."""
    leaves, known = leaves.sort_by("at"), shared.to_pylist()[0]
    nodes, width, inner = leaves["hash"].to_pylist(), leaves["n"][0].as_py(), []
    for _ in range(depth):
        if width == 1:
            break
        runs = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        inner.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        nodes, width = [digest("".join(run)) for run in runs], -(-width // FAN)
    above = [(x["before"], x["after"]) for x in known["path"]]
    proofs = ["".join(before + after for before, after in above)]
    for sides in reversed(inner):
        proofs = [before + after + proofs[i // FAN] for i, (before, after) in enumerate(sides)]
    folded = []
    for i, found in enumerate(leaves["received"].to_pylist()):
        for level, sides in enumerate(inner):
            before, after = sides[i // FAN**level]
            found = digest(before + found + after)
        for before, after in above:
            found = digest(before + found + after)
        folded.append(found)
    size = len(leaves)
    columns = [leaves["doc_id"], leaves["hash"], [known["subroot"]] * size, [known["root"]] * size, list(map(digest, proofs)), folded]
    return pa.table([*columns, [x == known["root"] for x in folded]], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def verify(docs: DataFrame, received: Column, depth: int = DEPTH) -> DataFrame:
    """Build the manifest of `docs` and check each row as it was received.

    `received` is the text that arrived, as an expression over `docs`.
    Returns per row doc_id, leaf, subroot (of its source), root,
    proof_sha256 (over the siblings from leaf to root), folded_root (what the
    received row and its proof lead to) and verified (whether that is root).

    Sources follow each other in the order of their bytes, a null first, and
    rows by doc_id, a null first.  Repeated rows are leaves of their own; rows
    that share an id are ordered by their hash.  Other columns of `docs` take no
    part.  No rows give no rows.
    """
    other = [received if x == "text" else F.col(x) for x in FIELDS]
    # A prefix sets null apart from any text, and sorts before all of them.
    branch = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    rows = docs.select(F.col("doc_id").cast("long"), branch.alias("branch"), leaf_hash(*map(F.col, FIELDS)).alias("hash"), leaf_hash(*other).alias("received"))
    leaves = numbered(rows, "doc_id", "hash")
    tree = levels(leaves)
    roots = tree[0].where("n = 1")
    for nodes in tree[1:]:
        roots = roots.union(nodes.where("n = 1"))
    sources = numbered(roots.select(F.lit("").alias("branch"), F.col("branch").alias("name"), "hash"), "name")
    top = levels(sources)
    last = top[-1].first()
    ends = missing_nodes(sources.select("branch", F.col("at").alias("part"), "n"), top, 0).join(sources.withColumnRenamed("at", "part"), ["branch", "part"])
    ends = ends.select(F.col("name").alias("branch"), F.col("path").alias("last_steps"), F.col("hash").alias("subroot"))
    leaves = leaves.withColumn("part", F.expr(f"at div {FAN**depth}"))
    parts = leaves.groupBy("branch", "part").agg(F.max("n").alias("n"))
    paths = missing_nodes(parts, tree, depth).join(ends, "branch")
    root = F.lit(last.hash if last else None).cast("string")
    shared = stored(paths.select("branch", "part", F.concat("path", "last_steps").alias("path"), "subroot", root.alias("root")), "fetched-nodes")

    def work(own: pa.Table, fetched: pa.Table) -> pa.Table:
        return expand(own, fetched, depth)

    return (
        leaves.groupBy("branch", "part")
        .cogroup(shared.groupBy("branch", "part"))
        .applyInArrow(work, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    )
