"""Connected components of a graph held in a DataFrame, by joins alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivewise.llm.tables import stored


def ranked(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b).

    Each round moves every node to the neighbour, or itself, whose hash is
    the smallest, and merges what has moved to one place; hashes differ from
    round to round, so long chains shrink as fast as stars.  A group is never
    gathered anywhere: a round takes minima and joins, and the graph that is
    left gets smaller each time.  `component` is one of the group's nodes.
    Loops and edges with a null end are ignored.
    """
    edges = stored(edges.select("a", "b").where("a != b"), "links")
    moves = []
    while not edges.isEmpty():
        ways = edges.union(edges.select("b", "a"))
        nearest = ways.groupBy("a").agg(F.min(ranked("b", len(moves))).alias("near"))
        best = nearest.select("a", F.least("near", ranked("a", len(moves))).getField("node").alias("to"))
        move = stored(best, "moves")
        moves.append(move)
        edges = stored(
            edges.join(move, "a")
            .select("b", F.col("to").alias("first"))
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("second")), "b")
            .where("first != second")
            .select(F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b"))
            .distinct(),
            "links",
        )
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for move in moves[1:]:
        found = found.join(move.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return stored(found, "components")


def between(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The links (a, b) between different components, as pairs of these."""
    ends = [labels.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in ("a", "b")]
    apart = links.join(ends[0], "a").join(ends[1], "b").where("of_a != of_b")
    return stored(apart.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "links")


def merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (node, component) after joining the components that `between` has linked."""
    moved = components(links).select(F.col("node").alias("component"), F.col("component").alias("to"))
    return stored(labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "components")
