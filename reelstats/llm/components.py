"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.stored import store


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest node around it."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = edges.join(least, "a")
    if larger:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return linked.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b); a component is named by its smallest node.

    Alternates between linking larger and smaller neighbours to the smallest
    one, which halves long chains each time, until nothing changes.  Loops and
    repeated edges are allowed; a node with only a loop is left out.
    """
    ordered = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered = store(ordered, "edges")
    seen = None
    while True:
        ordered = store(_stars(_stars(ordered, larger=True), larger=False), "edges")
        state = ordered.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = ordered.select(F.col("b").alias("node")).distinct()
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
