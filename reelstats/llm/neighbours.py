"""Approximate nearest neighbours by inner product: a graph grown by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import store
from reelstats.sources import read_tables

NEIGHBOURS = 20
# Links kept for each vector of the graph.
LINKS = 16
# Neighbours of neighbours are looked at until a round changes no more than this share of the links.
FEW_CHANGES = 0.01
# The first links come from comparing runs of this many rows, in so many random orders.
RUN_ROWS = 4096
ORDERS = 16
# Rows of a run that are compared with all of it at once.
ROWS_AT_ONCE = 512
ORDER_BITS = 16
# Best vectors that a search remembers, and the nodes all over the table where each search also starts.
BEAM = 48
STARTS = 16

LINK_TYPE = "array<struct<score:float,other:long>>"


def inner_product(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) whose vector is whole, finite and not zero."""
    largest = F.array_max(F.transform("embedding", lambda x: F.when(x.isNull() | F.isnan(x), F.lit(float("inf"))).otherwise(F.abs(x.cast("double")))))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & (largest > 0) & (largest < float("inf")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best_links(scores: np.ndarray, first: int = 0, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row its best LINKS columns but its own: rows, columns and scores, above ``least``.

    Row 0 of the scores belongs to column ``first``, the next row to the next column.
    """
    own = np.arange(len(scores))
    scores[own, own + first] = -np.inf
    kept = min(LINKS, scores.shape[1] - 1)
    if kept < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0),)
    columns = np.argpartition(-scores, kept - 1, axis=1)[:, :kept].ravel()
    rows = np.repeat(own, kept)
    found = scores[rows, columns]
    good = found > (-np.inf if least is None else least[rows])
    return rows[good], columns[good], found[good]


def _link_batch(nodes: list, others: list, scores: list) -> pa.RecordBatch:
    joined = [np.concatenate(x) if x else np.empty(0) for x in (nodes, others, scores)]
    return pa.RecordBatch.from_arrays([pa.array(joined[0].astype(np.int64)), pa.array(joined[1].astype(np.int64)), pa.array(joined[2].astype(np.float32))], names=["node", "other", "score"])


def keep_best(links: DataFrame) -> DataFrame:
    """The best LINKS different links of each node, from rows of (node, other, score)."""
    ordered = F.array_distinct(F.sort_array(F.collect_list(F.struct("score", "other")), asc=False))
    return links.groupBy("node").agg(F.slice(ordered, 1, LINKS).alias("links"))


def first_links(nodes: DataFrame, orders: int = ORDERS) -> DataFrame:
    """Links among vectors that lie together in one of several random orders of the whole table."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["embedding"])
            for order in range(orders if len(vectors) else 0):
                planes = np.random.default_rng(order).standard_normal((vectors.shape[1], ORDER_BITS))
                code = ((vectors @ planes > 0) @ (1 << np.arange(ORDER_BITS))[::-1]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(code + (order << ORDER_BITS)), batch["node"], batch["embedding"]], names=["code", "node", "embedding"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A run stays within one order, as every vector comes once in each.
            changes = np.flatnonzero(np.diff(batch["code"].to_numpy() >> ORDER_BITS)) + 1
            ends = [*changes.tolist(), batch.num_rows]
            for start, size in [(at, min(RUN_ROWS, end - at)) for begin, end in zip([0, *ends], ends) for at in range(begin, end, RUN_ROWS)]:
                run = batch.slice(start, size)
                vectors, ids = _matrix(run["embedding"]), run["node"].to_numpy()
                for first in range(0, len(ids), ROWS_AT_ONCE):
                    rows, columns, scores = _best_links(vectors[first : first + ROWS_AT_ONCE] @ vectors.T, first)
                    yield _link_batch([ids[first + rows]], [ids[columns]], [scores])

    codes = nodes.select("node", "embedding").mapInArrow(coded, "code long, node long, embedding array<float>")
    # Each task gets about two whole runs, whatever number of partitions the session prefers.
    n_parts = max(1, nodes.count() * orders // (2 * RUN_ROWS))
    ordered = codes.repartitionByRange(n_parts, "code", "node").sortWithinPartitions("code", "node")
    return keep_best(ordered.mapInArrow(compare, "node long, other long, score float"))


def both_ways(graph: DataFrame, choice: int = 0) -> DataFrame:
    """Links in both directions as (node, other); of the links towards a node, LINKS chosen by a hash with ``choice``."""
    forward = graph.select("node", F.explode("links.other").alias("other"))
    order = Window.partitionBy("other").orderBy(F.xxhash64("node", "other", F.lit(choice)), "node")
    towards = forward.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LINKS)
    return forward.unionByName(towards.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()


def descend(graph: DataFrame, nodes: DataFrame, number: int) -> DataFrame:
    """One round of NN-descent: the neighbours of each node are compared with each other.

    A comparison becomes a link only if it beats the worst link that a vector
    already has, so later rounds send little.  Rounds of different ``number``
    take different links towards a node.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"]
            members = near.flatten()
            vectors, ids = _matrix(members.field("embedding")), members.field("other").to_numpy()
            worst = members.field("worst").to_numpy()
            ends = np.cumsum(near.value_lengths().to_numpy())
            made: tuple[list, list, list] = ([], [], [])
            for start, end in zip(np.concatenate([[0], ends[:-1]]), ends):
                own = ids[start:end]
                rows, columns, scores = _best_links(vectors[start:end] @ vectors[start:end].T, 0, worst[start:end])
                for kept, new in zip(made, (own[rows], own[columns], scores)):
                    kept.append(new)
            yield _link_batch(*made)

    full = F.size("links") >= LINKS
    worst = F.when(full, F.element_at("links", -1)["score"]).otherwise(F.lit(float("-inf")).cast("float"))
    members = nodes.join(graph.select("node", worst.alias("worst")), "node", "left").select(
        F.col("node").alias("other"), "embedding", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst")
    )
    near = both_ways(graph, number).join(members, "other").groupBy("node").agg(F.collect_list(F.struct("other", "embedding", "worst")).alias("near"))
    updates = near.select("near").mapInArrow(compare, "node long, other long, score float")
    known = graph.select("node", F.explode("links").alias("l")).select("node", "l.other", "l.score")
    return keep_best(known.unionByName(updates))


def share_of_new_links(graph: DataFrame, before: DataFrame) -> float:
    """The part of the links in ``graph`` that ``before`` doesn't have."""
    old = before.select("node", F.col("links.other").alias("old"))
    new = F.size(F.array_except("links.other", F.coalesce("old", F.array().cast("array<bigint>"))))
    counts = graph.join(old, "node", "left").agg(F.sum(new).alias("new"), F.sum(F.size("links")).alias("links")).first()
    return counts.new / counts.links if counts.links else 0.0


def grow_graph(nodes: DataFrame, orders: int = ORDERS) -> DataFrame:
    """The best links found for each node, as (node, links); rounds go on until few links change."""
    graph, number, changed = store(first_links(nodes, orders), "neighbour-graph"), 0, 1.0
    while changed > FEW_CHANGES:
        number += 1
        better = store(descend(graph, nodes, number), "neighbour-graph")
        changed = share_of_new_links(better, graph)
        graph = better
    return graph


def search(queries: DataFrame, nodes: DataFrame, graph: DataFrame, beam_size: int = BEAM) -> DataFrame:
    """Greedy graph search for each query; returns (query, found, score) with the best ``beam_size`` nodes.

    ``queries`` are rows of (query, embedding) whose query is a node.  A search
    starts at the query's own place and at STARTS nodes chosen by hash, as a
    group of close vectors may have no links to the rest.  Each step follows
    the links of the nodes that were new in the beam, until none is new.
    """
    links = store(both_ways(graph), "links")
    vectors = nodes.select(F.col("node").alias("other"), F.col("embedding").alias("other_embedding"))
    spread = vectors.orderBy(F.xxhash64("other"), "other").limit(STARTS)
    own = queries.select("query", "embedding", F.col("query").alias("other"), F.col("embedding").alias("other_embedding"))
    starts = own.unionByName(queries.crossJoin(F.broadcast(spread)).where(F.col("query") != F.col("other")))
    beam = store(starts.select("query", "other", inner_product(F.col("embedding"), F.col("other_embedding")).alias("score"), F.lit(0).alias("step")), "found-vectors")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "other")
    step = 0
    while not beam.where(F.col("step") == step).isEmpty():
        step += 1
        reached = beam.where(F.col("step") == step - 1).select("query", F.col("other").alias("node")).join(links, "node").select("query", "other").distinct()
        new = reached.join(beam.select("query", "other"), ["query", "other"], "left_anti").join(vectors, "other").join(queries, "query")
        scored = new.select("query", "other", inner_product(F.col("embedding"), F.col("other_embedding")).alias("score"), F.lit(step).alias("step"))
        ranked = beam.unionByName(scored).withColumn("place", F.row_number().over(best)).where(F.col("place") <= beam_size)
        beam = store(ranked.drop("place"), "found-vectors")
    return beam.select("query", F.col("other").alias("found"), "score")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, orders: int = ORDERS, beam_size: int = BEAM) -> DataFrame:
    """The ``count`` nearest other rows found for each query row of (vec_id, embedding).

    Returns query_id, rank, vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id.  Vectors that are null, zero, or
    hold a null or non-finite component take no part.  Equal vectors are one
    node of the graph, which stands for the ``count`` + 1 smallest ids: no more
    of them can be among the nearest.  All vectors have one length.  Other
    columns are ignored; an empty table gives no rows.  More ``orders`` give a
    better graph, and a greater ``beam_size`` a wider search.
    """
    usable = usable_vectors(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    placed = usable.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    grouped = placed.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    members = store(grouped, "different-vectors")
    nodes = members.select("node", "embedding")
    graph = grow_graph(nodes, orders)
    asked = usable.where(is_query).join(nodes, "embedding").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    found = search(asked.select("query").distinct().join(nodes.withColumnRenamed("node", "query"), "query"), nodes, graph, beam_size)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = found.join(members.select(F.col("node").alias("found"), F.explode("ids").alias("vec_id")), "found")
    shortlist = ids.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= count + 1)
    ranked = asked.join(shortlist, "query").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def run_nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding, searched among all rows."""
    (embeddings,) = read_tables(spark, table_dir, "embeddings")
    return nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
