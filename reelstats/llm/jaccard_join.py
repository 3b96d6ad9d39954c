"""Similarity join of documents by the Jaccard coefficient of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from reelstats.llm.batches import parts_of
from reelstats.llm.components import connected_components
from reelstats.llm.shingles import CHUNK_BYTES, Shingles, mix
from reelstats.llm.stored import store
from reelstats.sources import read_tables

SIMILARITY = 0.8
# A set is described by this many tokens, its smallest hashes.
TOKENS = 48
# Each run splits sets this often; a pair at the threshold meets in a run with
# probability 0.31, so it is missed by all runs with probability 0.005.
SPLITS = 4
RUNS = 14
# Texts of one group that are compared at once, and shingles looked at together.
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 4096


def chosen_paths(minima: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each set after splitting on sampled tokens: (set number, bucket).

    At each split a bucket samples positions with probability 1 / (similarity *
    TOKENS), the same ones for all its sets, and a set moves on to one bucket
    for each sampled token it has.
    """
    limit = np.uint64(int(2**64 / (similarity * TOKENS)))
    positions = np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owners, buckets = [], []
    for run in range(RUNS):
        owner = np.arange(len(minima))
        path = np.full(len(minima), mix(np.array([run + 1], dtype=np.uint64))[0])
        for _ in range(SPLITS):
            sampled, position = np.nonzero(mix(path[:, None] + positions) < limit)
            owner, path = owner[sampled], path[sampled]
            path = mix(mix(path + positions[position]) + minima[owner, position].astype(np.uint64))
        owners.append(owner)
        buckets.append(path)
    return np.concatenate(owners), np.concatenate(buckets).view(np.int64)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key_a, key_b, buckets) of every row (doc_id, text), a few texts at a time."""
    for batch in batches:
        for part in parts_of(batch, 1, CHUNK_BYTES):
            shingles = Shingles([t or "" for t in part["text"].to_pylist()])
            empty = shingles.counts == 0
            owner, buckets = chosen_paths(shingles.minima(TOKENS))
            owner = np.flatnonzero(~empty)[owner]
            order = np.argsort(owner, kind="stable")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(buckets[order]))
            keys = [pa.array(k, mask=empty) for k in shingles.keys]
            yield pa.RecordBatch.from_arrays([part["doc_id"], *keys, lists], names=["doc_id", "key_a", "key_b", "buckets"])


def describe(documents: DataFrame) -> DataFrame:
    """(doc_id, key_a, key_b, buckets) of every document; null keys mark a text without a word."""
    return documents.select("doc_id", "text").mapInArrow(described, "doc_id long, key_a long, key_b long, buckets array<long>")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its sorted set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, batch.num_columns - 1, CHUNK_BYTES):
                others = part.drop_columns(["text"])
                sets = Shingles([t or "" for t in part["text"].to_pylist()]).sets()
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sets).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*others.columns, lists], names=[*others.schema.names, "shingles"])

    kept = texts.drop("text")
    return texts.select(*kept.columns, "text").mapInArrow(run, StructType([*kept.schema.fields, StructField("shingles", ArrayType(IntegerType()))]))


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are similar to which, by exact counts of common shingles."""
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
        start, end = np.searchsorted(column, (low, low + BLOCK_SHINGLES))
        held = np.zeros((len(sets), min(BLOCK_SHINGLES, int(column[end - 1]) - low + 1)), dtype=np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        common += held @ held.T
    similar = common >= np.float32(similarity) * (sizes[:, None] + sizes - common) - np.float32(1e-3)
    np.fill_diagonal(similar, False)
    return similar


def compare_groups(sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all texts within each group; rows (node, n_links, other) with one link that keeps its part together.

    Input rows are (group, n_texts, node, shingles).  A group is cut into blocks
    of about BLOCK_TEXTS texts, and every two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("n_texts") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    meetings = sets.withColumn("block", own).withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = meetings.select("group", F.least("block", "other_block").alias("low"), F.greatest("block", "other_block").alias("high"), "block", "node", "shingles")
    keys = ["group", "low", "high"]

    def compare(nodes: np.ndarray, block: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        similar = similar_pairs(rows, similarity)
        if block.min() != block.max():
            similar &= block[:, None] != block
        label = nodes.copy()
        while True:
            near = np.array([min(label[i], label[row].min(initial=label[i])) for i, row in enumerate(similar)])
            if (near == label).all():
                break
            label = near
        linked = similar.sum(axis=1)
        return nodes[linked > 0], linked[linked > 0], label[linked > 0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        at = None

        def finish() -> Iterator[pa.RecordBatch]:
            if len(waiting) > 1:
                nodes, block, rows = zip(*waiting)
                found = compare(np.array(nodes), np.array(block), list(rows))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=["node", "n_links", "other"])

        for batch in batches:
            columns = [batch[c].to_pylist() for c in (*keys, "node", "block")]
            lists = batch["shingles"]
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for row, (*key, node, block) in enumerate(zip(*columns)):
                if key != at:
                    yield from finish()
                    waiting, at = [], key
                waiting.append((node, block, values[offsets[row] : offsets[row + 1]]))
        yield from finish()

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "node long, n_links long, other long")


def join_similar(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    Two texts are linked if the sets of their five-word shingles, in lower case
    and without punctuation, have a Jaccard coefficient of ``similarity`` or
    more.  ``class_id`` is the smallest doc_id that a chain of links or equal
    words leads to, and ``n_links`` the number of different texts linked to
    this one.  Texts with the same words are compared once.  Texts that share a
    bucket of the chosen paths form groups, and within a group every two texts
    are compared.  A null text, or one without a word, is alone in its class.
    Extra columns are ignored; doc_id is unique.
    """
    described = store(describe(documents), "described-texts")
    same = described.where(F.col("key_a").isNotNull()).groupBy("key_a", "key_b").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    texts = store(same, "different-texts")
    placed = texts.select("node", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where(F.col("first") < F.col("last"))
    groups = connected_components(placed.join(shared, "bucket").select(F.col("node").alias("a"), F.col("first").alias("b")))
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("n_texts")), "component").withColumnRenamed("component", "group")
    # The number of near copies grows with the corpus, so they are never broadcast.
    grouped = sized.hint("merge").join(documents.select(F.col("doc_id").alias("node"), "text"), "node").select("group", "n_texts", "node", "text")
    links = store(compare_groups(shingle_sets(grouped), similarity), "similar-texts")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = classes.join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node")
    found = texts.select("key_a", "key_b", "node").join(counted, "node", "left")
    joined = described.select("doc_id", "key_a", "key_b").join(found, ["key_a", "key_b"], "left")
    return joined.select("doc_id", F.coalesce("component", "node", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def run_join_similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    (documents,) = read_tables(spark, table_dir, "documents")
    return join_similar(documents)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents with the smallest id of each class of near duplicates."""
    kept = join_similar(documents).where(F.col("doc_id") == F.col("class_id")).select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(*documents.columns)
