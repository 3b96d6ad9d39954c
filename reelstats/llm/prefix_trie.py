"""The trie of conversation prefixes: which conversations begin alike, and what sharing that would save.

A prefix is named by a digest chained from turn to turn, so texts never leave
the task that reads them.  Most prefixes occur in one conversation only.  A
count-min sketch of all digests proves that for most of them: an estimate of
one can't be too low.  Those tails become rows where they are.  Only prefixes
that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import store
from reelstats.operators import salted_join

# Cells in each of the sketch's two rows.  Tasks hold two bits per cell; a fuller sketch proves less, but nothing wrong.
SKETCH_CELLS = 2**24
BITMAP_BITS = 32768
ROOT = b""


def _chained(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, chars, is_last) for every prefix of every conversation, the empty one included."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        listed = conversations.select("conv_id", F.lit(False), F.lit(None).cast("long"), F.lit(None).cast("binary"), F.lit(0).cast("long"))
        rows = rows.unionAll(listed.distinct())
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.col("turn").asc_nulls_first(), "digest")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the prefix read last, not yet known to be the whole conversation
        for batch in batches:
            made = []
            for conv_id, is_turn, _, digest, chars in zip(*(column.to_pylist() for column in batch.columns)):
                if before is None or before[0] != conv_id:
                    if before is not None:
                        made.append((*before, True))
                    before = (conv_id, 0, ROOT, None, 0)
                if is_turn:
                    made.append((*before, False))
                    before = (conv_id, before[1] + 1, hashlib.blake2b(before[2] + digest, digest_size=16).digest(), before[2], chars)
            if made:
                yield packed(made, batch.schema.field(0).type)
            id_type = batch.schema.field(0).type
        if before is not None:
            yield packed([(*before, True)], id_type)

    def packed(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = (id_type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["conv_id", "depth", "node", "parent", "chars", "is_last"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(chain, f"conv_id {id_type}, depth long, node binary, parent binary, chars long, is_last boolean")


def _cells(node: Column, cells: int) -> list[Column]:
    """The node's cell in each row of the sketch, numbered across rows."""
    return [F.pmod(F.xxhash64(node, F.lit(row)), F.lit(cells)) + row * cells for row in range(2)]


def _repeated_cells(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Bits of the sketch's cells that were hit more than once.

    The cells are counted in Spark and packed into bitmaps there; what reaches
    the driver and every task is at most two bits per cell.
    """
    hits = prefixes.where(F.col("depth") > 0).select(F.explode(F.array(*_cells(F.col("node"), cells))).alias("cell"))
    repeated = hits.groupBy("cell").count().where(F.col("count") > 1).select((F.col("cell") + 1).alias("cell"))
    packed = repeated.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(-(-2 * cells // BITMAP_BITS) * BITMAP_BITS // 8, dtype=np.uint8)
    for bucket, part in packed.toLocalIterator():
        start = (bucket - 1) * BITMAP_BITS // 8
        bits[start : start + len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _screened(prefixes: DataFrame, cells: int) -> DataFrame:
    """Add ``single`` and ``parent_single``: the sketch proves that no other conversation has the prefix."""
    bits = prefixes.sparkSession.sparkContext.broadcast(_repeated_cells(prefixes, cells))
    both = [*_cells(F.col("node"), cells), *_cells(F.col("parent"), cells)]
    located = prefixes.select("*", *[cell.alias(f"cell_{i}") for i, cell in enumerate(both)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch.column(1).to_numpy()
            at = [column.to_numpy() for column in batch.columns[-4:]]
            once = [(bits.value[cell >> 3] >> (cell & 7)) & 1 == 0 for cell in at]
            single, parent_single = (once[0] | once[1]) & (depth > 0), (once[2] | once[3]) & (depth > 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(single), pa.array(parent_single)], names=[*batch.schema.names[:-4], "single", "parent_single"])

    columns = [f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema]
    return located.mapInArrow(look_up, ", ".join([*columns, "single boolean", "parent_single boolean"]))


def _digest_ends(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its conversation ids, ascending and joined by commas, hashed as they stream by."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for node, own in itertools.groupby(rows, key=itemgetter(0)):
            sha = hashlib.sha256()
            for number, (_, conv_id) in enumerate(own):
                sha.update(f"{',' if number else ''}{conv_id}".encode())
            yield pa.RecordBatch.from_pydict({"ended": pa.array([node], pa.binary()), "ends_sha256": [sha.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "ended binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of turn, nulls first, ties by a digest of role and
    text; null roles and texts are empty, and other columns are ignored.
    ``conversations`` (conv_id) may list conversations without turns, which
    belong to the root alone.  conv_id has to be a number and not null.

    Returns conv_id, the smallest conversation with the prefix; depth, its
    turns; parent_conv_id, the same of the prefix one turn shorter (null for
    the root); n_convs, conversations with the prefix; n_children, distinct
    prefixes one turn longer; n_leaves, prefixes in its subtree that nothing
    extends; saved_tokens, characters of last turns in the subtree times the
    conversations that needn't store them again; ends_sha256, a digest of the
    ids of the conversations that end here.  No conversations give no rows.
    """
    screened = store(_screened(store(_chained(turns, conversations), "prefixes"), sketch_cells), "prefixes")
    id_digest = lambda is_end: F.sha2(F.when(is_end, F.col("conv_id").cast("string")).otherwise(""), 256)

    # A prefix whose parent is single too needs nothing from other conversations.
    local = F.col("single") & F.col("parent_single")
    tails = screened.where(local).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("is_last"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), id_digest(F.col("is_last")).alias("ends_sha256"),
    )

    maybe = screened.where(~local)
    groups = maybe.where(~F.col("single")).groupBy("node").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.sum(F.col("is_last").cast("long")).alias("n_ends")
    )
    shared = store(groups.where((F.col("n_convs") > 1) | (F.col("node") == ROOT)), "shared-prefixes")
    # Everybody has the root, and many may share a first turn, so these are spread by conversation.
    known = salted_join(maybe, shared, ["node"], ["conv_id"], how="left").withColumn("is_shared", F.col("owner").isNotNull())

    # Each prefix counts once, in the path of its smallest conversation; sums run from the deepest prefix up.
    upward = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below_shared, below_owner = F.lag("is_shared").over(upward), F.lag("owner").over(upward)
    owned = F.col("owner") == F.col("conv_id")
    ends_path = F.when(F.col("is_last"), owned & (F.col("n_ends") == F.col("n_convs"))).otherwise(~below_shared)
    saved = F.when(F.col("is_shared") & owned, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    paths = known.select(
        "*",
        F.when(F.col("is_last"), 0).when(~below_shared | (below_owner == F.col("conv_id")), 1).otherwise(0).alias("child"),
        F.when(F.col("is_shared") & ends_path, 1).otherwise(0).alias("leaf"), saved.alias("saved"),
        F.when(F.col("parent_single"), F.col("conv_id")).otherwise(F.lead("owner").over(upward)).alias("above"),
    )
    paths = paths.withColumn("leaves", F.sum("leaf").over(upward)).withColumn("saved_below", F.sum("saved").over(upward))
    paths = store(paths.drop("parent", "single", "parent_single", "leaf", "saved"), "prefix-paths")

    singles = paths.where(~F.col("is_shared")).select(
        "conv_id", "depth", F.coalesce("above", "conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("is_last"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), id_digest(F.col("is_last")).alias("ends_sha256"),
    )
    nodes = paths.where("is_shared").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved_below").alias("saved_tokens"),
    )
    ends = _digest_ends(paths.where(F.col("is_shared") & F.col("is_last")).select("node", "conv_id"))
    inner = nodes.join(ends, F.col("node") == F.col("ended"), "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return tails.unionByName(singles).unionByName(inner.drop("node", "ended"))
