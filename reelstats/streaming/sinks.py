"""Micro-batch sinks: a folder for each batch, and a table kept at one row per key.

An update-mode aggregation emits a key's full current value whenever the key
changes.  Each batch is therefore merged into the rows stored so far: changed
keys take the new value, all others stay.

``foreachBatch`` may run the same batch again after a failure.  The merged rows
alternate between two folders beside the table, so a batch always starts from
the untouched result of the one before it, and running it again changes nothing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.paths import path_exists

BATCH_COLUMN = "batch_id"


def batch_folder(table_path: str, batch_id: int) -> str:
    """Where a batch of an append-only table lies; writing it again replaces its files."""
    return posixpath.join(table_path, f"{BATCH_COLUMN}={batch_id}")


def merge_changes(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row of ``changes`` where there is one, else the stored row."""
    values = [c for c in changes.columns if c not in keys]
    both = stored.withColumn("_turn", F.lit(0)).unionByName(changes.withColumn("_turn", F.lit(1)))
    latest = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_turn").alias("_row"))
    return latest.select(*keys, "_row.*")


def keyed_table_writer(table_path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps ``table_path`` current with one row per key.

    The merged rows are stored in ``<table_path>-merged/0`` and ``/1`` in turn and
    then replace the table, which any Parquet reader can read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (posixpath.join(table_path + "-merged", str(n % 2)) for n in (batch_id - 1, batch_id))
        merged = batch
        if batch_id > 0 and path_exists(spark, posixpath.join(before, "_SUCCESS")):
            merged = merge_changes(spark.read.schema(batch.schema).parquet(before), batch, keys)
        merged.write.mode("overwrite").parquet(after)
        spark.read.schema(batch.schema).parquet(after).write.mode("overwrite").parquet(table_path)

    return write
