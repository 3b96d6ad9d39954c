"""Streaming ingestion of raw rating line files into a typed table and a quarantine.

Arriving files carry one record per raw line: ``file, offset, line`` (Parquet
with that fixed schema).  Each micro-batch is parsed with the same rule as the
batch loader; loaded rows and rejected lines are written to their own tables,
one folder per batch id, so a replayed batch replaces its own output.  The
query checkpoint records processed files, so each file is ingested once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources import RATING_LAYOUT, parse_lines, rejected_lines
from reelstats.streaming.sinks import BATCH_COLUMN, batch_folder

LINES_SCHEMA = "file string, offset bigint, line string"
LOADED_SCHEMA = "file string, offset bigint, user_id string, movie_id string, rating double"
REJECTED_SCHEMA = "file string, offset bigint, line string, reason string"


def start_rating_file_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Start ingesting rating line files from ``landing`` into ``table`` and ``quarantine``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parse_lines(batch, RATING_LAYOUT, keep=("file", "offset")).write.mode("overwrite").parquet(
            batch_folder(table, batch_id)
        )
        rejected_lines(batch, RATING_LAYOUT).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(availableNow=True).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The typed rating rows ingested so far."""
    return spark.read.schema(LOADED_SCHEMA + f", {BATCH_COLUMN} bigint").parquet(table).drop(BATCH_COLUMN)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The rejected lines ingested so far, with their reason."""
    return spark.read.schema(REJECTED_SCHEMA + f", {BATCH_COLUMN} bigint").parquet(quarantine).drop(BATCH_COLUMN)
