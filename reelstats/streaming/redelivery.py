"""Appending a rating stream to a stored table so that redelivered ratings land only once.

Remembering every rating in the stream's state would need as much memory as
the table has rows, and a time limit on it would let late repeats through.
Instead the table itself is the memory.  It is partitioned by batch and by the
month in which a rating was ingested.  Equal ratings have the same month, so a
batch is compared only with the months that it holds itself.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.timeparts import utc_month
from reelstats.sources.paths import path_exists
from reelstats.streaming.rating_streams import RATINGS_SCHEMA, read_rating_stream
from reelstats.streaming.sinks import BATCH_COLUMN, batch_folder

COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "ingested_at")
MONTH = "ingested_month"


def new_ratings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each different rating of ``batch`` that ``stored`` doesn't have, once; NULL equals NULL."""
    known = stored.select(*[F.col(c).alias("known_" + c) for c in (*COLUMNS, MONTH)])
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("known_" + c)) for c in (*COLUMNS, MONTH)])
    return batch.distinct().join(known, same, "left_anti")


def start_deduplicated_copy(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start copying the rating files of ``source`` to ``table``, each different rating once.

    Takes all files that have arrived, then ends; started again with the same
    ``checkpoint``, it goes on with the next files.  A batch that is run again
    after a failure looks only at the batches before it and replaces its own
    files, so nothing is lost or doubled.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.withColumn(MONTH, utc_month("ingested_at")).distinct()
        if path_exists(session, table):
            months = [r[0] for r in fresh.select(MONTH).distinct().collect()]
            same_month = F.col(MONTH).isin([m for m in months if m is not None]) | F.col(MONTH).isNull()
            fresh = new_ratings(fresh, _stored(session, table).where((F.col(BATCH_COLUMN) < batch_id) & same_month))
        fresh.write.mode("overwrite").partitionBy(MONTH).parquet(batch_folder(table, batch_id))

    stream = read_rating_stream(spark, source, files_per_batch)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append).trigger(availableNow=True).start()


def _stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{RATINGS_SCHEMA}, {BATCH_COLUMN} long, {MONTH} date").parquet(table)


def read_deduplicated_copy(spark: SparkSession, table: str) -> DataFrame:
    """The copied ratings."""
    return _stored(spark, table).select(*COLUMNS)
