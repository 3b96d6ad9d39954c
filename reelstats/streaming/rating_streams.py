"""Streaming jobs over the rating table read as a stream of arriving files.

Every job takes a source path (a folder of Parquet files, or a glob), an
output table path and a checkpoint path, starts a Structured Streaming query
that processes everything available (``availableNow``), and can be stopped and
started again: the checkpoint records which files and batches are done, and
the sinks are idempotent per batch, so a restart neither loses nor repeats
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.operators import mean_of
from reelstats.streaming.sinks import keyed_table_writer

RATINGS_SCHEMA = (
    "user_id string, movie_id string, rating double, rated_at timestamp, ingested_at timestamp"
)
LATENESS = "24 hours"
LATENESS_SECONDS = 24 * 3600


def read_rating_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The rating table as a stream with a fixed schema, files taken in arrival order."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, mode: str, sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(sink).trigger(availableNow=True).start()


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Per UTC hour of rating time: accepted rows, non-NULL ratings and their sum.

    A row is late, and ignored, when it arrives more than the lateness bound
    after it was rated.  The watermark on rating time has the same bound, so a
    window's state is dropped once no accepted row can still reach it (rows
    arrive in ingestion order and are never ingested before they are rated).
    """
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    accepted = stream.where(F.col("rated_at").isNotNull() & (delay <= LATENESS_SECONDS * 1_000_000))
    windows = accepted.withWatermark("rated_at", LATENESS).groupBy(F.window("rated_at", "1 hour"))
    out = windows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    return out.select(F.col("window.start").alias("window_start"), "n_rows", "n_ratings", "rating_sum")


def start_hourly_counts(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch=None):
    """Start the hourly count query; ``table`` holds one row per window and follows every change."""
    stream = read_rating_stream(spark, source, files_per_batch)
    return _start(hourly_counts(stream), checkpoint, "update", keyed_table_writer(table, ["window_start"]))


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The stored hourly counts: window_start, n_rows, n_ratings, avg_rating."""
    stored = spark.read.schema("window_start timestamp, n_rows bigint, n_ratings bigint, rating_sum double").parquet(table)
    return stored.select("window_start", "n_rows", "n_ratings", mean_of().alias("avg_rating"))


def movie_stats_stream(stream: DataFrame) -> DataFrame:
    """Per movie over the whole stream: rows, non-NULL ratings, their sum, latest arrival."""
    return stream.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def start_movie_stats(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch=None):
    """Start the per-movie statistics query; ``table`` holds one row per movie and follows every change."""
    stream = read_rating_stream(spark, source, files_per_batch)
    return _start(movie_stats_stream(stream), checkpoint, "update", keyed_table_writer(table, ["movie_id"]))


def read_movie_stats(spark: SparkSession, table: str) -> DataFrame:
    """The stored per-movie statistics: movie_id, n_rows, n_ratings, avg_rating, last_ingested_at."""
    schema = "movie_id string, n_rows bigint, n_ratings bigint, rating_sum double, last_ingested_at timestamp"
    stored = spark.read.schema(schema).parquet(table)
    return stored.select("movie_id", "n_rows", "n_ratings", mean_of().alias("avg_rating"), "last_ingested_at")


def start_rating_copy(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch=None):
    """Append the rating stream to a Parquet table with the exactly-once file sink."""
    stream = read_rating_stream(spark, source, files_per_batch)
    writer = stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start()


def read_rating_copy(spark: SparkSession, table: str) -> DataFrame:
    """The copied ratings, read through the sink's commit log (only committed files)."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table)
