"""A stored per-movie statistics table kept current by merging batches of ratings.

The table is versioned: version ``n`` lives in ``<root>/v=<n>/stats`` with the
list of batch ids it includes in ``<root>/v=<n>/batches``.  A merge reads the
latest complete version, and if the batch id is not yet included, combines
the batch's per-movie statistics with it (a full outer join on movie_id:
existing movies are updated, new ones inserted) and writes version ``n + 1``.
Earlier versions are never modified, so a merge that stops midway leaves the
previous version current, and merging an included batch again changes
nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import read_tables, work_dir
from reelstats.sources.paths import list_versions, path_exists

STATS_SCHEMA = "movie_id string, n_rows bigint, n_ratings bigint, rating_sum double, last_ingested_at timestamp"
SPLIT_AT = "2024-07-01 00:00:00"


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie_id: rows, non-NULL ratings, their sum, and the latest ingested_at."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def combine_stats(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert: movies in both are combined, movies in either alone are kept as they are.

    A rating sum stays NULL while a movie has no non-NULL rating.
    """
    a, b = stored.alias("a"), batch.alias("b")
    joined = a.join(b, F.col("a.movie_id") == F.col("b.movie_id"), "full_outer")

    def add(c):
        return (F.coalesce(F.col("a." + c), F.lit(0)) + F.coalesce(F.col("b." + c), F.lit(0))).alias(c)

    return joined.select(
        F.coalesce(F.col("a.movie_id"), F.col("b.movie_id")).alias("movie_id"),
        add("n_rows").cast("bigint").alias("n_rows"),
        add("n_ratings").cast("bigint").alias("n_ratings"),
        F.when(
            F.col("a.rating_sum").isNotNull() | F.col("b.rating_sum").isNotNull(),
            F.coalesce(F.col("a.rating_sum"), F.lit(0.0)) + F.coalesce(F.col("b.rating_sum"), F.lit(0.0)),
        ).alias("rating_sum"),
        F.greatest(F.col("a.last_ingested_at"), F.col("b.last_ingested_at")).alias("last_ingested_at"),
    )


def _version_dir(root: str, version: int) -> str:
    return posixpath.join(root, f"v={version:08d}")


def current_version(spark: SparkSession, root: str) -> int | None:
    """The latest version whose stats and batch list were both committed."""
    for version in sorted(list_versions(spark, root), reverse=True):
        d = _version_dir(root, version)
        if path_exists(spark, posixpath.join(d, "stats", "_SUCCESS")) and path_exists(
            spark, posixpath.join(d, "batches", "_SUCCESS")
        ):
            return version
    return None


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """The current statistics table with avg_rating."""
    version = current_version(spark, root)
    if version is None:
        stats = spark.createDataFrame([], STATS_SCHEMA)
    else:
        stats = spark.read.schema(STATS_SCHEMA).parquet(posixpath.join(_version_dir(root, version), "stats"))
    return stats.select(
        "movie_id", "n_rows", "n_ratings", "rating_sum",
        F.when(F.col("n_ratings") > 0, F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        "last_ingested_at",
    )


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge one batch of rating rows into the table at ``root`` (a no-op if already merged)."""
    version = current_version(spark, root)
    if version is None:
        stored = spark.createDataFrame([], STATS_SCHEMA)
        applied = spark.createDataFrame([], "batch_id string")
    else:
        d = _version_dir(root, version)
        stored = spark.read.schema(STATS_SCHEMA).parquet(posixpath.join(d, "stats"))
        applied = spark.read.schema("batch_id string").parquet(posixpath.join(d, "batches"))
        if applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return read_stats(spark, root)
    target = _version_dir(root, (version or 0) + 1)
    combine_stats(stored, movie_stats(batch)).write.mode("overwrite").parquet(posixpath.join(target, "stats"))
    ids = applied.unionByName(spark.createDataFrame([(batch_id,)], "batch_id string"))
    ids.write.mode("overwrite").parquet(posixpath.join(target, "batches"))
    return read_stats(spark, root)


def incremental_movie_stats_merge(spark: SparkSession, ratings: DataFrame, root: str) -> DataFrame:
    """Build the table from rows ingested before the split time, then merge the rest (twice).

    The second merge of the same batch shows that reapplying it is a no-op.
    """
    split = F.to_timestamp(F.lit(SPLIT_AT + "Z"), "yyyy-MM-dd HH:mm:ssX")
    first = ratings.where(F.col("ingested_at") < split)
    second = ratings.where(F.col("ingested_at") >= split)
    merge_batch(spark, root, first, "before-" + SPLIT_AT)
    merge_batch(spark, root, second, "from-" + SPLIT_AT)
    return merge_batch(spark, root, second, "from-" + SPLIT_AT)


def run_incremental_movie_stats_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    (ratings,) = read_tables(spark, table_dir, "ratings")
    return incremental_movie_stats_merge(spark, ratings, work_dir(spark, "movie-stats"))


INCREMENTAL_MOVIE_STATS_MERGE_SQL = """
SELECT movie_id, count(*) AS n_rows, count(rating) AS n_ratings, sum(rating) AS rating_sum,
       sum(rating) / count(rating) AS avg_rating, max(ingested_at) AS last_ingested_at
FROM ratings GROUP BY movie_id"""
