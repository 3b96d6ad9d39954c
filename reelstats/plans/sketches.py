"""Approximate answers from mergeable sketches: quantiles and frequent movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans.catalog import rated
from reelstats.sources import read_tables

QUARTILES = (0.25, 0.5, 0.75)


def approx_movie_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per movie: exact count and approximate quartiles (rank error at most 1/accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per group that
    merges across partitions; each returned value is one of the movie's
    ratings.
    """
    q = F.percentile_approx("rating", list(QUARTILES), accuracy)
    out = rated(ratings).groupBy("movie_id").agg(F.count("rating").alias("n_ratings"), q.alias("q"))
    return out.select("movie_id", "n_ratings", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_popular_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all non-NULL ratings, with their counts.

    Candidates come from ``freqItems`` at half the share: a frequent-items
    summary with at most 1/support counters per task, merged into one small
    list that contains every movie above the support.  Only those candidates
    (at most 2/min_share ids, so broadcasting them is bounded) are then
    counted, exactly, and kept when their share reaches ``min_share``.
    """
    rows = rated(ratings).select("movie_id")
    support = min_share / 2
    candidates = rows.stat.freqItems(["movie_id"], support).select(
        F.explode("movie_id_freqItems").alias("movie_id")
    )
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.join(F.broadcast(candidates), "movie_id", "left_semi").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.where(F.col("est_count") >= F.lit(min_share) * total)


def run_approx_movie_rating_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx_movie_rating_quantiles(*read_tables(spark, table_dir, "ratings"))


def run_approx_popular_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx_popular_movies(*read_tables(spark, table_dir, "ratings"))


# Exact values the estimates are checked against (DuckDB).

MOVIE_SHARES_SQL = """
SELECT movie_id, count(*) AS n, count(*) / (SELECT count(*) FROM ratings WHERE rating IS NOT NULL) AS share
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""
