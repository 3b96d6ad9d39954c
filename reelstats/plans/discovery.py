"""The orders in which many users come to genres."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import salted_join
from reelstats.operators.iterative import cut_lineage
from reelstats.plans.catalog import genre_members
from reelstats.sources import read_tables

# A path counts when at least one in so many users follows it.
ONE_IN = 20


def discoveries(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per user, the genres they came to, in order: ``sequence``, a list of genres for each moment."""
    first_rated = ratings.where(F.col("rated_at").isNotNull()).groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("moment"))
    found = salted_join(first_rated, genre_members(movies), ["movie_id"], ["user_id"]).groupBy("user_id", "genre").agg(F.min("moment").alias("moment"))
    together = found.groupBy("user_id", "moment").agg(F.sort_array(F.collect_list("genre")).alias("genres"))
    ordered = together.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("moment", "genres"))).alias("steps"))
    return ordered.select("user_id", F.col("steps.genres").alias("sequence"))


def genre_discovery_paths(ratings: DataFrame, movies: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Paths of two or more genres that at least one in ``one_in`` users follows: path, n_users, share.

    A user comes to a genre with their first rating of a movie that carries it,
    and follows a path when they came to its genres one after the other; others
    may lie between.  Genres met at the same moment have no order.  Users
    without a timed rating of a movie with a genre don't count.  No such user
    gives no paths.
    """
    users = cut_lineage(discoveries(ratings, movies))
    n_users = users.count()
    # The miner compares with a rounded share, so it gets a slightly smaller one; the exact test follows.
    miner = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=2**31 - 1)
    paths = miner.findFrequentSequentialPatterns(users.select("sequence"))
    single_steps = (F.size("sequence") > 1) & ~F.exists("sequence", lambda step: F.size(step) > 1)
    found = paths.where(single_steps & (F.col("freq") * one_in >= n_users))
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_users"), (F.col("freq") / F.lit(n_users)).alias("share"))


def run_genre_discovery_paths(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_discovery_paths(*read_tables(spark, table_dir, "ratings", "movies"))
