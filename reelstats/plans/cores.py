"""How deep users and movies sit in the dense core of the ratings.

The k-core is what is left when users and movies with fewer than k partners
are taken away again and again.  Peeling one k after the other takes many
passes.  Here every movie starts with an upper bound of its depth, its number
of users, and the bounds are lowered from both sides until they hold: nobody
can be k deep without k partners that may be k deep themselves.  What is left
is exactly the depth.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.blocks import Block, link_blocks
from reelstats.operators.iterative import cut_lineage
from reelstats.sources import read_tables


def supported_depth(counts: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the greatest k for which k partners have a ``depth`` of k or more, from their number ``n`` by depth."""
    at_least = F.sum("n").over(Window.partitionBy(key).orderBy(F.desc("depth")))
    return counts.withColumn("k", F.least("depth", at_least)).groupBy(key).agg(F.max("k").cast("long").alias("depth"))


def user_depths(block: Block, depths: np.ndarray) -> np.ndarray:
    """Per user of a block, the greatest k for which k of their movies have a depth of k or more."""
    own = depths[block.place]
    own = own[np.lexsort((-own, block.owner))]
    firsts = np.flatnonzero(np.diff(block.owner, prepend=-1))
    rank = np.arange(len(own)) - np.repeat(firsts, np.diff(firsts, append=len(own))) + 1
    return np.maximum.reduceat(np.minimum(own, rank), firsts)


def _partners_by_depth(block: Block, depths: np.ndarray) -> pd.DataFrame:
    """Per movie, its users in this block by depth; deeper ones than the movie count as deep as it."""
    depth = np.minimum(user_depths(block, depths)[block.owner], depths[block.place])
    base = int(depth.max()) + 1
    pairs, n = np.unique(block.place.astype(np.int64) * base + depth, return_counts=True)
    return pd.DataFrame({"movie": block.movies[pairs // base], "depth": pairs % base, "n": n})


def _users(block: Block, depths: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"id": block.users, "n_links": np.bincount(block.owner), "core": user_depths(block, depths)})


def rating_core_numbers(ratings: DataFrame) -> DataFrame:
    """Per user and movie: kind, id, n_links and core.

    A user and a movie are linked by any rating row with both ids; repeats add
    nothing.  ``core`` is the greatest k such that the user or movie belongs to
    a set in which every member has at least k partners.  Rows without a user
    or a movie link nothing; no rows give no result.
    """
    links = cut_lineage(ratings.select("user_id", "movie_id").dropna().distinct())
    blocks = link_blocks(links)
    n_links = cut_lineage(links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_links")).join(blocks.names, "movie_id"))
    movies = n_links.select("movie", F.col("n_links").alias("depth"))
    total = None
    while True:
        counts = blocks.work_out(movies, "depth", _partners_by_depth, "movie int, depth long, n long")
        movies = cut_lineage(supported_depth(counts.groupBy("movie", "depth").agg(F.sum("n").alias("n")), "movie"))
        # Depths only ever fall, so an unchanged sum means that none has changed.
        before, total = total, movies.agg(F.sum("depth")).first()[0]
        if total == before:
            break
    users = blocks.work_out(movies, "depth", _users, "id string, n_links long, core long", with_users=True)
    rated = n_links.join(movies.select(F.col("movie").alias("movie"), F.col("depth").alias("core")), "movie")
    return users.select(F.lit("user").alias("kind"), "id", "n_links", "core").unionByName(rated.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n_links", "core"))


def run_rating_core_numbers(spark: SparkSession, table_dir: str) -> DataFrame:
    return rating_core_numbers(*read_tables(spark, table_dir, "ratings"))
