"""Confidence intervals of genre means that allow for each user's ratings belonging together.

The ratings of one user are alike, so users are drawn again, not ratings.  A
user is drawn a Poisson-distributed number of times in each replicate, which
for many users equals drawing with replacement and needs one pass without any
exchange between users.  The numbers come from a hash of the user's id, so
every run draws the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import mean_of, tasks_for
from reelstats.plans.catalog import genre_weights
from reelstats.plans.users import user_genre_sums
from reelstats.sources import read_tables

REPLICATES = 4000
LEVEL = 0.95
USERS_AT_ONCE = 1000


def times_drawn(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """How often each user is drawn in each replicate: Poisson numbers of mean 1 that depend on the seed alone."""
    return np.stack([np.random.default_rng(seed).poisson(1.0, replicates) for seed in seeds.astype(np.uint64)]).astype(np.float64)


def genre_mean_intervals(ratings: DataFrame, movies: DataFrame, replicates: int = REPLICATES, level: float = LEVEL) -> DataFrame:
    """Per genre: avg_rating, n_ratings, n_users, and ``low`` and ``high`` around the mean.

    A rating counts once for each time its movie lists the genre.  The interval
    holds the middle ``level`` of the genre's mean over ``replicates`` redrawn
    sets of users; sets without a rating of the genre don't count.  Sums of
    ratings in half steps are exact, so the order of rows changes nothing.
    With very few users the interval may leave out the mean, or be a single point.
    """
    tasks = tasks_for(ratings)
    own = user_genre_sums(ratings, genre_weights(movies), tasks)
    users = own.repartition(tasks, "user_id").groupBy("user_id").agg(F.collect_list(F.struct("genre", "rating_sum", "n_ratings")).alias("own"))
    seeded = users.select(F.xxhash64("user_id").alias("seed"), F.col("own.genre").alias("genres"), F.col("own.rating_sum").alias("sums"), F.col("own.n_ratings").alias("counts"))

    def redraw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for start in range(0, len(frame), USERS_AT_ONCE):
                part = frame.iloc[start : start + USERS_AT_ONCE]
                drawn = times_drawn(part["seed"].to_numpy(), replicates)
                places = np.repeat(np.arange(len(part)), part["genres"].str.len())
                names, genre = np.unique(np.concatenate(part["genres"].to_list()).astype(str), return_inverse=True)
                for values, row in ((part["sums"], 0), (part["counts"], 1)):
                    table = np.zeros((len(names), len(part)))
                    table[genre, places] = np.concatenate(values.to_list())
                    for name, added in zip(names, table @ drawn):
                        totals.setdefault(str(name), np.zeros((2, replicates)))[row] += added
        for name, (sums, counts) in totals.items():
            yield pd.DataFrame({"genre": name, "replicate": np.arange(replicates), "rating_sum": sums, "n_ratings": counts})

    redrawn = seeded.mapInPandas(redraw, "genre string, replicate int, rating_sum double, n_ratings double")
    means = redrawn.groupBy("genre", "replicate").agg((F.sum("rating_sum") / F.nullif(F.sum("n_ratings"), F.lit(0.0))).alias("mean"))
    edges = F.percentile("mean", F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    intervals = means.groupBy("genre").agg(edges.alias("edges"))
    counted = own.groupBy("genre").agg(F.sum("rating_sum").alias("rating_sum"), F.sum("n_ratings").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"))
    return counted.join(intervals, "genre").select("genre", mean_of().alias("avg_rating"), "n_ratings", "n_users", F.col("edges")[0].alias("low"), F.col("edges")[1].alias("high"))


def run_genre_mean_intervals(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_mean_intervals(*read_tables(spark, table_dir, "ratings", "movies"))
