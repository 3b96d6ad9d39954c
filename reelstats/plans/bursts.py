"""Periods in which a movie was rated at a steady pace.

A movie's days are split where that makes the daily numbers of ratings most
likely, with a fixed price for each period.  A period never begins or ends inside a gap:
moving the cut to an edge of the gap is always cheaper.  So only days beside
ratings are tried, and of these, cuts that a later one has beaten for good are
dropped from the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.timeparts import utc_day
from reelstats.sources import read_tables

PERIODS = "movie_id string, first_day int, last_day int, n_rows long"


def steady_periods(days: np.ndarray, counts: np.ndarray) -> list[tuple[int, int, int]]:
    """The cheapest split of all days from the first to the last: (first day, last day, rows) of each period.

    ``days`` are different day numbers in order, ``counts`` the rows of each.
    A period of N rows in L days costs ln(D) - N ln(N / L), D being the number
    of all days.  Equal costs go to fewer periods, then to earlier starts.
    """
    cuts = np.unique(np.concatenate([days, days + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, cuts)]
    price = math.log(cuts[-1] - cuts[0])
    last = len(cuts) - 1
    # For the days from each cut on: least cost, number of periods, and where the first period ends.
    cost, periods, following = np.zeros(last + 1), np.zeros(last + 1, np.int64), np.zeros(last + 1, np.int64)
    open_ends = np.array([last])
    for start in range(last - 1, -1, -1):
        rows = before[open_ends] - before[start]
        length = cuts[open_ends] - cuts[start]
        without_price = cost[open_ends] - rows * np.log(np.maximum(rows, 1) / length)
        least = without_price.min()
        slack = 1e-10 + 1e-12 * abs(least)
        equal = open_ends[without_price <= least + slack]
        equal = equal[periods[equal] == periods[equal].min()]
        end = equal.min()
        cost[start], periods[start], following[start] = least + price, periods[end] + 1, end
        open_ends = np.append(open_ends[without_price <= cost[start] + slack], start)
    found, start = [], 0
    while start < last:
        end = following[start]
        found.append((int(cuts[start]), int(cuts[end]) - 1, int(before[end] - before[start])))
        start = end
    return found


def _split_movies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(movie, *period) for movie, days, counts in zip(frame["movie_id"], frame["days"], frame["counts"]) for period in steady_periods(np.asarray(days, np.int64), np.asarray(counts, np.int64))]
        yield pd.DataFrame(rows, columns=["movie_id", "first_day", "last_day", "n_rows"])


def rating_bursts(ratings: DataFrame) -> DataFrame:
    """Per movie and period: movie_id, period_start, period_end, n_rows, rows_per_day.

    Rows without a time are left out; repeated rows count.  Days are UTC days.
    Rows are counted by movie and day first, so what one task holds of a movie
    grows with the days since its first rating, not with its ratings.
    """
    timed = ratings.where(F.col("rated_at").isNotNull() & F.col("movie_id").isNotNull())
    daily = timed.groupBy("movie_id", F.unix_date(utc_day("rated_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    movies = daily.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("daily"))
    periods = movies.select("movie_id", F.col("daily.day").alias("days"), F.col("daily.n").alias("counts")).mapInPandas(_split_movies, PERIODS)
    return periods.select(
        "movie_id",
        F.date_from_unix_date("first_day").alias("period_start"),
        F.date_from_unix_date("last_day").alias("period_end"),
        "n_rows",
        (F.col("n_rows") / (F.col("last_day") - F.col("first_day") + 1)).alias("rows_per_day"),
    )


def run_rating_bursts(spark: SparkSession, table_dir: str) -> DataFrame:
    return rating_bursts(*read_tables(spark, table_dir, "ratings"))
