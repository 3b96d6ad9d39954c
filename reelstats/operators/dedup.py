"""Keep one deterministic row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per ``key``, keeping the greatest tuple of ``attributes``.

    Tuples compare field by field in order (strings in binary order, numbers
    numerically) with NULL below any value, so exact repeats collapse and
    conflicting rows resolve the same way on every run.  This is a grouped
    ``max`` over a struct, which aggregates partially before the shuffle.
    """
    kept = F.max(F.struct(*[F.col(a) for a in attributes])).alias("_kept")
    return df.groupBy(key).agg(kept).select(key, *[F.col("_kept." + a).alias(a) for a in attributes])


def kept_movies(movies: DataFrame) -> DataFrame:
    """Movies with one row per movie_id: the greatest (title, genres) pair."""
    return one_row_per_key(movies, "movie_id", ["title", "genres"])


def kept_users(users: DataFrame) -> DataFrame:
    """Users with one row per user_id: the greatest (gender, age) pair."""
    return one_row_per_key(users, "user_id", ["gender", "age"])


def versions_per_key(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Per key: the number of rows and of distinct attribute tuples (NULL equals NULL)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(a) for a in attributes])).alias("n_versions"),
    )
