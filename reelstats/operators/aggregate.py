"""Grouped sums, counts and means.

Means are kept as a (sum, count) pair until the last step so that partial
results can be re-aggregated at a coarser grain: a per-movie pair rolls up to a
per-genre pair exactly, which is how a rating-weighted genre mean is computed
without touching individual ratings twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_sums(df: DataFrame, keys: Sequence[str], value: str = "rating") -> DataFrame:
    """Per group: ``rating_sum`` and ``n_ratings`` over non-NULL values."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.sum(value).alias("rating_sum"),
        F.count(value).alias("n_ratings"),
    )


def rollup_sums(sums: DataFrame, keys: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Re-aggregate (rating_sum, n_ratings) pairs to a coarser grain.

    ``weight`` multiplies each pair, for example the number of times a genre
    token occurs on the movie.
    """
    w = F.lit(1) if weight is None else weight
    return sums.groupBy(*keys).agg(
        F.sum(F.col("rating_sum") * w).alias("rating_sum"),
        F.sum(F.col("n_ratings") * w).cast("bigint").alias("n_ratings"),
    )


def mean_of(sum_col: str = "rating_sum", count_col: str = "n_ratings") -> Column:
    """Unrounded mean from a (sum, count) pair; NULL when the count is 0 or NULL."""
    return F.when(F.col(count_col) > 0, F.col(sum_col) / F.col(count_col))


def with_mean(sums: DataFrame, name: str = "avg_rating") -> DataFrame:
    """Add the mean column to a (rating_sum, n_ratings) frame."""
    return sums.withColumn(name, mean_of())


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    values: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Cross-tab of means over a fixed category list from (rating_sum, n_ratings).

    One conditional aggregate per category in a single pass (one exchange);
    every column exists even when no row has that category.
    """
    aggs = []
    for value, name in zip(values, names):
        hit = F.col(category) == value
        s = F.sum(F.when(hit, F.col("rating_sum")))
        n = F.sum(F.when(hit, F.col("n_ratings")))
        aggs.append(F.when(n > 0, s / n).alias(name))
    return df.groupBy(*keys).agg(*aggs)
