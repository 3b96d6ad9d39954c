"""Readers for headerless, unquoted, comma-separated files given by path.

``read_delimited`` is the generic form: a list of column names, a minimum
number of fields, and a separator.  ``read_movies``, ``read_users`` and
``read_ratings`` add the typed columns and, for movies and users, one row per
id.  A line whose number field is unreadable is dropped by default
(``on_bad="drop"``; :func:`rejected_lines` lists it); ``on_bad="fail"``
makes the job fail on the first such line instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.dedup import kept_movies, kept_users
from reelstats.sources.lines import (
    MOVIE_LAYOUT,
    RATING_LAYOUT,
    USER_LAYOUT,
    LineLayout,
    classify_lines,
    read_text_lines,
)


def _parsed(lines: DataFrame, layout: LineLayout, on_bad: str) -> DataFrame:
    classified = classify_lines(lines, layout)
    names = [name for name, _, _ in layout.columns]
    if on_bad == "fail":
        failing = F.when(
            F.col("reason") == "bad_number",
            F.raise_error(F.concat(F.lit("unreadable number in line: "), F.col("line"))),
        )
        classified = classified.withColumn("_check", failing).where(F.col("_check").isNull())
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'fail'")
    return classified.where(F.col("reason").isNull()).select("file", *names)


def read_delimited(
    spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str], min_fields: int, sep: str = ","
) -> DataFrame:
    """String columns by position from delimited text; shorter lines are skipped, extra fields ignored."""
    layout = LineLayout(min_fields=min_fields, columns=tuple((c, i, None) for i, c in enumerate(columns)), sep=sep)
    return _parsed(read_text_lines(spark, paths), layout, "drop").drop("file")


def read_movies(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Movies (movie_id, title, genres) with one row per id; genres is NULL on a 2-field line."""
    return kept_movies(_parsed(read_text_lines(spark, paths), MOVIE_LAYOUT, "drop"))


def read_users(spark: SparkSession, paths: str | Sequence[str], on_bad: str = "drop") -> DataFrame:
    """Users (user_id, gender, age) with one row per id."""
    return kept_users(_parsed(read_text_lines(spark, paths), USER_LAYOUT, on_bad))


def read_ratings(spark: SparkSession, paths: str | Sequence[str], on_bad: str = "drop") -> DataFrame:
    """Ratings (file, user_id, movie_id, rating) from any number of shards, repeats kept."""
    return _parsed(read_text_lines(spark, paths), RATING_LAYOUT, on_bad)
