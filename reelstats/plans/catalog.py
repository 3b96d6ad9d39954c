"""Shared building blocks over the movie, user and rating tables.

Scale notes that apply to every query built from these helpers:

* Ratings are aggregated before they meet the movie table, so that join has one
  row per movie on both sides.  They join the user table row by row, salted by
  movie, so a very active user is spread over tasks.
* Dimension tables are reduced to one row per id first, so joins never
  multiply ratings.  Spark broadcasts them only where it measures them as small.
* Genre lists are unnested on the movie table, never per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import AGE_BANDS, GENDERS, age_band, split_tags
from reelstats.operators import kept_movies, kept_users, rating_sums, salted_join


def rated(ratings: DataFrame) -> DataFrame:
    """Rating rows with a non-NULL rating."""
    return ratings.where(F.col("rating").isNotNull())


def movie_sums(ratings: DataFrame) -> DataFrame:
    """Per movie_id (listed or not): rating_sum and n_ratings of non-NULL ratings."""
    return rating_sums(ratings, ["movie_id"])


def pair_sums(ratings: DataFrame) -> DataFrame:
    """Per (user_id, movie_id): rating_sum and n_ratings of non-NULL ratings."""
    return rating_sums(ratings, ["user_id", "movie_id"])


def titled_movies(movies: DataFrame) -> DataFrame:
    """Kept movies with a non-NULL, non-empty title: movie_id, title."""
    kept = kept_movies(movies)
    return kept.where(F.col("title").isNotNull() & (F.col("title") != "")).select("movie_id", "title")


def movies_with_genres(movies: DataFrame) -> DataFrame:
    """Kept movies whose kept genres are non-NULL: movie_id, title, genres."""
    return kept_movies(movies).where(F.col("genres").isNotNull())


def genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, position, genre) of the kept genre lists."""
    kept = movies_with_genres(movies)
    return kept.select(
        "movie_id", F.posexplode(split_tags("genres")).alias("pos", "genre")
    ).select("movie_id", (F.col("pos") + 1).cast("int").alias("position"), "genre")


def genre_weights(movies: DataFrame) -> DataFrame:
    """Per (movie_id, genre): ``weight``, how many tokens of the list equal the genre."""
    return genre_tokens(movies).groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("weight"))


def genre_members(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs: a movie belongs to each distinct token once."""
    return genre_tokens(movies).select("movie_id", "genre").distinct()


def movie_labels(movies: DataFrame) -> DataFrame:
    """Title per movie for the demographic reports: kept movies with non-NULL genres."""
    return movies_with_genres(movies).select("movie_id", F.col("title").alias("listed_title"))


def label_movies(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``: the listed title when the movie has genres, else the movie_id.

    A left join, so movies missing from the table keep their rows.  A listed
    movie without a title keeps its NULL title.
    """
    labels = movie_labels(movies).withColumn("is_listed", F.lit(True))
    title = F.when(F.col("is_listed"), F.col("listed_title")).otherwise(F.col("movie_id"))
    return stats.join(labels, "movie_id", "left").withColumn("title", title).drop("listed_title", "is_listed")


def gendered_users(users: DataFrame) -> DataFrame:
    """Kept users whose gender is exactly one of the counted codes: user_id, gender."""
    return kept_users(users).where(F.col("gender").isin(*GENDERS)).select("user_id", "gender")


def banded_users(users: DataFrame) -> DataFrame:
    """Kept users with a non-NULL age: user_id, gender, age, age_band."""
    kept = kept_users(users).where(F.col("age").isNotNull())
    return kept.withColumn("age_band", age_band("age"))


def rated_pairs_with_segment(ratings: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """Each rating of a user in ``segments`` as a sum of one, with the user's segment.

    The join is salted by movie, so a very active user is spread over tasks.
    """
    rows = rated(ratings).select("user_id", "movie_id", F.col("rating").alias("rating_sum"), F.lit(1).cast("bigint").alias("n_ratings"))
    return salted_join(rows, segments.select("user_id", segment), ["user_id"], ["movie_id"])


def segment_pair_sums(ratings: DataFrame, segments: DataFrame, segment: str) -> DataFrame:
    """Per (movie_id, segment): rating sums over raters of that segment.

    ``segments`` has one row per user_id with the segment column.
    """
    pairs = rated_pairs_with_segment(ratings, segments, segment)
    return pairs.groupBy("movie_id", segment).agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
    )


AGE_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")
__all__ = [
    "AGE_BANDS",
    "AGE_COLUMNS",
    "banded_users",
    "gendered_users",
    "genre_members",
    "genre_tokens",
    "genre_weights",
    "label_movies",
    "movie_sums",
    "movies_with_genres",
    "pair_sums",
    "rated",
    "rated_pairs_with_segment",
    "segment_pair_sums",
    "titled_movies",
]
