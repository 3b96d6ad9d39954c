"""Data-quality views: unknown ids, conflicting dimension rows, repeats and value profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import delay_seconds, utc_month
from reelstats.operators import kept_movies, kept_users, versions_per_key
from reelstats.plans.sql_parts import KEPT_MOVIES, KEPT_USERS, with_ctes
from reelstats.sources import read_tables

LATE_AFTER_SECONDS = 24 * 3600
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "ingested_at")


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """The movie table with one row per movie_id (greatest title, genres pair)."""
    return kept_movies(movies)


def one_row_per_user(users: DataFrame) -> DataFrame:
    """The user table with one row per user_id (greatest gender, age pair)."""
    return kept_users(users)


def orphan_ratings(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Per unknown movie or user id in ratings: the number of rows naming it.

    Rows are counted per id first (map-side), then anti-joined to the ids of
    the catalogs, so only one row per id reaches the join.
    """
    by_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows"))
    by_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    movie_ids = movies.select("movie_id").distinct()
    user_ids = users.select("user_id").distinct()
    unknown_movies = by_movie.join(movie_ids, "movie_id", "left_anti").select(
        F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "n_rows"
    )
    unknown_users = by_user.join(user_ids, "user_id", "left_anti").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), "n_rows"
    )
    return unknown_movies.unionByName(unknown_users)


def conflicting_movie_ids(movies: DataFrame) -> DataFrame:
    """Movie ids listed with at least two different (title, genres) pairs."""
    return versions_per_key(movies, "movie_id", ["title", "genres"]).where(F.col("n_versions") >= 2)


def conflicting_user_ids(users: DataFrame) -> DataFrame:
    """User ids listed with at least two different (gender, age) pairs."""
    return versions_per_key(users, "user_id", ["gender", "age"]).where(F.col("n_versions") >= 2)


def shared_titles(movies: DataFrame) -> DataFrame:
    """Non-empty kept titles held by two or more movie ids, with the id a report keeps."""
    kept = kept_movies(movies).where(F.col("title").isNotNull() & (F.col("title") != ""))
    out = kept.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids"),
        F.max("movie_id").alias("kept_id"),
    )
    return out.where(F.col("n_movies") >= 2)


def repeated_rating_rows(ratings: DataFrame) -> DataFrame:
    """Groups of identical rating rows (all five columns, NULL equal to NULL) with copies."""
    out = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return out.where(F.col("n_copies") > 1)


def rating_value_profile(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL included), half-star validity and share."""
    total = ratings.select(F.count(F.lit(1))).scalar()
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    r = F.col("rating")
    valid = F.when(r.isNull(), F.lit(None).cast("boolean")).otherwise(
        (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2)
    )
    return counts.select("rating", "n_rows", valid.alias("valid"), (F.col("n_rows") / total).alias("share"))


def late_ratings(ratings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC month of rating time: rows, rows arriving over a day late, and the worst delay."""
    timed = ratings.where(F.col("rated_at").isNotNull())
    delay = delay_seconds("ingested_at", "rated_at")
    out = timed.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay > late_after_seconds, 1)).alias("n_late"),
        F.max(delay / 86400.0).alias("max_delay_days"),
    )
    return out.select("month", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_delay_days")


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Per (user, movie): the newest row by rated_at, then ingested_at, then rating."""
    newest = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_cur")
    out = ratings.groupBy("user_id", "movie_id").agg(newest, F.count(F.lit(1)).alias("n_versions"))
    return out.select(
        "user_id", "movie_id", "_cur.rating", "_cur.rated_at", "_cur.ingested_at", "n_versions"
    )


def run_one_row_per_movie(spark: SparkSession, table_dir: str) -> DataFrame:
    return one_row_per_movie(*read_tables(spark, table_dir, "movies"))


def run_one_row_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    return one_row_per_user(*read_tables(spark, table_dir, "users"))


def run_orphan_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return orphan_ratings(*read_tables(spark, table_dir, "ratings", "movies", "users"))


def run_conflicting_movie_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return conflicting_movie_ids(*read_tables(spark, table_dir, "movies"))


def run_conflicting_user_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    return conflicting_user_ids(*read_tables(spark, table_dir, "users"))


def run_shared_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    return shared_titles(*read_tables(spark, table_dir, "movies"))


def run_repeated_rating_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return repeated_rating_rows(*read_tables(spark, table_dir, "ratings"))


def run_rating_value_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return rating_value_profile(*read_tables(spark, table_dir, "ratings"))


def run_late_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return late_ratings(*read_tables(spark, table_dir, "ratings"))


def run_latest_rating_per_pair(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_rating_per_pair(*read_tables(spark, table_dir, "ratings"))


# Reference SQL (DuckDB).

ONE_ROW_PER_MOVIE_SQL = with_ctes(KEPT_MOVIES) + "\nSELECT movie_id, title, genres FROM kept_movies"

ONE_ROW_PER_USER_SQL = with_ctes(KEPT_USERS) + "\nSELECT user_id, gender, age FROM kept_users"

ORPHAN_RATINGS_SQL = """
SELECT 'movie' AS kind, movie_id AS id, count(*) AS n_rows FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
UNION ALL
SELECT 'user' AS kind, user_id AS id, count(*) AS n_rows FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id"""

CONFLICTING_MOVIE_IDS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT (coalesce(title, chr(0) || 'null'), coalesce(genres, chr(0) || 'null'))) AS n_versions
FROM movies GROUP BY movie_id HAVING n_versions >= 2"""

CONFLICTING_USER_IDS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT (coalesce(gender, chr(0) || 'null'), coalesce(CAST(age AS VARCHAR), chr(0) || 'null'))) AS n_versions
FROM users GROUP BY user_id HAVING n_versions >= 2"""

SHARED_TITLES_SQL = with_ctes(KEPT_MOVIES) + """
SELECT title, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids, max(movie_id) AS kept_id
FROM kept_movies WHERE title IS NOT NULL AND title <> '' GROUP BY title HAVING count(*) >= 2"""

REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) > 1"""

RATING_VALUE_PROFILE_SQL = """
SELECT rating, count(*) AS n_rows,
       CASE WHEN rating IS NULL THEN NULL ELSE rating >= 0.5 AND rating <= 5.0 AND floor(rating * 2) = rating * 2 END AS valid,
       count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating"""

LATE_RATINGS_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n_rows,
       count(CASE WHEN epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000 THEN 1 END) AS n_late,
       count(CASE WHEN epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000 THEN 1 END) / count(*) AS late_share,
       max((epoch_us(ingested_at) - epoch_us(rated_at)) / 1e6 / 86400.0) AS max_delay_days
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, ingested_at DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM ratings) WHERE rn = 1"""
