"""Per-movie rating summaries, winners and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import release_year
from reelstats.operators import kept_movies, mean_of, positive_score, top_k
from reelstats.plans.catalog import movie_sums, pair_sums, rated, titled_movies
from reelstats.plans.sql_parts import KEPT_MOVIES, with_ctes
from reelstats.sources import read_tables

SUMMARY_COLUMNS = ("movie_id", "title", "avg_rating", "n_ratings")


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of non-NULL ratings per listed movie with a non-empty title.

    Ratings are summed per movie first (partial aggregation absorbs a movie
    holding any share of the rows), then inner-joined to the titled movies.
    """
    stats = movie_sums(ratings).join(titled_movies(movies), "movie_id")
    return stats.select("movie_id", "title", mean_of().alias("avg_rating"), "n_ratings")


def winner_candidates(summary: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Summary rows that may win: enough ratings and a positive mean."""
    return summary.where((F.col("n_ratings") >= min_ratings) & positive_score("avg_rating"))


def winner_order():
    """Greatest mean first; ties go to the smallest movie_id in binary order."""
    return [F.col("avg_rating").desc(), F.col("movie_id").asc()]


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The single highest-rated movie with at least ``min_ratings`` ratings (0 or 1 row)."""
    summary = movie_rating_summary(ratings, movies)
    return winner_candidates(summary, min_ratings).orderBy(*winner_order()).limit(1).select(*SUMMARY_COLUMNS)


def top_n_movies(ratings: DataFrame, movies: DataFrame, n: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``n`` highest-rated movies with at least ``min_ratings`` ratings, ranked from 1."""
    candidates = winner_candidates(movie_rating_summary(ratings, movies), min_ratings)
    return top_k(candidates, winner_order(), n).select("rank", *SUMMARY_COLUMNS)


def collapse_by_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per title from the movie summary: the greatest movie_id keeps its own stats.

    Ratings of other movies with the same title are not pooled; ``n_ids``
    counts the movies that share the title.
    """
    summary = movie_rating_summary(ratings, movies)
    best = F.max(F.struct("movie_id", "avg_rating", "n_ratings")).alias("_best")
    return summary.groupBy("title").agg(best, F.count(F.lit(1)).alias("n_ids")).select(
        "title", "_best.movie_id", "_best.avg_rating", "_best.n_ratings", "n_ids"
    )


def damped_movie_rating(ratings: DataFrame, movies: DataFrame, prior_weight: int = 5) -> DataFrame:
    """Movie means pulled toward the global mean by ``prior_weight`` virtual ratings.

    The global mean is a scalar subquery over all non-NULL ratings.
    """
    global_mean = rated(ratings).select(F.avg("rating")).scalar()
    summary = movie_rating_summary(ratings, movies)
    n = F.col("n_ratings")
    damped = (n * F.col("avg_rating") + F.lit(prior_weight) * global_mean) / (n + F.lit(prior_weight))
    return summary.select("movie_id", "title", "n_ratings", "avg_rating", damped.alias("damped_rating"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per (movie_id, rating value): how many rows gave exactly that value."""
    return rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def movie_median_rating(ratings: DataFrame) -> DataFrame:
    """Exact median of each movie's non-NULL ratings (mean of the two middle values when even).

    ``percentile`` keeps a value-to-count map per group, so its state is
    bounded by the number of distinct rating values, not by the group size.
    """
    return rated(ratings).groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"),
        F.percentile("rating", 0.5).alias("median_rating"),
    )


def user_centered_movie_scores(ratings: DataFrame) -> DataFrame:
    """Per movie: plain mean and mean of ratings minus each rater's own mean.

    The centred sum of a movie is sum(r) - sum over raters of count(u, m) * mean(u),
    so ratings are summed per (user, movie) before meeting the user means.
    """
    pairs = pair_sums(ratings)
    user_means = pairs.groupBy("user_id").agg(
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("user_mean")
    )
    centred = pairs.join(user_means, "user_id").groupBy("movie_id").agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.sum(F.col("rating_sum") - F.col("n_ratings") * F.col("user_mean")).alias("centred_sum"),
    )
    return centred.select(
        "movie_id",
        "n_ratings",
        (F.col("rating_sum") / F.col("n_ratings")).alias("avg_rating"),
        (F.col("centred_sum") / F.col("n_ratings")).alias("avg_centered"),
    )


def release_year_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of ratings per release year read from the title (NULL year is one row)."""
    years = kept_movies(movies).select("movie_id", release_year("title").alias("release_year"))
    stats = movie_sums(ratings).join(years, "movie_id")
    out = stats.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return out.select("release_year", "n_movies", "n_ratings", mean_of().alias("avg_rating"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Kept movies with no non-NULL rating under their exact id."""
    rated_ids = rated(ratings).select("movie_id").distinct()
    return kept_movies(movies).join(rated_ids, "movie_id", "left_anti").select("movie_id", "title")


# Runners: each reads its tables from a folder of Parquet tables.

def run_movie_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_rating_summary(*read_tables(spark, table_dir, "ratings", "movies"))


def run_top_rated_movie(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_rated_movie(*read_tables(spark, table_dir, "ratings", "movies"))


def run_top_n_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_n_movies(*read_tables(spark, table_dir, "ratings", "movies"))


def run_collapse_by_title(spark: SparkSession, table_dir: str) -> DataFrame:
    return collapse_by_title(*read_tables(spark, table_dir, "ratings", "movies"))


def run_damped_movie_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    return damped_movie_rating(*read_tables(spark, table_dir, "ratings", "movies"))


def run_movie_rating_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_rating_histogram(*read_tables(spark, table_dir, "ratings"))


def run_movie_median_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_median_rating(*read_tables(spark, table_dir, "ratings"))


def run_user_centered_movie_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_centered_movie_scores(*read_tables(spark, table_dir, "ratings"))


def run_release_year_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return release_year_summary(*read_tables(spark, table_dir, "ratings", "movies"))


def run_unrated_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return unrated_movies(*read_tables(spark, table_dir, "movies", "ratings"))


# Reference SQL (DuckDB) stating what each query returns.

_SUMMARY_BODY = """
summary AS (
  SELECT r.movie_id, m.title, avg(r.rating) AS avg_rating, count(r.rating) AS n_ratings
  FROM ratings r JOIN kept_movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL AND m.title IS NOT NULL AND m.title <> ''
  GROUP BY r.movie_id, m.title)"""

MOVIE_RATING_SUMMARY_SQL = with_ctes(KEPT_MOVIES, _SUMMARY_BODY) + """
SELECT movie_id, title, avg_rating, n_ratings FROM summary"""

TOP_RATED_MOVIE_SQL = with_ctes(KEPT_MOVIES, _SUMMARY_BODY) + """
SELECT movie_id, title, avg_rating, n_ratings FROM summary
WHERE n_ratings >= 5 AND avg_rating > 0
ORDER BY avg_rating DESC, movie_id ASC LIMIT 1"""

TOP_N_MOVIES_SQL = with_ctes(KEPT_MOVIES, _SUMMARY_BODY) + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id ASC) AS INTEGER) AS rank,
       movie_id, title, avg_rating, n_ratings
FROM summary WHERE n_ratings >= 5 AND avg_rating > 0
QUALIFY rank <= 10"""

COLLAPSE_BY_TITLE_SQL = with_ctes(KEPT_MOVIES, _SUMMARY_BODY) + """
SELECT title, arg_max(movie_id, movie_id) AS movie_id,
       arg_max(avg_rating, movie_id) AS avg_rating, arg_max(n_ratings, movie_id) AS n_ratings,
       count(*) AS n_ids
FROM summary GROUP BY title"""

DAMPED_MOVIE_RATING_SQL = with_ctes(KEPT_MOVIES, _SUMMARY_BODY) + """
SELECT movie_id, title, n_ratings, avg_rating,
       (n_ratings * avg_rating + 5 * (SELECT avg(rating) FROM ratings)) / (n_ratings + 5) AS damped_rating
FROM summary"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating"""

MOVIE_MEDIAN_RATING_SQL = """
SELECT movie_id, count(rating) AS n_ratings, median(rating) AS median_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"""

USER_CENTERED_MOVIE_SCORES_SQL = """
WITH um AS (SELECT user_id, avg(rating) AS mu FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT r.movie_id, count(*) AS n_ratings, avg(r.rating) AS avg_rating, avg(r.rating - um.mu) AS avg_centered
FROM ratings r JOIN um ON r.user_id = um.user_id
WHERE r.rating IS NOT NULL GROUP BY r.movie_id"""

RELEASE_YEAR_SUMMARY_SQL = with_ctes(KEPT_MOVIES) + """,
years AS (
  SELECT movie_id,
         CASE WHEN regexp_matches(regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[(][0-9]{4}[)]$')
              THEN CAST(regexp_extract(regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                       '[(]([0-9]{4})[)]$', 1) AS INTEGER) END AS release_year
  FROM kept_movies)
SELECT y.release_year, count(DISTINCT r.movie_id) AS n_movies, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN years y ON r.movie_id = y.movie_id
WHERE r.rating IS NOT NULL GROUP BY y.release_year"""

UNRATED_MOVIES_SQL = with_ctes(KEPT_MOVIES) + """
SELECT movie_id, title FROM kept_movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings WHERE rating IS NOT NULL)"""
