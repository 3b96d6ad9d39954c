"""Ratings broken down by rater gender and age band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import AGE_BANDS, GENDERS, age_band
from reelstats.operators import best_per_group, kept_users, mean_of, pivot_means, positive_score
from reelstats.plans.catalog import (
    AGE_COLUMNS,
    banded_users,
    gendered_users,
    label_movies,
    rated_pairs_with_segment,
    segment_pair_sums,
    titled_movies,
)
from reelstats.plans.genres import weighted_genre_sums
from reelstats.plans.sql_parts import BANDED_USERS, GENRE_TOKENS, KEPT_MOVIES, KEPT_USERS, with_ctes
from reelstats.sources import read_tables


def user_age_bands(users: DataFrame) -> DataFrame:
    """Every kept user with its age and age band (NULL band for a NULL age)."""
    return kept_users(users).select("user_id", "age", age_band("age").alias("age_band"))


def gender_means(
    ratings: DataFrame, genders: DataFrame, movies: DataFrame
) -> DataFrame:
    """Per movie: male and female means, given one (user_id, gender) row per counted user."""
    pairs = rated_pairs_with_segment(ratings, genders, "gender")
    wide = pivot_means(pairs, ["movie_id"], "gender", GENDERS, ["male_avg", "female_avg"])
    return label_movies(wide, movies).select("movie_id", "title", "male_avg", "female_avg")


def age_band_means(
    ratings: DataFrame, bands: DataFrame, movies: DataFrame
) -> DataFrame:
    """Per movie: the mean in each age band, given one (user_id, age_band) row per user."""
    pairs = rated_pairs_with_segment(ratings, bands, "age_band")
    wide = pivot_means(pairs, ["movie_id"], "age_band", AGE_BANDS, AGE_COLUMNS)
    return label_movies(wide, movies).select("movie_id", "title", *AGE_COLUMNS)


def movie_ratings_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie rated by an 'M' or 'F' user: the mean rating of each gender."""
    return gender_means(ratings, gendered_users(users), movies)


def movie_ratings_by_age(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie rated by a user with a known age: the mean rating in each age band."""
    return age_band_means(ratings, banded_users(users), movies)


def rated_by_either_gender(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct movie ids with at least one non-NULL rating from an 'M' or an 'F' user.

    This is the union of the movies rated by each gender and the row set of
    the gender report.  Ratings are reduced to distinct (user, movie) pairs
    before the join, so a heavy user brings one row per movie.
    """
    pairs = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
    return pairs.join(gendered_users(users).select("user_id"), "user_id", "left_semi").select("movie_id").distinct()


def gender_gap_movies(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_each: int = 5
) -> DataFrame:
    """Movies with at least ``min_each`` ratings from each gender and the male-minus-female gap."""
    sums = rated_pairs_with_segment(ratings, gendered_users(users), "gender")
    male, female = (F.col("gender") == "M"), (F.col("gender") == "F")
    wide = sums.groupBy("movie_id").agg(
        F.coalesce(F.sum(F.when(male, F.col("n_ratings"))), F.lit(0)).cast("bigint").alias("n_male"),
        F.coalesce(F.sum(F.when(female, F.col("n_ratings"))), F.lit(0)).cast("bigint").alias("n_female"),
        F.sum(F.when(male, F.col("rating_sum"))).alias("male_sum"),
        F.sum(F.when(female, F.col("rating_sum"))).alias("female_sum"),
    )
    wide = wide.where((F.col("n_male") >= min_each) & (F.col("n_female") >= min_each))
    wide = wide.withColumn("male_avg", F.col("male_sum") / F.col("n_male")).withColumn(
        "female_avg", F.col("female_sum") / F.col("n_female")
    )
    out = label_movies(wide, movies)
    return out.select(
        "movie_id", "title", "n_male", "n_female", "male_avg", "female_avg",
        (F.col("male_avg") - F.col("female_avg")).alias("gap"),
    )


def top_movie_per_age_band(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, min_ratings: int = 5
) -> DataFrame:
    """Per age band, the titled movie with the best mean among those with enough band ratings."""
    sums = segment_pair_sums(ratings, banded_users(users), "age_band").withColumn("avg_rating", mean_of())
    sums = sums.where((F.col("n_ratings") >= min_ratings) & positive_score("avg_rating"))
    cands = sums.join(titled_movies(movies), "movie_id")
    return best_per_group(
        cands, ["age_band"], "avg_rating", "movie_id", ["movie_id", "title", "avg_rating", "n_ratings"]
    )


def demographic_cube(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Count, mean and distinct raters for all grouping sets of (gender, age band).

    Ratings are summed per user first, so each user is one row in the cube
    and distinct raters are a plain count.
    """
    per_user = ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")
    )
    segs = banded_users(users).where(F.col("gender").isin(*GENDERS)).select("user_id", "gender", "age_band")
    joined = per_user.join(segs, "user_id")
    cube = joined.cube("gender", "age_band").agg(
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return cube.select("gender", "age_band", "n_ratings", mean_of().alias("avg_rating"), "n_users")


def genre_by_gender(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating-weighted mean and count per (genre, gender)."""
    sums = segment_pair_sums(ratings, gendered_users(users), "gender")
    out = weighted_genre_sums(sums, movies, keys=["gender"])
    return out.select("genre", "gender", mean_of().alias("avg_rating"), "n_ratings")


def genre_by_age_band(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Rating-weighted mean and count per (genre, age band)."""
    sums = segment_pair_sums(ratings, banded_users(users), "age_band")
    out = weighted_genre_sums(sums, movies, keys=["age_band"])
    return out.select("genre", "age_band", mean_of().alias("avg_rating"), "n_ratings")


def run_user_age_bands(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_age_bands(*read_tables(spark, table_dir, "users"))


def run_movie_ratings_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_ratings_by_gender(*read_tables(spark, table_dir, "ratings", "users", "movies"))


def run_movie_ratings_by_age(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_ratings_by_age(*read_tables(spark, table_dir, "ratings", "users", "movies"))


def run_rated_by_either_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    return rated_by_either_gender(*read_tables(spark, table_dir, "ratings", "users"))


def run_gender_gap_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return gender_gap_movies(*read_tables(spark, table_dir, "ratings", "users", "movies"))


def run_top_movie_per_age_band(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_movie_per_age_band(*read_tables(spark, table_dir, "ratings", "users", "movies"))


def run_demographic_cube(spark: SparkSession, table_dir: str) -> DataFrame:
    return demographic_cube(*read_tables(spark, table_dir, "ratings", "users"))


def run_genre_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_by_gender(*read_tables(spark, table_dir, "ratings", "movies", "users"))


def run_genre_by_age_band(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_by_age_band(*read_tables(spark, table_dir, "ratings", "movies", "users"))


# Reference SQL (DuckDB).

_LABEL = """
labels AS (SELECT movie_id, title FROM kept_movies WHERE genres IS NOT NULL)"""

USER_AGE_BANDS_SQL = with_ctes(KEPT_USERS) + """
SELECT user_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
            WHEN age <= 50 THEN '35-50' ELSE '50+' END AS age_band
FROM kept_users"""

MOVIE_RATINGS_BY_GENDER_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, _LABEL) + """
SELECT r.movie_id, any_value(CASE WHEN l.movie_id IS NULL THEN r.movie_id ELSE l.title END) AS title,
       avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
       avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg
FROM ratings r JOIN kept_users u ON r.user_id = u.user_id LEFT JOIN labels l ON r.movie_id = l.movie_id
WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F')
GROUP BY r.movie_id"""

MOVIE_RATINGS_BY_AGE_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, BANDED_USERS, _LABEL) + """
SELECT r.movie_id, any_value(CASE WHEN l.movie_id IS NULL THEN r.movie_id ELSE l.title END) AS title,
       avg(CASE WHEN u.age_band = '0-18' THEN r.rating END) AS avg_0_18,
       avg(CASE WHEN u.age_band = '18-35' THEN r.rating END) AS avg_18_35,
       avg(CASE WHEN u.age_band = '35-50' THEN r.rating END) AS avg_35_50,
       avg(CASE WHEN u.age_band = '50+' THEN r.rating END) AS avg_50_plus
FROM ratings r JOIN banded_users u ON r.user_id = u.user_id LEFT JOIN labels l ON r.movie_id = l.movie_id
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id"""

RATED_BY_EITHER_GENDER_SQL = with_ctes(KEPT_USERS) + """
SELECT movie_id FROM ratings r JOIN kept_users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND u.gender = 'M'
UNION
SELECT movie_id FROM ratings r JOIN kept_users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND u.gender = 'F'"""

GENDER_GAP_MOVIES_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, _LABEL) + """,
g AS (
  SELECT r.movie_id,
         count(CASE WHEN u.gender = 'M' THEN 1 END) AS n_male,
         count(CASE WHEN u.gender = 'F' THEN 1 END) AS n_female,
         avg(CASE WHEN u.gender = 'M' THEN r.rating END) AS male_avg,
         avg(CASE WHEN u.gender = 'F' THEN r.rating END) AS female_avg
  FROM ratings r JOIN kept_users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F') GROUP BY r.movie_id)
SELECT g.movie_id, CASE WHEN l.movie_id IS NULL THEN g.movie_id ELSE l.title END AS title, n_male, n_female, male_avg, female_avg,
       male_avg - female_avg AS gap
FROM g LEFT JOIN labels l ON g.movie_id = l.movie_id
WHERE n_male >= 5 AND n_female >= 5"""

TOP_MOVIE_PER_AGE_BAND_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, BANDED_USERS) + """,
s AS (
  SELECT u.age_band, r.movie_id, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings r JOIN banded_users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL GROUP BY u.age_band, r.movie_id)
SELECT s.age_band, s.movie_id, m.title, s.avg_rating, s.n_ratings
FROM s JOIN kept_movies m ON s.movie_id = m.movie_id
WHERE m.title IS NOT NULL AND m.title <> '' AND s.n_ratings >= 5 AND s.avg_rating > 0
QUALIFY row_number() OVER (PARTITION BY s.age_band ORDER BY s.avg_rating DESC, s.movie_id) = 1"""

DEMOGRAPHIC_CUBE_SQL = with_ctes(KEPT_USERS, BANDED_USERS) + """
SELECT u.gender, u.age_band, count(*) AS n_ratings, avg(r.rating) AS avg_rating,
       count(DISTINCT r.user_id) AS n_users
FROM ratings r JOIN banded_users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F')
GROUP BY CUBE (u.gender, u.age_band)"""

GENRE_BY_GENDER_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, GENRE_TOKENS) + """
SELECT t.genre, u.gender, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id JOIN kept_users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F') GROUP BY t.genre, u.gender"""

GENRE_BY_AGE_BAND_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, BANDED_USERS, GENRE_TOKENS) + """
SELECT t.genre, u.age_band, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id JOIN banded_users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL GROUP BY t.genre, u.age_band"""
