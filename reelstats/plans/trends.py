"""Rating activity over calendar time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import utc_day, utc_month
from reelstats.operators import kept_movies, mean_of, top_k_per_group
from reelstats.plans.catalog import rated
from reelstats.plans.sql_parts import KEPT_MOVIES, with_ctes
from reelstats.sources import read_tables


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC month: rows, non-NULL ratings and their mean, distinct raters and movies."""
    timed = ratings.where(F.col("rated_at").isNotNull()).withColumn("month", utc_month("rated_at"))
    out = timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
    )
    return out


def monthly_top_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the ``k`` most-rated movies with their mean rating and title."""
    timed = rated(ratings).where(F.col("rated_at").isNotNull()).withColumn("month", utc_month("rated_at"))
    stats = timed.groupBy("month", "movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    ).withColumn("avg_rating", mean_of())
    ranked = top_k_per_group(stats, ["month"], [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    titles = kept_movies(movies).select("movie_id", "title")
    return ranked.join(titles, "movie_id", "left").select(
        "month", "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def movie_rating_rolling_mean(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per (movie, UTC day with a rating): count and mean over the trailing ``days`` days.

    Ratings are summed per (movie, day) first; the range window then runs over
    at most one row per day of a movie's history, whatever its volume.
    """
    timed = rated(ratings).where(F.col("rated_at").isNotNull()).withColumn("day", utc_day("rated_at"))
    daily = timed.groupBy("movie_id", "day").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")
    )
    day_no = F.unix_date(F.col("day"))
    w = Window.partitionBy("movie_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "movie_id",
        "day",
        F.sum("n_ratings").over(w).cast("bigint").alias("n_30d"),
        F.sum("rating_sum").over(w).alias("sum_30d"),
    )
    return out.select("movie_id", "day", "n_30d", (F.col("sum_30d") / F.col("n_30d")).alias("avg_30d"))


def run_monthly_rating_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return monthly_rating_trend(*read_tables(spark, table_dir, "ratings"))


def run_monthly_top_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    return monthly_top_movies(*read_tables(spark, table_dir, "ratings", "movies"))


def run_movie_rating_rolling_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_rating_rolling_mean(*read_tables(spark, table_dir, "ratings"))


# Reference SQL (DuckDB).

_MONTH = "CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE)"

MONTHLY_RATING_TREND_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

MONTHLY_TOP_MOVIES_SQL = with_ctes(KEPT_MOVIES) + f""",
s AS (SELECT {_MONTH} AS month, movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT s.month, CAST(row_number() OVER (PARTITION BY s.month ORDER BY s.n_ratings DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, s.n_ratings, s.avg_rating
FROM s LEFT JOIN kept_movies m ON s.movie_id = m.movie_id
QUALIFY rank <= 10"""

MOVIE_RATING_ROLLING_MEAN_SQL = """
WITH d AS (SELECT movie_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(rating) AS s, count(*) AS n
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT a.movie_id, a.day, sum(b.n) AS n_30d, sum(b.s) / sum(b.n) AS avg_30d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.movie_id, a.day"""
