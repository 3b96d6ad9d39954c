"""Curated tables built from raw deliveries: ratings with their movie and rater, and the refreshed movie catalog."""

from __future__ import annotations

import posixpath
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import age_band, split_tags
from reelstats.operators import kept_movies, salted_join
from reelstats.plans.ingest import LINE_KEY, LOAD_MOVIES_SQL, LOAD_USERS_SQL, load_movies, load_users, quarantine_bad_lines
from reelstats.plans.sql_parts import DECIMAL_SQL_PATTERN, KEPT_MOVIES, LINE_FIELDS
from reelstats.sources import RATING_LAYOUT, parse_lines, read_tables, work_dir


def unix_time(text: Column) -> Column:
    """A field of 1 to 10 digits as seconds since 1970 in UTC; NULL for anything else."""
    return F.when(text.rlike("^[0-9]{1,10}\\z"), F.timestamp_seconds(text.try_cast("bigint")))


TIMED_RATING_LAYOUT = replace(RATING_LAYOUT, columns=(*RATING_LAYOUT.columns, ("rated_at", 3, unix_time)))


def enriched_ratings(movie_lines: DataFrame, user_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """One row per loaded rating line, with title and genre list of its movie and gender and age band of its rater.

    A rating of an unknown movie or by an unknown user stays, with NULL there.
    """
    ratings = parse_lines(rating_lines, TIMED_RATING_LAYOUT, keep=LINE_KEY)
    movies = load_movies(movie_lines).withColumn("genres", split_tags("genres"))
    users = load_users(user_lines).select("user_id", "gender", age_band("age").alias("age_band"))
    with_movie = salted_join(ratings, movies, ["movie_id"], ["user_id"], how="left")
    joined = salted_join(with_movie, users, ["user_id"], ["movie_id"], how="left")
    return joined.select(*LINE_KEY, "user_id", "movie_id", "rating", "rated_at", "title", "genres", "gender", "age_band")


def enriched_ratings_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the three line tables in ``input_dir``; write ``ratings`` and ``rejected`` under ``output_dir``.

    Earlier output there is replaced.  Returns the ratings as stored.
    """
    lines = read_tables(spark, input_dir, "movie_lines", "user_lines", "rating_lines")
    stored = posixpath.join(output_dir, "ratings")
    enriched_ratings(*lines).write.mode("overwrite").parquet(stored)
    quarantine_bad_lines(*lines).write.mode("overwrite").parquet(posixpath.join(output_dir, "rejected"))
    return spark.read.parquet(stored)


def refresh_catalog(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered movies into the stored ones: movie_id, title, genres and change.

    Both sides have one row per movie_id.  A delivered movie takes the delivered
    values, NULL included.  ``change`` is new, changed, same, or missing for a
    stored movie that was not delivered.
    """
    old, new = (side.select("movie_id", F.struct("title", "genres").alias(name)) for side, name in ((stored, "old"), (delivered, "new")))
    equal = F.col("old.title").eqNullSafe(F.col("new.title")) & F.col("old.genres").eqNullSafe(F.col("new.genres"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing").when(equal, "same").otherwise("changed")
    merged = old.join(new, "movie_id", "full_outer").select("movie_id", F.coalesce("new", "old").alias("kept"), change.alias("change"))
    return merged.select("movie_id", "kept.title", "kept.genres", "change")


def catalog_refresh_job(spark: SparkSession, movies: DataFrame, movie_lines: DataFrame, output_dir: str) -> DataFrame:
    """Store the catalog with the delivery merged into it under ``output_dir``, and return it with what changed."""
    refresh_catalog(kept_movies(movies), load_movies(movie_lines)).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def run_enriched_ratings_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return enriched_ratings_job(spark, table_dir, work_dir(spark, "enriched-ratings"))


def run_catalog_refresh_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return catalog_refresh_job(spark, *read_tables(spark, table_dir, "movies", "movie_lines"), work_dir(spark, "catalog"))


ENRICHED_RATINGS_SQL = "WITH " + LINE_FIELDS.format(t="rating_lines") + ", m AS (" + LOAD_MOVIES_SQL + "), u AS (" + LOAD_USERS_SQL + """)
SELECT r.file, r."offset", r.f[1] AS user_id, r.f[2] AS movie_id, TRY_CAST(r.f[3] AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(r.f[4], '[0-9]{1,10}') THEN make_timestamp(CAST(r.f[4] AS BIGINT) * 1000000) END AS rated_at,
       m.title,
       CASE WHEN m.genres <> '' AND rtrim(m.genres, '|') = '' THEN []::VARCHAR[]
            ELSE list_transform(string_split(rtrim(m.genres, '|'), '|'),
                                lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS genres,
       u.gender,
       CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '35-50'
            WHEN u.age IS NOT NULL THEN '50+' END AS age_band
FROM fields_rating_lines r LEFT JOIN m ON m.movie_id = r.f[2] LEFT JOIN u ON u.user_id = r.f[1]
WHERE len(r.f) >= 3 AND regexp_matches(r.f[3], """ + DECIMAL_SQL_PATTERN + ")"

CATALOG_REFRESH_SQL = "WITH " + KEPT_MOVIES + ", delivered AS (" + LOAD_MOVIES_SQL + """)
SELECT coalesce(d.movie_id, k.movie_id) AS movie_id,
       CASE WHEN d.movie_id IS NULL THEN k.title ELSE d.title END AS title,
       CASE WHEN d.movie_id IS NULL THEN k.genres ELSE d.genres END AS genres,
       CASE WHEN k.movie_id IS NULL THEN 'new' WHEN d.movie_id IS NULL THEN 'missing'
            WHEN k.title IS NOT DISTINCT FROM d.title AND k.genres IS NOT DISTINCT FROM d.genres THEN 'same'
            ELSE 'changed' END AS change
FROM kept_movies k FULL JOIN delivered d ON k.movie_id = d.movie_id"""
