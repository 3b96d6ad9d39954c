"""Loading raw movie, user and rating lines into typed tables, with rejects kept apart.

Lines arrive as a table of (file, offset, line), one row per physical line.
Each loader classifies every line once; the typed table and the rejects are
the two sides of that classification.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import trim_edges
from reelstats.operators import kept_movies, kept_users
from reelstats.plans.sql_parts import DECIMAL_SQL_PATTERN, LINE_FIELDS, WHOLE_SQL_PATTERN
from reelstats.sources import (
    MOVIE_LAYOUT,
    RATING_LAYOUT,
    USER_LAYOUT,
    classify_lines,
    parse_lines,
    read_tables,
    rejected_lines,
    work_dir,
)

LINE_KEY = ("file", "offset")


def load_movies(movie_lines: DataFrame) -> DataFrame:
    """Typed movies, one row per movie_id (greatest title, genres pair)."""
    return kept_movies(parse_lines(movie_lines, MOVIE_LAYOUT))


def load_users(user_lines: DataFrame) -> DataFrame:
    """Typed users, one row per user_id (greatest gender, age pair); bad ages are rejected."""
    return kept_users(parse_lines(user_lines, USER_LAYOUT))


def load_ratings(rating_lines: DataFrame) -> DataFrame:
    """Typed ratings, one row per loaded line with its file and offset."""
    return parse_lines(rating_lines, RATING_LAYOUT, keep=LINE_KEY)


def quarantine_bad_lines(movie_lines: DataFrame, user_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Every line the loaders reject, unchanged, with the reason ('short' or 'bad_number')."""
    parts = [
        rejected_lines(movie_lines, MOVIE_LAYOUT),
        rejected_lines(user_lines, USER_LAYOUT),
        rejected_lines(rating_lines, RATING_LAYOUT),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("file", "offset", "line", "reason")


def line_file_summary(movie_lines: DataFrame, user_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Per input file: lines read, loaded, rejected, and blank after trimming."""
    parts = [
        classify_lines(movie_lines, MOVIE_LAYOUT),
        classify_lines(user_lines, USER_LAYOUT),
        classify_lines(rating_lines, RATING_LAYOUT),
    ]
    out = None
    for p in parts:
        p = p.select("file", "line", "reason")
        out = p if out is None else out.unionByName(p)
    return out.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_loaded"),
        F.count("reason").alias("n_rejected"),
        F.count(F.when(trim_edges("line") == "", 1)).alias("n_blank"),
    )


def ingest_lines(
    spark: SparkSession,
    movie_lines: DataFrame,
    user_lines: DataFrame,
    rating_lines: DataFrame,
    out_dir: str,
) -> dict[str, DataFrame]:
    """Write the typed movies, users and ratings and the rejected lines under ``out_dir``.

    Returns the written tables read back, keyed by name.
    """
    tables = {
        "movies": load_movies(movie_lines),
        "users": load_users(user_lines),
        "ratings": load_ratings(rating_lines),
        "rejects": quarantine_bad_lines(movie_lines, user_lines, rating_lines),
    }
    out = {}
    for name, df in tables.items():
        path = posixpath.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_load_movies(spark: SparkSession, table_dir: str) -> DataFrame:
    (lines,) = read_tables(spark, table_dir, "movie_lines")
    return _write_and_read(spark, load_movies(lines), "movies")


def run_load_users(spark: SparkSession, table_dir: str) -> DataFrame:
    (lines,) = read_tables(spark, table_dir, "user_lines")
    _write_and_read(spark, rejected_lines(lines, USER_LAYOUT), "user-rejects")
    return _write_and_read(spark, load_users(lines), "users")


def run_load_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    (lines,) = read_tables(spark, table_dir, "rating_lines")
    _write_and_read(spark, rejected_lines(lines, RATING_LAYOUT), "rating-rejects")
    return _write_and_read(spark, load_ratings(lines), "ratings")


def run_quarantine_bad_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    tables = read_tables(spark, table_dir, "movie_lines", "user_lines", "rating_lines")
    return _write_and_read(spark, quarantine_bad_lines(*tables), "rejects")


def run_line_file_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return line_file_summary(*read_tables(spark, table_dir, "movie_lines", "user_lines", "rating_lines"))


# Reference SQL (DuckDB): fields by the split rule, then the same checks.

_CLASSIFIED = "WITH " + ",".join(LINE_FIELDS.format(t=t) for t in ("movie_lines", "user_lines", "rating_lines")) + f""",
classified AS (
  SELECT file, "offset", line, CASE WHEN len(f) < 2 THEN 'short' END AS reason FROM fields_movie_lines
  UNION ALL
  SELECT file, "offset", line,
         CASE WHEN len(f) < 3 THEN 'short'
              WHEN NOT regexp_matches(f[3], {WHOLE_SQL_PATTERN}) OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'bad_number' END
  FROM fields_user_lines
  UNION ALL
  SELECT file, "offset", line,
         CASE WHEN len(f) < 3 THEN 'short' WHEN NOT regexp_matches(f[3], {DECIMAL_SQL_PATTERN}) THEN 'bad_number' END
  FROM fields_rating_lines)"""

QUARANTINE_BAD_LINES_SQL = _CLASSIFIED + """
SELECT file, "offset", line, reason FROM classified WHERE reason IS NOT NULL"""

LINE_FILE_SUMMARY_SQL = _CLASSIFIED + """
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(reason) AS n_rejected,
       count(*) FILTER (WHERE regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '') AS n_blank
FROM classified GROUP BY file"""

LOAD_MOVIES_SQL = "WITH " + LINE_FIELDS.format(t="movie_lines") + """,
parsed AS (SELECT f[1] AS movie_id, f[2] AS title, CASE WHEN len(f) >= 3 THEN f[3] END AS genres
           FROM fields_movie_lines WHERE len(f) >= 2)
SELECT movie_id, title, genres FROM parsed
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) = 1"""

LOAD_USERS_SQL = "WITH " + LINE_FIELDS.format(t="user_lines") + f""",
parsed AS (SELECT f[1] AS user_id, f[2] AS gender, TRY_CAST(f[3] AS INTEGER) AS age
           FROM fields_user_lines WHERE len(f) >= 3 AND regexp_matches(f[3], {WHOLE_SQL_PATTERN}))
SELECT user_id, gender, age FROM parsed WHERE age IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST) = 1"""

LOAD_RATINGS_SQL = "WITH " + LINE_FIELDS.format(t="rating_lines") + f"""
SELECT file, "offset", f[1] AS user_id, f[2] AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating
FROM fields_rating_lines WHERE len(f) >= 3 AND regexp_matches(f[3], {DECIMAL_SQL_PATTERN})"""
