"""What becomes of every raw rating line in each of the four reports.

A report that leaves out lines silently can't be trusted: this summary says for
each report how many rating lines stand behind its rows and why the others do
not.  The fates of one report add up to all rating lines.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import GENDERS, split_tags
from reelstats.operators import one_row_per_key, salted_join
from reelstats.plans.sql_parts import DECIMAL_SQL_PATTERN, LINE_FIELDS, WHOLE_SQL_PATTERN
from reelstats.sources import (
    MOVIE_LAYOUT,
    MOVIE_WITH_GENRES_LAYOUT,
    RATING_LAYOUT,
    USER_GENDER_LAYOUT,
    USER_LAYOUT,
    classify_lines,
    parse_lines,
    read_tables,
)

REPORT_NAMES = ("movie", "genre", "gender", "age")


def _placed(report: str, counted: DataFrame, fate: Column, label: Column) -> DataFrame:
    """(report, fate, label, movie_id, n); a NULL fate means that the movie competes for the line of its label."""
    return counted.select(F.lit(report).alias("report"), fate.alias("fate"), label.alias("label"), "movie_id", "n")


def report_coverage(movie_lines: DataFrame, user_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Rating lines per report and fate: (report, fate, n_lines).

    The fate is the first that fits of ``malformed``, ``unknown_user``,
    ``other_gender``, ``unknown_movie``, ``no_label``, ``hidden`` (a greater
    movie id has the report line of the same label) and ``shown``.  Lines are
    counted per user and movie before they meet any other table.
    """
    classified = classify_lines(rating_lines, RATING_LAYOUT)
    pairs = classified.where(F.col("reason").isNull()).groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = pairs.groupBy("movie_id").agg(F.sum("n").alias("n"))
    # Four joins use the catalog; merging keeps as many copies of it out of every process.
    listed, with_genres = (
        one_row_per_key(parse_lines(movie_lines, layout), "movie_id", ["title", "genres"]).hint("merge") for layout in (MOVIE_LAYOUT, MOVIE_WITH_GENRES_LAYOUT)
    )

    unknown = F.when(F.col("title").isNull(), "unknown_movie")
    by_title = _placed("movie", per_movie.join(listed, "movie_id", "left"), unknown.when(F.col("title") == "", "no_label"), F.col("title"))
    genre_fate = unknown.when(F.size(split_tags("genres")) == 0, "no_label").otherwise("shown")
    by_genre = _placed("genre", per_movie.join(with_genres, "movie_id", "left"), genre_fate, F.col("title"))

    def by_segment(report: str, users: DataFrame, fate: Column) -> DataFrame:
        found = salted_join(pairs, users.withColumn("is_user", F.lit(True)), ["user_id"], ["movie_id"], how="left")
        counted = found.withColumn("fate", F.when(F.col("is_user").isNull(), "unknown_user").otherwise(fate))
        totals = counted.groupBy("movie_id", "fate").agg(F.sum("n").alias("n"))
        return _placed(report, totals.join(with_genres, "movie_id", "left"), F.col("fate"), F.coalesce("title", "movie_id"))

    genders = one_row_per_key(parse_lines(user_lines, USER_GENDER_LAYOUT), "user_id", ["gender", "age_text"])
    by_gender = by_segment("gender", genders.select("user_id", "gender"), F.when(~F.col("gender").isin(*GENDERS), "other_gender"))
    aged = one_row_per_key(parse_lines(user_lines, USER_LAYOUT), "user_id", ["gender", "age"])
    by_age = by_segment("age", aged.select("user_id"), F.lit(None).cast("string"))

    placed = functools.reduce(DataFrame.unionAll, [by_title, by_genre, by_gender, by_age])
    decided = placed.where(F.col("fate").isNotNull()).select("report", "fate", "n")
    labels = placed.where(F.col("fate").isNull()).groupBy("report", "label").agg(F.sum("n").alias("total"), F.max(F.struct("movie_id", "n"))["n"].alias("shown"))
    split = F.create_map(F.lit("shown"), F.col("shown"), F.lit("hidden"), F.col("total") - F.col("shown"))
    competing = labels.select("report", F.explode(split).alias("fate", "n"))
    malformed = classified.where(F.col("reason").isNotNull()).agg(F.count(F.lit(1)).alias("n"))
    in_all = malformed.select(F.explode(F.array(*map(F.lit, REPORT_NAMES))).alias("report"), F.lit("malformed").alias("fate"), "n")
    fates = functools.reduce(DataFrame.unionAll, [decided, competing, in_all]).where(F.col("n") > 0)
    return fates.groupBy("report", "fate").agg(F.sum("n").cast("bigint").alias("n_lines"))


def run_report_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    return report_coverage(*read_tables(spark, table_dir, "movie_lines", "user_lines", "rating_lines"))


# Reference SQL (DuckDB): one fate per rating line, then a count.
REPORT_COVERAGE_SQL = "WITH " + ",".join(LINE_FIELDS.format(t=t) for t in ("movie_lines", "user_lines", "rating_lines")) + f""",
lines AS (SELECT f[1] AS u, f[2] AS m, len(f) >= 3 AND regexp_matches(f[3], {DECIMAL_SQL_PATTERN}) AS good FROM fields_rating_lines),
titles AS (SELECT f[1] AS m, max(f[2]) AS title FROM fields_movie_lines WHERE len(f) >= 2 GROUP BY 1),
full_movies AS (SELECT f[1] AS m, f[2] AS title, f[3] AS genres FROM fields_movie_lines WHERE len(f) >= 3
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY f[2] DESC, f[3] DESC) = 1),
genders AS (SELECT f[1] AS u, f[2] AS gender FROM fields_user_lines WHERE len(f) >= 3
  QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY f[2] DESC, f[3] DESC) = 1),
ages AS (SELECT DISTINCT f[1] AS u FROM fields_user_lines
  WHERE len(f) >= 3 AND regexp_matches(f[3], {WHOLE_SQL_PATTERN}) AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
fated AS (
  SELECT 'movie' AS report, l.m, t.title AS label,
         CASE WHEN NOT good THEN 'malformed' WHEN t.m IS NULL THEN 'unknown_movie' WHEN t.title = '' THEN 'no_label' END AS fate
  FROM lines l LEFT JOIN titles t ON l.m = t.m
  UNION ALL
  SELECT 'genre', l.m, '', CASE WHEN NOT good THEN 'malformed' WHEN t.m IS NULL THEN 'unknown_movie'
         WHEN regexp_full_match(t.genres, '[|]+') THEN 'no_label' ELSE 'shown' END
  FROM lines l LEFT JOIN full_movies t ON l.m = t.m
  UNION ALL
  SELECT 'gender', l.m, coalesce(t.title, l.m), CASE WHEN NOT good THEN 'malformed' WHEN g.u IS NULL THEN 'unknown_user'
         WHEN g.gender NOT IN ('M', 'F') THEN 'other_gender' END
  FROM lines l LEFT JOIN full_movies t ON l.m = t.m LEFT JOIN genders g ON l.u = g.u
  UNION ALL
  SELECT 'age', l.m, coalesce(t.title, l.m), CASE WHEN NOT good THEN 'malformed' WHEN a.u IS NULL THEN 'unknown_user' END
  FROM lines l LEFT JOIN full_movies t ON l.m = t.m LEFT JOIN ages a ON l.u = a.u),
winners AS (SELECT report, label, max(m) AS m FROM fated WHERE fate IS NULL GROUP BY 1, 2)
SELECT f.report, coalesce(f.fate, CASE WHEN f.m < w.m THEN 'hidden' ELSE 'shown' END) AS fate, count(*) AS n_lines
FROM fated f LEFT JOIN winners w ON f.report = w.report AND f.label = w.label GROUP BY 1, 2"""
