"""Report jobs: raw text files in an input folder, a sorted text report in an output folder.

The input folder holds the delivered files by name: ``movies*`` (one movie per
line), ``users*`` and ``ratings*`` (any number of shards, read as one input).
Each job parses the lines, leaves malformed ones out without failing, writes
the report as ``label<TAB>text`` lines sorted by section and label, records
the rejected lines in ``<output>/_rejected`` (hidden from readers of the
report), and returns the report as read back from the output folder.

Rerunning a job replaces its earlier output through Spark's overwrite save
mode.  Files are committed only when a write job succeeds, so a stopped run
leaves no partial report lines; the next run replaces whatever is there.  The
whole job is one lazy plan, so it keeps no intermediate data between stages.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import GENDERS, age_band
from reelstats.operators import one_row_per_key
from reelstats.plans.demographics import age_band_means, gender_means
from reelstats.plans.genres import genre_rating_summary
from reelstats.plans.movies import movie_rating_summary
from reelstats.plans.render import (
    MOVIE_ROW_PATTERN,
    render_age_report,
    render_gender_report,
    render_genre_report,
    render_movie_report,
)
from reelstats.sources import (
    MOVIE_LAYOUT,
    MOVIE_WITH_GENRES_LAYOUT,
    RATING_LAYOUT,
    USER_GENDER_LAYOUT,
    USER_LAYOUT,
    parse_lines,
    read_report,
    read_text_lines,
    rejected_lines,
    write_report,
)

REJECTS_FOLDER = "_rejected"


def _lines(spark: SparkSession, input_dir: str, prefix: str) -> DataFrame:
    return read_text_lines(spark, posixpath.join(input_dir, prefix + "*"))


def _write_rejects(parts: list[DataFrame], output_dir: str) -> None:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.select("file", "line", "reason").write.mode("overwrite").parquet(posixpath.join(output_dir, REJECTS_FOLDER))


def _finish(spark: SparkSession, report: DataFrame, output_dir: str, rejects: list[DataFrame], row_pattern=None):
    write_report(report, output_dir)
    _write_rejects(rejects, output_dir)
    return read_report(spark, output_dir, row_pattern)


def movie_report_job(spark: SparkSession, input_dir: str, output_dir: str, min_ratings: int = 5) -> DataFrame:
    """Per titled movie: mean and count of ratings, plus the best movie with enough ratings."""
    movie_lines = _lines(spark, input_dir, "movies")
    rating_lines = _lines(spark, input_dir, "ratings")
    movies = parse_lines(movie_lines, MOVIE_LAYOUT)
    ratings = parse_lines(rating_lines, RATING_LAYOUT)
    report = render_movie_report(movie_rating_summary(ratings, movies), min_ratings)
    rejects = [rejected_lines(movie_lines, MOVIE_LAYOUT), rejected_lines(rating_lines, RATING_LAYOUT)]
    return _finish(spark, report, output_dir, rejects, MOVIE_ROW_PATTERN)


def genre_report_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Per genre token: rating-weighted mean and count (only 3-field movie lines carry genres)."""
    movie_lines = _lines(spark, input_dir, "movies")
    rating_lines = _lines(spark, input_dir, "ratings")
    movies = parse_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT)
    ratings = parse_lines(rating_lines, RATING_LAYOUT)
    report = render_genre_report(genre_rating_summary(ratings, movies))
    rejects = [rejected_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT), rejected_lines(rating_lines, RATING_LAYOUT)]
    return _finish(spark, report, output_dir, rejects)


def gender_report_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Per rated movie: mean rating by 'M' and by 'F' users (the age field is not read)."""
    movie_lines = _lines(spark, input_dir, "movies")
    user_lines = _lines(spark, input_dir, "users")
    rating_lines = _lines(spark, input_dir, "ratings")
    movies = parse_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT)
    users = one_row_per_key(parse_lines(user_lines, USER_GENDER_LAYOUT), "user_id", ["gender", "age_text"])
    genders = users.where(F.col("gender").isin(*GENDERS)).select("user_id", "gender")
    ratings = parse_lines(rating_lines, RATING_LAYOUT)
    report = render_gender_report(gender_means(ratings, genders, movies))
    rejects = [
        rejected_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT),
        rejected_lines(user_lines, USER_GENDER_LAYOUT),
        rejected_lines(rating_lines, RATING_LAYOUT),
    ]
    return _finish(spark, report, output_dir, rejects)


def age_report_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Per rated movie: mean rating in each rater age band (whole-number ages only)."""
    movie_lines = _lines(spark, input_dir, "movies")
    user_lines = _lines(spark, input_dir, "users")
    rating_lines = _lines(spark, input_dir, "ratings")
    movies = parse_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT)
    users = one_row_per_key(parse_lines(user_lines, USER_LAYOUT), "user_id", ["gender", "age"])
    bands = users.select("user_id", age_band("age").alias("age_band"))
    ratings = parse_lines(rating_lines, RATING_LAYOUT)
    report = render_age_report(age_band_means(ratings, bands, movies))
    rejects = [
        rejected_lines(movie_lines, MOVIE_WITH_GENRES_LAYOUT),
        rejected_lines(user_lines, USER_LAYOUT),
        rejected_lines(rating_lines, RATING_LAYOUT),
    ]
    return _finish(spark, report, output_dir, rejects)


def read_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rejected lines a job recorded next to its report."""
    return spark.read.parquet(posixpath.join(output_dir, REJECTS_FOLDER))
