"""The movie catalog from files in which quoted titles may hold commas and line breaks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import kept_movies
from reelstats.operators.iterative import cut_lineage
from reelstats.sources import read_tables, work_dir
from reelstats.sources.quoted import parse_quoted, quoted_records, read_placed_lines

LEAST_FIELDS = 2


def write_quoted_catalog(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``catalog`` and ``rejected`` under ``output_dir`` from lines of (file, place, line); return the catalog as stored.

    The catalog has movie_id, title and genres (null if absent), one row per
    movie_id: the greatest (title, genres) pair.  Records with fewer than two
    fields are rejected.  Earlier output is replaced.
    """
    records = cut_lineage(parse_quoted(quoted_records(lines)))
    loaded = records.where(F.size("fields") >= LEAST_FIELDS)
    movies = loaded.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(("movie_id", "title", "genres"))])
    stored = posixpath.join(output_dir, "catalog")
    kept_movies(movies).write.mode("overwrite").parquet(stored)
    records.where(F.size("fields") < LEAST_FIELDS).select("file", "record").write.mode("overwrite").parquet(posixpath.join(output_dir, "rejected"))
    return lines.sparkSession.read.parquet(stored)


def quoted_catalog_from_text(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the text files ``movies*`` of a folder."""
    return write_quoted_catalog(read_placed_lines(spark, posixpath.join(input_dir, "movies*")), output_dir)


def quoted_catalog_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load the table ``movie_lines`` (file, offset, line) of a folder."""
    (lines,) = read_tables(spark, input_dir, "movie_lines")
    return write_quoted_catalog(lines.select("file", F.col("offset").alias("place"), "line"), output_dir)


def run_quoted_catalog_job(spark: SparkSession, table_dir: str) -> DataFrame:
    return quoted_catalog_job(spark, table_dir, work_dir(spark, "quoted-catalog"))
