"""Raw text files: reading them as lines and parsing lines into typed rows.

The files are comma-separated with no quoting rules and no declared schema:
columns are positions in the split line.  Each parser classifies every line as
loaded or rejected (with a reason), so the typed rows and the rejects are two
filters over one expression and never disagree.

A line table has columns ``file`` and ``line`` and usually ``offset`` (the byte
offset of the line in its file).  Tables delivered that way are parsed as they
are; folders of text files are read with :func:`read_text_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import parse_decimal, parse_whole_number, split_fields

SHORT = "short"
BAD_NUMBER = "bad_number"


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files as ``file, line``.

    Lines end at ``\\n`` only, so a trailing ``\\r`` stays in the line (field
    trimming removes it).  Globs are allowed; a glob matching folders reads the
    files inside them, so several shards form one input.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "\n").text(list(paths))
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


@dataclass(frozen=True)
class LineLayout:
    """How one kind of line maps to typed columns.

    ``columns`` are (name, position, parser) triples; ``parser`` is None for
    text, else a function from the field's text to a typed column that is NULL
    when the text is unreadable.  A line shorter than ``min_fields`` is
    rejected as short; a line whose ``checked`` columns parse to NULL is
    rejected as a bad number.
    """

    min_fields: int
    columns: tuple
    checked: tuple = ()
    sep: str = ","


MOVIE_LAYOUT = LineLayout(
    min_fields=2,
    columns=(("movie_id", 0, None), ("title", 1, None), ("genres", 2, None)),
)

# The genre report needs the genre field, so it reads only 3-field movie lines.
MOVIE_WITH_GENRES_LAYOUT = LineLayout(
    min_fields=3,
    columns=(("movie_id", 0, None), ("title", 1, None), ("genres", 2, None)),
)

USER_LAYOUT = LineLayout(
    min_fields=3,
    columns=(("user_id", 0, None), ("gender", 1, None), ("age", 2, parse_whole_number)),
    checked=("age",),
)

# Users whose age is not needed: the age field must exist but is not parsed.
USER_GENDER_LAYOUT = LineLayout(
    min_fields=3,
    columns=(("user_id", 0, None), ("gender", 1, None), ("age_text", 2, None)),
)

RATING_LAYOUT = LineLayout(
    min_fields=3,
    columns=(("user_id", 0, None), ("movie_id", 1, None), ("rating", 2, parse_decimal)),
    checked=("rating",),
)


def classify_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Every input column plus the typed columns and ``reason`` (NULL when loaded)."""
    fields = split_fields(F.col("line"), layout.sep)
    typed: list[Column] = []
    for name, pos, parser in layout.columns:
        text = F.get(F.col("_fields"), pos)
        typed.append((text if parser is None else parser(text)).alias(name))
    staged = lines.withColumn("_fields", fields)
    staged = staged.select("*", *typed)
    reason = F.when(F.size("_fields") < layout.min_fields, F.lit(SHORT))
    for name in layout.checked:
        reason = reason.when(F.col(name).isNull(), F.lit(BAD_NUMBER))
    return staged.withColumn("reason", reason).drop("_fields")


def parse_lines(lines: DataFrame, layout: LineLayout, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the loaded lines, with the ``keep`` columns of the input first."""
    names = [name for name, _, _ in layout.columns]
    return classify_lines(lines, layout).where(F.col("reason").isNull()).select(*keep, *names)


def rejected_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """The rejected lines with their input columns and ``reason``."""
    cols = [c for c in lines.columns]
    return classify_lines(lines, layout).where(F.col("reason").isNotNull()).select(*cols, "reason")
