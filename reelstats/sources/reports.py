"""Writing and reading ``label<TAB>text`` report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_report(report: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write a rendered report (section, label, text) as sorted text lines.

    Lines are ordered by section, then label.  The default save mode replaces
    earlier output at ``path``; Spark's commit protocol publishes files only
    when the job succeeds, so a stopped run leaves no report lines behind (only
    a hidden ``_temporary`` folder that the next run replaces).  A NULL label is
    written as an empty one, so every line has its tab.  With
    ``single_file`` the already aggregated report is merged into one ordered
    file.
    """
    ordered = report.orderBy("section", "label")
    if single_file:
        ordered = report.repartition(1).sortWithinPartitions("section", "label")
    ordered.select(F.concat_ws("\t", F.coalesce("label", F.lit("")), "text").alias("value")).write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str, row_pattern: str | None = None) -> DataFrame:
    """Read report lines back as (section, label, text).

    The label is everything before the first tab.  When ``row_pattern`` is
    given, lines whose text matches it are section 0 and any other line (the
    footer) is section 1; otherwise every line is section 0.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    label = F.substring_index("value", "\t", 1)
    text = F.expr("substring(value, length(substring_index(value, '\t', 1)) + 2)")
    section = F.lit(0) if row_pattern is None else F.when(text.rlike(row_pattern), 0).otherwise(1)
    return raw.select(section.cast("int").alias("section"), label.alias("label"), text.alias("text"))
