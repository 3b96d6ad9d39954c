"""Storing the result of one step before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.sources.tables import work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and read it back.

    A lost executor then costs no more than one step.  What the step shuffled
    is of no use once its result is written, so Spark is asked to remove those
    files at once; otherwise they fill the disks until the driver collects
    garbage.  The session's own setting is put back afterwards.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, None)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEANUP)
        else:
            spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
