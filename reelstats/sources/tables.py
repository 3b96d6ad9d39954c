"""Reading stored tables and choosing where derived data is written."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(table_dir, name + ".parquet"))


def read_tables(spark: SparkSession, table_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder, in the order named."""
    return [read_table(spark, table_dir, n) for n in names]


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for data a job derives and reads back.

    It lives under the session's checkpoint folder (shared by the cluster), or
    under the warehouse folder when no checkpoint folder is set.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(root, "reelstats-work", f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to a shared folder and return that folder.

    The session's own setting wins: an already active checkpoint folder, else
    ``spark.checkpoint.dir``.  Only when neither is set does this choose
    ``<warehouse>/reelstats-checkpoints``, the warehouse being the session's
    shared storage location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "reelstats-checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
