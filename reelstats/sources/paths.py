"""Small file-system checks through the session's Hadoop file system (works for HDFS, S3, local)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers of the ``v=<n>`` folders directly under ``root``."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and status.isDirectory():
            out.append(int(m.group(1)))
    return out
