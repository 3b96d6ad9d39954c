"""Helpers for iterative jobs whose plans would otherwise grow every round."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from reelstats.sources.tables import ensure_checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so later rounds start from stored data.

    The checkpoint goes to the session's shared checkpoint folder (see
    :func:`ensure_checkpoint_dir`) and survives executor loss.  The frame is
    cached while the checkpoint is written, since writing it would otherwise
    compute the frame a second time; the cache is released afterwards.
    """
    ensure_checkpoint_dir(df.sparkSession)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = persisted.checkpoint(eager=True)
    persisted.unpersist()
    return stored
