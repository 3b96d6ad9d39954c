"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """Number of tasks that keeps each at about ``ROWS_PER_TASK`` rows of ``df``, and all cores busy."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salts: int = 16,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join where a hot key on the ``big`` side is spread over ``salts`` tasks.

    Each ``big`` row gets a salt from a hash of its ``spread_by`` columns
    (deterministic, so a retried task sees the same salt); each ``small`` row is
    repeated once per salt.  A key holding a third of ``big`` is then processed
    by ``salts`` tasks instead of one, at the cost of ``salts`` copies of the
    small side, which must be the dimension (for example one row per movie and
    genre).  The sides are merged: Spark's size estimate leaves out the copies,
    so left alone it would collect and broadcast all of them.  ``tasks`` fixes
    their number, for inputs whose tasks would otherwise grow with them.
    """
    salted_big = big.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)).cast("int"))
    salted_small = small.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if tasks:
        salted_big, salted_small = (side.repartition(tasks, *keys, SALT) for side in (salted_big, salted_small))
    return salted_big.join(salted_small.hint("merge"), [*keys, SALT], how).drop(SALT)

