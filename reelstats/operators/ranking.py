"""Top-1 and top-k selections.

``top_k_per_group`` filters a ``row_number`` window, which Spark plans with a
partial per-partition group limit before the shuffle, so each task sends at
most k rows per group however large a group is.  ``best_per_group`` is a plain
grouped aggregate (partial min over a struct), so even a group holding a third
of all rows is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.iterative import cut_lineage


def positive_score(score: str) -> Column:
    """A score that can win: greater than zero and not NaN."""
    return (F.col(score) > 0) & ~F.isnan(F.col(score))


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with a 1-based rank column."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows overall with a rank column.

    ``orderBy().limit()`` keeps k rows per task before one small merge; the
    rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def best_per_group(
    df: DataFrame,
    groups: Sequence[str],
    score: str,
    tie_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Per group, the row with the greatest ``score``; ties go to the smallest ``tie_key``.

    Implemented as ``min(struct(-score, tie_key, ...))`` so the choice is an
    associative aggregate.
    """
    others = [c for c in columns if c not in (score, tie_key)]
    best = F.min(F.struct((-F.col(score)).alias("_neg"), F.col(tie_key), F.col(score), *[F.col(c) for c in others]))
    return df.groupBy(*groups).agg(best.alias("_best")).select(
        *groups, *[F.col("_best." + c).alias(c) for c in columns]
    )


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them through one task.

    Rows are range-partitioned on the full sort key (ties are split by the
    later sort columns), numbered within each range, and shifted by the row
    count of all earlier ranges.  Only the per-range counts (one row per
    range) are combined in a single place.  ``order`` must make a total order
    for the numbering to be deterministic.
    """
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    out = local.join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_offset"
    )
