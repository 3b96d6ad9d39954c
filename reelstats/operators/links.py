"""Links between two kinds of things, stored so that values can be sent along them many times.

Iterative jobs send a value from every user to all of their movies, and back.
Joining link rows with values moves every link through a shuffle, only to move
it again when the values are summed at the other end.  Here the links of a key are kept
together in a few long rows.  These stay in place, only values come to them,
and the one shuffle of each step is the delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.iterative import cut_lineage

# Links in one stored row; a key with more has several rows, on several tasks.
LINKS_PER_ROW = 50_000


@dataclass
class StoredLinks:
    """``rows`` are (key, part, links); ``crowded`` are (key, parts) of keys with several rows."""

    key: str
    rows: DataFrame
    crowded: DataFrame

    def send(self, values: DataFrame) -> DataFrame:
        """Each link's columns with those of its key in ``values``, which has one row per key."""
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        addressed = values.join(F.broadcast(self.crowded), self.key, "left").withColumn("part", F.explode(parts)).drop("parts")
        met = self.rows.join(addressed.hint("merge"), [self.key, "part"])
        return met.select(*[c for c in values.columns if c != self.key], F.inline("links"))


def store_links(links: DataFrame, key: str, other: str, *more: str, links_per_row: int = LINKS_PER_ROW) -> StoredLinks:
    """Store links by ``key``, each with its ``other`` end and the columns ``more``.

    Links without one of the ends are left out.  Crowded keys are at most one
    in ``links_per_row`` links, so their list is small enough for every task.
    """
    whole = links.dropna(subset=[key, other])
    parts = F.ceil(F.count(F.lit(1)) / links_per_row).cast("int")
    crowded = cut_lineage(whole.groupBy(key).agg(parts.alias("parts")).where(F.col("parts") > 1))
    part = F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = whole.join(F.broadcast(crowded), key, "left").select(key, part.alias("part"), F.struct(other, *more).alias("link"))
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = dealt.repartition(partitions, key, "part").groupBy(key, "part").agg(F.collect_list("link").alias("links"))
    return StoredLinks(key, cut_lineage(rows.sortWithinPartitions(key, "part")), crowded)
