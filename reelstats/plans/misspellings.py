"""Pairs of movie titles so alike that one may be a misspelling of the other.

Two edits can spoil two of a title's five segments, so three stay whole.  Every
title is filed under each choice of three of its segments, and looked up under
the texts it holds at the places where another title's segments could have
ended up.  Only titles that meet under such a key are compared.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import read_tables

MOST_EDITS = 2
SEGMENTS = 5


def _lookups() -> list[tuple[int, int, list[int], list[int]]]:
    """All (missing characters, choice number, segments, shifts) that two edits allow.

    ``missing`` is by how much the filed title is shorter.  Text moves by one
    place with each insertion or deletion before it, so the shifts of the whole
    segments may change by no more than the edits in total.
    """
    found = []
    for missing in range(MOST_EDITS + 1):
        for number, segments in enumerate(itertools.combinations(range(SEGMENTS), SEGMENTS - MOST_EDITS)):
            for shifts in itertools.product(range(-MOST_EDITS, MOST_EDITS + 1), repeat=len(segments)):
                path = (0, *shifts, missing)
                if sum(abs(b - a) for a, b in zip(path, path[1:])) <= MOST_EDITS:
                    found.append((missing, number, list(segments), list(shifts)))
    return found


def _keys(titles: DataFrame, lookups: list[tuple], name: str) -> DataFrame:
    """(title as ``name``, key): one hash per lookup, of the filed title's length, the segments' numbers and their texts.

    Lookups whose text would stick out of the title give no row.  A segment
    without text is looked up at the shift of the one before it only, as other
    shifts give the same key.
    """
    table = json.dumps([{"missing": missing, "number": number, "segments": segments, "shifts": shifts} for missing, number, segments, shifts in lookups])
    schema = "array<struct<missing:int,number:int,segments:array<int>,shifts:array<int>>>"
    tried = titles.select("title", F.length("title").alias("own_length"), F.inline(F.from_json(F.lit(table), schema)))
    tried = tried.withColumn("length", F.col("own_length") - F.col("missing"))
    texts, fits = [], F.lit(True)
    for i in range(SEGMENTS - MOST_EDITS):
        start, end = (F.floor((F.col("segments")[i] + more) * F.col("length") / SEGMENTS).cast("int") for more in (0, 1))
        shift = F.col("shifts")[i]
        first = start + shift
        fits &= F.when(start == end, shift == (F.col("shifts")[i - 1] if i else 0)).otherwise((first >= 0) & (end + shift <= F.col("own_length")))
        texts.append(F.when(start == end, "").otherwise(F.substring("title", first + 1, end - start)))
    return tried.where(fits).select(F.col("title").alias(name), F.xxhash64("length", "number", F.array(*texts)).alias("key"))


def misspelt_titles(movies: DataFrame) -> DataFrame:
    """All pairs of different titles that 1 or 2 insertions, deletions or replacements turn into each other.

    Columns: title (the smaller in binary order), other_title, distance.
    Titles are taken as they are; null and empty ones are left out.
    """
    # A short list of titles is much work too, so it is spread over all partitions.
    partitions = int(movies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles = movies.select("title").where(F.length("title") > 0).repartition(partitions, "title").distinct()
    lookups = _lookups()
    own = [lookup for lookup in lookups if lookup[0] == 0 and not any(lookup[3])]
    filed, sought = _keys(titles, own, "filed"), _keys(titles, lookups, "sought")
    # Spark takes the hundreds of keys per title for one row, so left alone it would send them all to every executor.
    met = filed.hint("merge").join(sought, "key").where(F.col("filed") != F.col("sought"))
    compared = met.withColumn("distance", F.levenshtein("filed", "sought", MOST_EDITS)).where(F.col("distance") > 0)
    return compared.select(F.least("filed", "sought").alias("title"), F.greatest("filed", "sought").alias("other_title"), "distance").distinct()


def run_misspelt_titles(spark: SparkSession, table_dir: str) -> DataFrame:
    return misspelt_titles(*read_tables(spark, table_dir, "movies"))


MISSPELT_TITLES_SQL = """
WITH t AS (SELECT DISTINCT title FROM movies WHERE title <> ''),
c AS (SELECT title, list_transform(string_split(title, ''), lambda x: x) AS chars, length(title) AS n FROM t),
-- The SQL distance counts bytes, so each character first becomes one ASCII code by its rank among all characters of the pair.
p AS (SELECT a.title, b.title AS other_title, a.chars AS x, b.chars AS y FROM c a JOIN c b ON a.title < b.title AND abs(a.n - b.n) <= 2),
q AS (
  SELECT title, other_title, list_sort(list_distinct(list_concat(x, y))) AS letters, x, y FROM p
  WHERE levenshtein(title, other_title) <= 8)
SELECT title, other_title, CAST(distance AS INTEGER) AS distance FROM (
  SELECT title, other_title, levenshtein(
    array_to_string(list_transform(x, lambda c: chr(CAST(33 + list_position(letters, c) AS INTEGER))), ''),
    array_to_string(list_transform(y, lambda c: chr(CAST(33 + list_position(letters, c) AS INTEGER))), '')) AS distance FROM q)
WHERE distance <= 2"""
