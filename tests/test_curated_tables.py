"""Curated tables: literal rows over small made-up deliveries, and reference SQL over whole tables."""

import datetime as dt

import pytest

from reelstats.plans import curated
from tests.compare import assert_same_rows, duckdb_result, table_dir

CASES = [
    (curated.run_enriched_ratings_job, curated.ENRICHED_RATINGS_SQL, ["file", "offset"]),
    (curated.run_catalog_refresh_job, curated.CATALOG_REFRESH_SQL, ["movie_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql,key", CASES, ids=["ratings", "catalog"])
def test_matches_reference_sql(spark, scale, runner, sql, key):
    folder = table_dir(scale)
    assert_same_rows(runner(spark, folder), duckdb_result(folder, sql), key)


def test_a_second_merge_of_a_delivery_changes_nothing(spark):
    schema = "movie_id string, title string, genres string"
    stored = spark.createDataFrame([("1", "A", "x"), ("2", "B", None), ("3", None, None), ("4", "D", "x")], schema)
    delivered = spark.createDataFrame([("1", "A", None), ("2", "B", None), ("3", None, None), ("5", "E", "y")], schema)
    once = curated.refresh_catalog(stored, delivered)
    assert sorted(map(tuple, once.collect())) == [
        ("1", "A", None, "changed"), ("2", "B", None, "same"), ("3", None, None, "same"), ("4", "D", "x", "missing"), ("5", "E", "y", "new"),
    ]
    twice = curated.refresh_catalog(once, delivered)
    assert sorted(r[:3] for r in map(tuple, twice.collect())) == sorted(r[:3] for r in map(tuple, once.collect()))
    assert {r["change"] for r in twice.collect()} == {"same", "missing"}


def test_ratings_keep_every_loaded_line(spark):
    # Made-up raw lines: a rating of an unknown movie by an unknown user, a malformed one, and odd times and genre lists.
    def lines(*texts):
        return spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "file string, offset long, line string")

    movies = lines("m1,One,Drama| Crime |", "m2,Two,||", "m3,Three")
    users = lines("u1,F,18", "u2,M,51")
    ratings = lines("u1,m1,4.0, 60 ", "u2,m2,3,12345678901", "u1,m3,5", "u9,m9,1,x", "u1,m1,bad")
    got = {r["offset"]: tuple(r)[4:] for r in curated.enriched_ratings(movies, users, ratings).collect()}
    minute = dt.datetime.fromtimestamp(60)
    assert got == {
        0: (4.0, minute, "One", ["Drama", "Crime"], "F", "0-18"),
        1: (3.0, None, "Two", [], "M", "50+"),
        2: (5.0, None, "Three", None, "F", "0-18"),
        3: (1.0, None, None, None, None, None),
    }
