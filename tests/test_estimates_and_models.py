"""Sketches within their stated error, models against brute force and held-out accuracy."""

import math

import numpy as np
from pyspark.sql import functions as F

from reelstats.operators.ranking import global_row_number
from reelstats.plans import genres, sketches
from reelstats.sources import read_tables
from reelstats.streaming import merge
from tests.compare import assert_same_rows, duckdb_result, table_dir


def test_approx_distinct_raters_within_stated_error(spark):
    folder = table_dir("sf0.01")
    exact = {r["genre"]: r["n_users"] for r in genres.run_distinct_raters_per_genre(spark, folder).collect()}
    est = {r["genre"]: r["n_users_est"] for r in genres.run_approx_distinct_raters_per_genre(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[g] - exact[g]) / exact[g] for g in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quartiles_within_one_percent_rank(spark):
    folder = table_dir("sf0.01")
    (ratings,) = read_tables(spark, folder, "ratings")
    values = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.array_sort(F.collect_list("rating")).alias("v")
    )
    truth = {r["movie_id"]: r["v"] for r in values.collect()}
    for row in sketches.run_approx_movie_rating_quantiles(spark, folder).collect():
        v = truth[row["movie_id"]]
        n = len(v)
        assert row["n_ratings"] == n
        for q, got in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions, (row, q)
            gap = 0 if positions[0] <= target <= positions[-1] else min(abs(p - target) for p in positions)
            assert gap <= 0.01 * n, (row, q, target, positions)


def test_approx_popular_movies_bounds(spark):
    folder = table_dir("sf0.01")
    shares = duckdb_result(folder, sketches.MOVIE_SHARES_SQL)
    total = int(shares["n"].sum())
    got = {r["movie_id"]: r["est_count"] for r in sketches.run_approx_popular_movies(spark, folder).collect()}
    for row in shares.itertuples():
        if row.share >= 0.01:
            assert row.movie_id in got
        if row.share < 0.005:
            assert row.movie_id not in got
        if row.movie_id in got:
            assert abs(got[row.movie_id] - row.n) <= 0.001 * total


def test_merge_equals_one_computation_and_reapply_is_a_no_op(spark, scratch_dir):
    folder = table_dir("sf0.01")
    (ratings,) = read_tables(spark, folder, "ratings")
    root = scratch_dir + "/stats"
    out = merge.incremental_movie_stats_merge(spark, ratings, root)
    assert_same_rows(out, duckdb_result(folder, merge.INCREMENTAL_MOVIE_STATS_MERGE_SQL), ["movie_id"])
    version = merge.current_version(spark, root)
    assert version == 2
    again = merge.merge_batch(spark, root, ratings.where(F.lit(False)), "before-" + merge.SPLIT_AT)
    assert merge.current_version(spark, root) == version
    assert again.count() == out.count()


def test_global_row_number_is_dense_and_ordered(spark):
    # Made-up scores with many ties so the ranges must split on the second key.
    rows = [(f"m{i:04d}", float(i % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "movie_id string, score double")
    ranked = global_row_number(df, [F.col("score").desc(), F.col("movie_id").asc()], "r", partitions=5).toPandas()
    ranked = ranked.sort_values("r")
    assert list(ranked["r"]) == list(range(1, 501))
    expected = sorted(rows, key=lambda x: (-x[1], x[0]))
    assert list(ranked["movie_id"]) == [m for m, _ in expected]
    assert np.all(np.diff(ranked["score"].to_numpy()) <= 0)
