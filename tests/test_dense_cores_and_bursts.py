"""Cores, bursts, paths, preferences and intervals against plain versions of the same definitions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.plans import bursts, cores, discovery, intervals
from reelstats.sources import read_tables
from tests.compare import table_dir

RATINGS = "user_id string, movie_id string, rating double, rated_at timestamp"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_core_numbers_equal_plain_peeling(spark, scale):
    (ratings,) = read_tables(spark, table_dir(scale), "ratings")
    partners = {}
    for r in ratings.select("user_id", "movie_id").distinct().collect():
        partners.setdefault(("user", r.user_id), set()).add(("movie", r.movie_id))
        partners.setdefault(("movie", r.movie_id), set()).add(("user", r.user_id))
    expected, left, k = {}, {node: set(own) for node, own in partners.items()}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        expected[node] = (len(partners[node]), k)
        for other in left.pop(node):
            left[other].discard(node)
    assert {(r["kind"], r["id"]): (r["n_links"], r["core"]) for r in cores.rating_core_numbers(ratings).collect()} == expected


def every_split(days, counts):
    """The best of all splits of all days, tried one by one."""
    first, n_days = days[0], days[-1] - days[0] + 1
    rows = dict(zip(days, counts))
    best = None
    for marks in itertools.product([False, True], repeat=n_days - 1):
        starts = [0, *[i + 1 for i, cut in enumerate(marks) if cut]]
        parts = [(a, b, sum(rows.get(first + d, 0) for d in range(a, b))) for a, b in zip(starts, [*starts[1:], n_days])]
        cost = sum(math.log(n_days) - (n * math.log(n / (b - a)) if n else 0) for a, b, n in parts)
        key = (round(cost, 9), len(starts), starts)
        if best is None or key < best[0]:
            best = (key, [(first + a, first + b - 1, n) for a, b, n in parts])
    return best[1]


def test_periods_equal_trying_every_split():
    draw = np.random.default_rng(1)
    for trial in range(150):
        span = int(draw.integers(1, 12))
        days = np.flatnonzero(draw.random(span) < 0.6) + 100
        if len(days):
            counts = draw.integers(1, (3, 30)[trial % 2], len(days))
            assert bursts.steady_periods(days, counts) == every_split(days.tolist(), counts.tolist())


def test_periods_cover_every_day_and_row(spark):
    (ratings,) = read_tables(spark, table_dir("odd"), "ratings")
    timed = ratings.where("rated_at IS NOT NULL")
    found = bursts.rating_bursts(ratings).toPandas().sort_values(["movie_id", "period_start"])
    counts = {r.movie_id: r["count"] for r in timed.groupBy("movie_id").count().collect()}
    assert found.groupby("movie_id")["n_rows"].sum().to_dict() == counts
    for _, own in found.groupby("movie_id"):
        assert all((b - a).days == 1 for a, b in zip(own["period_end"], own["period_start"][1:]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paths_equal_enumeration(spark, scale):
    ratings, movies = read_tables(spark, table_dir(scale), "ratings", "movies")
    users = [r.sequence for r in discovery.discoveries(ratings, movies).collect()]
    followed = {}
    for sequence in users:
        place = {genre: at for at, step in enumerate(sequence) for genre in step}
        # Up to four genres, which is longer than any path that a twentieth of these users follows.
        for length in (2, 3, 4):
            for path in itertools.combinations(sorted(place, key=place.get), length):
                if all(place[a] < place[b] for a, b in zip(path, path[1:])):
                    followed[path] = followed.get(path, 0) + 1
    expected = {path: n for path, n in followed.items() if 20 * n >= len(users) and len(path) < 4}
    found = discovery.genre_discovery_paths(ratings, movies).collect()
    assert {tuple(r.path): r.n_users for r in found if len(r.path) < 4} == expected
    assert {tuple(r.path): r.n_users for r in found if len(r.path) == 4} == {p: n for p, n in followed.items() if 20 * n >= len(users) and len(p) == 4}
    assert all(math.isclose(r.share, r.n_users / len(users)) for r in found)


def test_moments_of_genres(spark):
    ratings = spark.createDataFrame([("a", "1", 3.0, 2), ("a", "1", None, 5), ("a", "2", 3.0, 4), ("b", "2", 3.0, 1), ("b", "9", 1.0, 1), ("c", "1", 1.0, None)], "user_id string, movie_id string, rating double, at int")
    movies = spark.createDataFrame([("1", "t", "Drama|Crime|Drama"), ("2", None, "Crime|Horror")], "movie_id string, title string, genres string")
    timed = ratings.withColumn("rated_at", F.timestamp_seconds("at"))
    assert sorted(map(tuple, discovery.discoveries(timed, movies).collect())) == [("a", [["Crime", "Drama"], ["Horror"]]), ("b", [["Crime", "Horror"]])]
    assert {(*r.path, r.n_users) for r in discovery.genre_discovery_paths(timed, movies).collect()} == {("Crime", "Horror", 1), ("Drama", "Horror", 1)}


def test_intervals_equal_drawing_users(spark):
    ratings, movies = read_tables(spark, table_dir("sf0.01"), "ratings", "movies")
    found = {r.genre: r for r in intervals.genre_mean_intervals(ratings, movies).collect()}
    again = {r.genre: r for r in intervals.genre_mean_intervals(ratings.repartition(7, "rating"), movies).collect()}
    assert found == again
    joined = ratings.where("rating IS NOT NULL").join(intervals.genre_weights(movies), "movie_id")
    own = joined.groupBy("user_id", "genre").agg(F.sum(F.col("rating") * F.col("weight")).alias("total"), F.sum("weight").alias("n")).toPandas()
    n_users = ratings.select("user_id").distinct().count()
    draw = np.random.default_rng(3)
    drawn = draw.multinomial(n_users, np.full(n_users, 1 / n_users), 4000)
    for genre, rows in own.groupby("genre"):
        row = found[genre]
        assert row.n_users == len(rows) and row.low <= row.high
        if len(rows) >= 100:
            times = drawn[:, : len(rows)]
            low, high = np.quantile((times @ rows["total"].to_numpy()) / (times @ rows["n"].to_numpy()), [0.025, 0.975])
            assert abs(row.low - low) < 0.1 * (high - low) and abs(row.high - high) < 0.1 * (high - low)
