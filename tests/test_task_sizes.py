"""Steps over all ratings get more tasks as the ratings grow, so no task grows with them."""

import pytest

from reelstats.operators import joins
from reelstats.plans import intervals, users


@pytest.mark.parametrize("query", [users.user_genre_affinity, intervals.genre_mean_intervals])
def test_genre_sums_are_dealt_out_by_number_of_ratings(spark, monkeypatch, query):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    rows = [(f"u{u}", f"m{m}", (u + m) % 9 / 2 + 0.5) for u in range(40) for m in range(11)]
    ratings = spark.createDataFrame(rows, "user_id string, movie_id string, rating double")
    movies = spark.createDataFrame([(f"m{m}", f"Film {m}", "Drama|War" if m % 2 else "War|War") for m in range(11)], "movie_id string, title string, genres string")
    found = query(ratings, movies)
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.split("\n") if "Exchange hashpartitioning(user_id" in line and ", 22)" in line]
    assert any("genre" in line for line in dealt) and any("genre" not in line for line in dealt)
    assert {r.genre: r.n_ratings for r in found.groupBy("genre").sum("n_ratings").withColumnRenamed("sum(n_ratings)", "n_ratings").collect()} == {"Drama": 200, "War": 680}
