"""Invariants that hold whatever the data: sharding, ordering and consistency between queries."""

from pyspark.sql import functions as F

from reelstats.plans import demographics, genres, movies
from reelstats.plans.catalog import genre_tokens
from reelstats.sources import read_tables
from tests.compare import assert_same_rows, table_dir


def _tables(spark):
    return read_tables(spark, table_dir("sf0.01"), "ratings", "movies")


def test_summary_does_not_depend_on_sharding_or_row_order(spark):
    ratings, movie_table = _tables(spark)
    first = ratings.where(F.xxhash64("user_id", "rated_at") % 2 == 0)
    second = ratings.where(~(F.xxhash64("user_id", "rated_at") % 2 == 0) | F.xxhash64("user_id", "rated_at").isNull())
    reshuffled = first.unionByName(second).repartition(7, "movie_id").sortWithinPartitions(F.rand(3))
    expected = movies.movie_rating_summary(ratings, movie_table).toPandas()
    assert_same_rows(movies.movie_rating_summary(reshuffled, movie_table.repartition(3)), expected, ["movie_id"])


def test_genre_counts_equal_movie_counts_times_token_counts(spark):
    ratings, movie_table = _tables(spark)
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(F.count("rating").alias("n"))
    tokens = genre_tokens(movie_table).groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    expected = per_movie.join(tokens, "movie_id").select(F.sum(F.col("n") * F.col("k"))).first()[0]
    total = genres.genre_rating_summary(ratings, movie_table).select(F.sum("n_ratings")).first()[0]
    assert total == expected


def test_winner_is_a_summary_row_and_first_of_the_top_list(spark):
    ratings, movie_table = _tables(spark)
    winner = movies.top_rated_movie(ratings, movie_table).collect()
    summary = {r["movie_id"]: r for r in movies.movie_rating_summary(ratings, movie_table).collect()}
    top = movies.top_n_movies(ratings, movie_table).orderBy("rank").collect()
    assert len(winner) == 1
    assert summary[winner[0]["movie_id"]] == winner[0]
    assert top[0]["movie_id"] == winner[0]["movie_id"]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["avg_rating"] >= b["avg_rating"] for a, b in zip(top, top[1:]))


def test_repeated_movie_rows_do_not_multiply_ratings(spark):
    ratings, movie_table = _tables(spark)
    doubled = movie_table.unionByName(movie_table)
    changed = movie_table.withColumn("title", F.concat(F.col("title"), F.lit(" (copy)")))
    expected = movies.movie_rating_summary(ratings, movie_table.unionByName(changed))
    got = movies.movie_rating_summary(ratings, doubled.unionByName(changed))
    assert_same_rows(got, expected.toPandas(), ["movie_id"])


def test_zero_padded_ids_are_distinct(spark):
    # Made-up rows: '07' and '7' must stay two movies.
    movie_table = spark.createDataFrame(
        [("7", "Seven (2000)", "Drama"), ("07", "Oh Seven (2001)", "Drama")], "movie_id string, title string, genres string"
    )
    ratings = spark.createDataFrame(
        [("u1", "7", 4.0), ("u2", "07", 2.0), ("u3", "007", 5.0)], "user_id string, movie_id string, rating double"
    )
    rows = sorted(tuple(r) for r in movies.movie_rating_summary(ratings, movie_table).collect())
    assert rows == [("07", "Oh Seven (2001)", 2.0, 1), ("7", "Seven (2000)", 4.0, 1)]


def test_empty_ratings_give_empty_results(spark):
    _, movie_table = _tables(spark)
    empty = spark.createDataFrame([], "user_id string, movie_id string, rating double")
    assert movies.movie_rating_summary(empty, movie_table).count() == 0
    assert movies.top_rated_movie(empty, movie_table).count() == 0
    assert genres.genre_rating_summary(empty, movie_table).count() == 0


def test_user_join_gives_the_same_result_with_and_without_broadcast(spark):
    folder = table_dir("odd")
    runners = [
        demographics.run_movie_ratings_by_gender,
        demographics.run_movie_ratings_by_age,
        demographics.run_gender_gap_movies,
        demographics.run_genre_by_age_band,
    ]
    broadcast = [r(spark, folder).toPandas() for r in runners]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for runner, expected in zip(runners, broadcast):
            df = runner(spark, folder)
            assert_same_rows(df, expected, list(df.columns)[:2])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
