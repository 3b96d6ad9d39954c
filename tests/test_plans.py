"""Physical plans stay on the JVM, never pair whole tables, and read only what they need."""

import pytest

from reelstats.plans import demographics, genres, movies, quality, render, sketches, trends, users
from tests.compare import table_dir

RUNNERS = [
    movies.run_movie_rating_summary,
    movies.run_top_rated_movie,
    movies.run_damped_movie_rating,
    genres.run_genre_rating_summary,
    genres.run_top_movies_per_genre,
    genres.run_distinct_raters_per_genre,
    demographics.run_movie_ratings_by_gender,
    demographics.run_movie_ratings_by_age,
    demographics.run_demographic_cube,
    users.run_user_genre_affinity,
    users.run_user_rating_sessions,
    quality.run_rating_value_profile,
    trends.run_movie_rating_rolling_mean,
    render.run_render_movie_report,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", RUNNERS, ids=[r.__name__ for r in RUNNERS])
def test_no_python_evaluation_or_pairing_of_tables(spark, runner):
    plan = plan_text(runner(spark, table_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = plan_text(movies.run_movie_rating_summary(spark, table_dir("sf0.001")))
    assert "ReadSchema: struct<movie_id:string,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating)" in plan


def test_aggregation_is_partial_before_the_shuffle(spark):
    plan = plan_text(movies.run_movie_rating_summary(spark, table_dir("sf0.001")))
    assert "partial_sum(rating" in plan and "partial_count(rating" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = genres.run_top_movies_per_genre(spark, table_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def final_plan(df) -> list[str]:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n")


ALL_TABLE_RUNNERS = RUNNERS + [
    movies.run_collapse_by_title,
    movies.run_movie_median_rating,
    movies.run_user_centered_movie_scores,
    movies.run_top_n_movies,
    genres.run_genre_cooccurrence,
    genres.run_genre_year_rollup,
    genres.run_approx_distinct_raters_per_genre,
    demographics.run_gender_gap_movies,
    demographics.run_top_movie_per_age_band,
    users.run_user_favorite_genre,
    users.run_cohort_retention,
    quality.run_orphan_ratings,
    quality.run_shared_titles,
    quality.run_latest_rating_per_pair,
    trends.run_monthly_rating_trend,
    trends.run_monthly_top_movies,
    sketches.run_approx_popular_movies,
    sketches.run_approx_movie_rating_quantiles,
]


@pytest.mark.parametrize("runner", ALL_TABLE_RUNNERS, ids=[r.__name__ for r in ALL_TABLE_RUNNERS])
def test_single_partition_steps_only_merge_partial_aggregates(spark, runner):
    lines = final_plan(runner(spark, table_dir("sf0.001")))
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1:i + 3])
            assert "keys=[], functions=[partial_" in below, "\n".join(lines[i:i + 3])


def test_demographic_labels_keep_a_listed_null_title(spark):
    # Made up for the test: 1 has no title, 2 an empty one, 3 no genres, 4 isn't listed.
    movies = spark.createDataFrame([("1", None, "Drama"), ("2", "", "Drama"), ("3", "Third", None)], "movie_id string, title string, genres string")
    users = spark.createDataFrame([("u", "M", 20)], "user_id string, gender string, age int")
    ratings = spark.createDataFrame([("u", m, 3.0) for m in "1234"], "user_id string, movie_id string, rating double")
    expected = {"1": None, "2": "", "3": "3", "4": "4"}
    for query in (demographics.movie_ratings_by_gender, demographics.movie_ratings_by_age):
        assert {r.movie_id: r.title for r in query(ratings, users, movies).collect()} == expected
