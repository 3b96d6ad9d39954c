"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from reelstats.plans import coverage as cov
from reelstats.plans import demographics as dem
from reelstats.plans import genres as gen
from reelstats.plans import ingest as ing
from reelstats.plans import movies as mov
from reelstats.plans import quality as qual
from reelstats.plans import render as ren
from reelstats.plans import trends as tr
from reelstats.plans import users as usr
from tests.compare import assert_same_rows, duckdb_result, table_dir

CASES = [
    ("movie_rating_summary", mov.run_movie_rating_summary, mov.MOVIE_RATING_SUMMARY_SQL, ["movie_id"]),
    ("top_rated_movie", mov.run_top_rated_movie, mov.TOP_RATED_MOVIE_SQL, ["movie_id"]),
    ("top_n_movies", mov.run_top_n_movies, mov.TOP_N_MOVIES_SQL, ["rank"]),
    ("collapse_by_title", mov.run_collapse_by_title, mov.COLLAPSE_BY_TITLE_SQL, ["title"]),
    ("damped_movie_rating", mov.run_damped_movie_rating, mov.DAMPED_MOVIE_RATING_SQL, ["movie_id"]),
    ("movie_rating_histogram", mov.run_movie_rating_histogram, mov.MOVIE_RATING_HISTOGRAM_SQL, ["movie_id", "rating"]),
    ("movie_median_rating", mov.run_movie_median_rating, mov.MOVIE_MEDIAN_RATING_SQL, ["movie_id"]),
    ("user_centered_movie_scores", mov.run_user_centered_movie_scores, mov.USER_CENTERED_MOVIE_SCORES_SQL, ["movie_id"]),
    ("release_year_summary", mov.run_release_year_summary, mov.RELEASE_YEAR_SUMMARY_SQL, ["release_year"]),
    ("unrated_movies", mov.run_unrated_movies, mov.UNRATED_MOVIES_SQL, ["movie_id"]),
    ("movie_genre_tokens", gen.run_movie_genre_tokens, gen.MOVIE_GENRE_TOKENS_SQL, ["movie_id", "position"]),
    ("genre_rating_summary", gen.run_genre_rating_summary, gen.GENRE_RATING_SUMMARY_SQL, ["genre"]),
    ("top_movies_per_genre", gen.run_top_movies_per_genre, gen.TOP_MOVIES_PER_GENRE_SQL, ["genre", "rank"]),
    ("genre_cooccurrence", gen.run_genre_cooccurrence, gen.GENRE_COOCCURRENCE_SQL, ["genre_a", "genre_b"]),
    ("genre_catalog_size", gen.run_genre_catalog_size, gen.GENRE_CATALOG_SIZE_SQL, ["genre"]),
    ("distinct_raters_per_genre", gen.run_distinct_raters_per_genre, gen.DISTINCT_RATERS_PER_GENRE_SQL, ["genre"]),
    ("genre_year_rollup", gen.run_genre_year_rollup, gen.GENRE_YEAR_ROLLUP_SQL, ["genre", "release_year"]),
    ("genre_monthly_trend", gen.run_genre_monthly_trend, gen.GENRE_MONTHLY_TREND_SQL, ["genre", "month"]),
    ("user_age_bands", dem.run_user_age_bands, dem.USER_AGE_BANDS_SQL, ["user_id"]),
    ("movie_ratings_by_gender", dem.run_movie_ratings_by_gender, dem.MOVIE_RATINGS_BY_GENDER_SQL, ["movie_id"]),
    ("movie_ratings_by_age", dem.run_movie_ratings_by_age, dem.MOVIE_RATINGS_BY_AGE_SQL, ["movie_id"]),
    ("rated_by_either_gender", dem.run_rated_by_either_gender, dem.RATED_BY_EITHER_GENDER_SQL, ["movie_id"]),
    ("gender_gap_movies", dem.run_gender_gap_movies, dem.GENDER_GAP_MOVIES_SQL, ["movie_id"]),
    ("top_movie_per_age_band", dem.run_top_movie_per_age_band, dem.TOP_MOVIE_PER_AGE_BAND_SQL, ["age_band"]),
    ("demographic_cube", dem.run_demographic_cube, dem.DEMOGRAPHIC_CUBE_SQL, ["gender", "age_band"]),
    ("genre_by_gender", dem.run_genre_by_gender, dem.GENRE_BY_GENDER_SQL, ["genre", "gender"]),
    ("genre_by_age_band", dem.run_genre_by_age_band, dem.GENRE_BY_AGE_BAND_SQL, ["genre", "age_band"]),
    ("user_rating_summary", usr.run_user_rating_summary, usr.USER_RATING_SUMMARY_SQL, ["user_id"]),
    ("user_genre_affinity", usr.run_user_genre_affinity, usr.USER_GENRE_AFFINITY_SQL, ["user_id", "genre"]),
    ("user_favorite_genre", usr.run_user_favorite_genre, usr.USER_FAVORITE_GENRE_SQL, ["user_id"]),
    ("inactive_users", usr.run_inactive_users, usr.INACTIVE_USERS_SQL, ["user_id"]),
    ("user_rating_sessions", usr.run_user_rating_sessions, usr.USER_RATING_SESSIONS_SQL, ["user_id", "session_start"]),
    ("cohort_retention", usr.run_cohort_retention, usr.COHORT_RETENTION_SQL, ["cohort_month", "months_since"]),
    ("one_row_per_movie", qual.run_one_row_per_movie, qual.ONE_ROW_PER_MOVIE_SQL, ["movie_id"]),
    ("one_row_per_user", qual.run_one_row_per_user, qual.ONE_ROW_PER_USER_SQL, ["user_id"]),
    ("orphan_ratings", qual.run_orphan_ratings, qual.ORPHAN_RATINGS_SQL, ["kind", "id"]),
    ("conflicting_movie_ids", qual.run_conflicting_movie_ids, qual.CONFLICTING_MOVIE_IDS_SQL, ["movie_id"]),
    ("conflicting_user_ids", qual.run_conflicting_user_ids, qual.CONFLICTING_USER_IDS_SQL, ["user_id"]),
    ("shared_titles", qual.run_shared_titles, qual.SHARED_TITLES_SQL, ["title"]),
    ("repeated_rating_rows", qual.run_repeated_rating_rows, qual.REPEATED_RATING_ROWS_SQL,
     ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]),
    ("rating_value_profile", qual.run_rating_value_profile, qual.RATING_VALUE_PROFILE_SQL, ["rating"]),
    ("late_ratings", qual.run_late_ratings, qual.LATE_RATINGS_SQL, ["month"]),
    ("latest_rating_per_pair", qual.run_latest_rating_per_pair, qual.LATEST_RATING_PER_PAIR_SQL, ["user_id", "movie_id"]),
    ("monthly_rating_trend", tr.run_monthly_rating_trend, tr.MONTHLY_RATING_TREND_SQL, ["month"]),
    ("monthly_top_movies", tr.run_monthly_top_movies, tr.MONTHLY_TOP_MOVIES_SQL, ["month", "rank"]),
    ("movie_rating_rolling_mean", tr.run_movie_rating_rolling_mean, tr.MOVIE_RATING_ROLLING_MEAN_SQL, ["movie_id", "day"]),
    ("render_movie_report", ren.run_render_movie_report, ren.RENDER_MOVIE_REPORT_SQL, ["section", "label"]),
    ("render_genre_report", ren.run_render_genre_report, ren.RENDER_GENRE_REPORT_SQL, ["label"]),
    ("render_gender_report", ren.run_render_gender_report, ren.RENDER_GENDER_REPORT_SQL, ["label"]),
    ("render_age_report", ren.run_render_age_report, ren.RENDER_AGE_REPORT_SQL, ["label"]),
    ("load_movies", ing.run_load_movies, ing.LOAD_MOVIES_SQL, ["movie_id"]),
    ("load_users", ing.run_load_users, ing.LOAD_USERS_SQL, ["user_id"]),
    ("load_ratings", ing.run_load_ratings, ing.LOAD_RATINGS_SQL, ["file", "offset"]),
    ("quarantine_bad_lines", ing.run_quarantine_bad_lines, ing.QUARANTINE_BAD_LINES_SQL, ["file", "offset"]),
    ("line_file_summary", ing.run_line_file_summary, ing.LINE_FILE_SUMMARY_SQL, ["file"]),
    ("report_coverage", cov.run_report_coverage, cov.REPORT_COVERAGE_SQL, ["report", "fate"]),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,runner,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, runner, sql, key):
    folder = table_dir(scale)
    assert_same_rows(runner(spark, folder), duckdb_result(folder, sql), key)
