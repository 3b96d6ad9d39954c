"""Text reports: one ``label<TAB>text`` line per row, in (section, label) order.

Rendered reports are frames of (section INT, label STRING, text STRING).  When
several movies share a label (a title), the one with the greatest movie_id
gives the line; the typed results keep every movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import fill_missing, format_mean, shortest_double
from reelstats.plans.catalog import AGE_COLUMNS
from reelstats.plans.demographics import movie_ratings_by_age, movie_ratings_by_gender
from reelstats.plans.genres import genre_rating_summary
from reelstats.plans.movies import movie_rating_summary, winner_candidates, winner_order
from reelstats.plans.sql_parts import BANDED_USERS, GENRE_TOKENS, KEPT_MOVIES, KEPT_USERS, half_up_text, with_ctes
from reelstats.sources import read_tables

# A movie line's text; anything else in the movie report is the footer.
MOVIE_ROW_PATTERN = "^Average rating: -?[0-9]+[.][0-9]{2} [(]Total ratings: [0-9]+[)]$"
FOOTER_LABEL = "RESULT"


def collapse_labels(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """One row per label: the row with the greatest movie_id gives the other columns."""
    best = F.max(F.struct("movie_id", *columns)).alias("_best")
    return df.groupBy(label).agg(best).select(label, *[F.col("_best." + c).alias(c) for c in columns])


def render_movie_rows(summary: DataFrame) -> DataFrame:
    """Section 0 of the movie report: one line per title."""
    rows = collapse_labels(summary, "title", ["avg_rating", "n_ratings"])
    text = F.concat(
        F.lit("Average rating: "), format_mean("avg_rating"), F.lit(" (Total ratings: "),
        F.col("n_ratings").cast("string"), F.lit(")"),
    )
    return rows.select(F.lit(0).alias("section"), F.col("title").alias("label"), text.alias("text"))


def render_winner(winner: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Section 1 of the movie report: the winner sentence with its unrounded mean."""
    text = F.concat(
        F.col("title"), F.lit(" is the highest rated movie with an average rating of "),
        shortest_double("avg_rating"), F.lit(f" among movies with at least {min_ratings} ratings."),
    )
    return winner.select(F.lit(1).alias("section"), F.lit(FOOTER_LABEL).alias("label"), text.alias("text"))


def render_movie_report(summary: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Movie lines plus the optional winner footer, chosen before titles collapse."""
    winner = winner_candidates(summary, min_ratings).orderBy(*winner_order()).limit(1)
    return render_movie_rows(summary).unionByName(render_winner(winner, min_ratings))


def render_genre_report(genre_summary: DataFrame) -> DataFrame:
    """One line per genre: 'Avg: M, Count: N'."""
    text = F.concat(F.lit("Avg: "), format_mean("avg_rating"), F.lit(", Count: "), F.col("n_ratings").cast("string"))
    return genre_summary.select(F.lit(0).alias("section"), F.col("genre").alias("label"), text.alias("text"))


def render_gender_report(by_gender: DataFrame) -> DataFrame:
    """One line per label: 'Male: A, Female: B' with '0.00' for a missing mean."""
    rows = collapse_labels(by_gender, "title", ["male_avg", "female_avg"])
    text = F.concat(
        F.lit("Male: "), fill_missing("male_avg", "0.00"), F.lit(", Female: "), fill_missing("female_avg", "0.00")
    )
    return rows.select(F.lit(0).alias("section"), F.col("title").alias("label"), text.alias("text"))


def render_age_report(by_age: DataFrame) -> DataFrame:
    """One line per label: '0-18: a, 18-35: b, 35-50: c, 50+: d, ' with 'NA' for a missing mean."""
    rows = collapse_labels(by_age, "title", list(AGE_COLUMNS))
    parts = []
    for band, column in zip(("0-18", "18-35", "35-50", "50+"), AGE_COLUMNS):
        parts += [F.lit(band + ": "), fill_missing(column, "NA"), F.lit(", ")]
    return rows.select(F.lit(0).alias("section"), F.col("title").alias("label"), F.concat(*parts).alias("text"))


def run_render_movie_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return render_movie_report(movie_rating_summary(*read_tables(spark, table_dir, "ratings", "movies")))


def run_render_genre_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return render_genre_report(genre_rating_summary(*read_tables(spark, table_dir, "ratings", "movies")))


def run_render_gender_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return render_gender_report(movie_ratings_by_gender(*read_tables(spark, table_dir, "ratings", "users", "movies")))


def run_render_age_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return render_age_report(movie_ratings_by_age(*read_tables(spark, table_dir, "ratings", "users", "movies")))


# Reference SQL (DuckDB).

RENDER_MOVIE_REPORT_SQL = with_ctes(KEPT_MOVIES) + """,
summary AS (
  SELECT r.movie_id, m.title, sum(r.rating) AS s, count(r.rating) AS n
  FROM ratings r JOIN kept_movies m ON r.movie_id = m.movie_id
  WHERE r.rating IS NOT NULL AND m.title IS NOT NULL AND m.title <> ''
  GROUP BY r.movie_id, m.title),
rows AS (
  SELECT title, arg_max(s, movie_id) AS s, arg_max(n, movie_id) AS n FROM summary GROUP BY title),
winner AS (
  SELECT title, s / n AS mean FROM summary WHERE n >= 5 AND s / n > 0
  ORDER BY s / n DESC, movie_id LIMIT 1)
SELECT 0 AS section, title AS label,
       'Average rating: ' || """ + half_up_text("s", "n") + """ || ' (Total ratings: ' || n || ')' AS text
FROM rows
UNION ALL
SELECT 1, 'RESULT', title || ' is the highest rated movie with an average rating of ' || CAST(mean AS VARCHAR)
       || ' among movies with at least 5 ratings.' FROM winner"""

RENDER_GENRE_REPORT_SQL = with_ctes(KEPT_MOVIES, GENRE_TOKENS) + """
SELECT 0 AS section, t.genre AS label,
       'Avg: ' || """ + half_up_text("sum(r.rating)", "count(*)") + """ || ', Count: ' || count(*) AS text
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id
WHERE r.rating IS NOT NULL GROUP BY t.genre"""

_CELL_M = half_up_text("ms", "mn")
_CELL_F = half_up_text("fs", "fn")

RENDER_GENDER_REPORT_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS) + """,
labels AS (SELECT movie_id, title FROM kept_movies WHERE genres IS NOT NULL),
g AS (
  SELECT r.movie_id,
         sum(CASE WHEN u.gender = 'M' THEN r.rating END) AS ms, count(CASE WHEN u.gender = 'M' THEN 1 END) AS mn,
         sum(CASE WHEN u.gender = 'F' THEN r.rating END) AS fs, count(CASE WHEN u.gender = 'F' THEN 1 END) AS fn
  FROM ratings r JOIN kept_users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL AND u.gender IN ('M', 'F') GROUP BY r.movie_id),
lab AS (SELECT g.*, CASE WHEN l.movie_id IS NULL THEN g.movie_id ELSE l.title END AS label FROM g LEFT JOIN labels l ON g.movie_id = l.movie_id),
one AS (SELECT * FROM lab QUALIFY row_number() OVER (PARTITION BY label ORDER BY movie_id DESC) = 1)
SELECT 0 AS section, label,
       'Male: ' || CASE WHEN mn > 0 THEN """ + _CELL_M + """ ELSE '0.00' END ||
       ', Female: ' || CASE WHEN fn > 0 THEN """ + _CELL_F + """ ELSE '0.00' END AS text
FROM one"""


def _age_cell(band: str) -> str:
    s = f"sum(CASE WHEN u.age_band = '{band}' THEN r.rating END)"
    n = f"count(CASE WHEN u.age_band = '{band}' THEN 1 END)"
    return f"CASE WHEN {n} > 0 THEN {half_up_text(s, n)} ELSE 'NA' END"


RENDER_AGE_REPORT_SQL = with_ctes(KEPT_MOVIES, KEPT_USERS, BANDED_USERS) + """,
labels AS (SELECT movie_id, title FROM kept_movies WHERE genres IS NOT NULL),
g AS (
  SELECT r.movie_id,
         '0-18: ' || """ + _age_cell("0-18") + """ || ', 18-35: ' || """ + _age_cell("18-35") + """ ||
         ', 35-50: ' || """ + _age_cell("35-50") + """ || ', 50+: ' || """ + _age_cell("50+") + """ || ', ' AS text
  FROM ratings r JOIN banded_users u ON r.user_id = u.user_id
  WHERE r.rating IS NOT NULL GROUP BY r.movie_id),
lab AS (SELECT g.*, CASE WHEN l.movie_id IS NULL THEN g.movie_id ELSE l.title END AS label FROM g LEFT JOIN labels l ON g.movie_id = l.movie_id)
SELECT 0 AS section, label, text FROM lab
QUALIFY row_number() OVER (PARTITION BY label ORDER BY movie_id DESC) = 1"""
