"""Reusable pieces of the reference SQL that states what several queries return.

The SQL targets DuckDB over views named like the tables (movies, users,
ratings, movie_lines, user_lines, rating_lines).  It is used by the tests as an
independent statement of each query's result, not by the queries themselves.
"""

# One row per movie_id: the greatest (title, genres) pair, NULL lowest.
KEPT_MOVIES = """
kept_movies AS (
  SELECT movie_id, title, genres FROM (
    SELECT movie_id, title, genres,
           row_number() OVER (PARTITION BY movie_id
                              ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)"""

# One row per user_id: the greatest (gender, age) pair, NULL lowest.
KEPT_USERS = """
kept_users AS (
  SELECT user_id, gender, age FROM (
    SELECT user_id, gender, age,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY gender DESC NULLS LAST, age DESC NULLS LAST) AS rn
    FROM users) WHERE rn = 1)"""

# Genre tokens of kept movies with non-NULL genres: movie_id, position, genre.
GENRE_TOKENS = """
genre_tokens AS (
  SELECT movie_id, position, regexp_replace(tok, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS genre
  FROM (
    SELECT movie_id,
           unnest(toks) AS tok,
           unnest(generate_series(1, len(toks))) AS position
    FROM (
      SELECT movie_id,
             CASE WHEN regexp_replace(genres, '[|]+$', '') = '' AND genres <> '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(genres, '[|]+$', ''), '|') END AS toks
      FROM kept_movies WHERE genres IS NOT NULL)))"""

# Age band of kept users with a non-NULL age.
BANDED_USERS = """
banded_users AS (
  SELECT user_id, gender, age,
         CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
              WHEN age <= 50 THEN '35-50' ELSE '50+' END AS age_band
  FROM kept_users WHERE age IS NOT NULL)"""

# Fields of each line of a line table: split at commas, trailing empty fields
# dropped, each field trimmed of U+0000..U+0020.  Format with t=<table name>.
LINE_FIELDS = """
fields_{t} AS (
  SELECT file, "offset", line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' AND line <> '' THEN []::VARCHAR[]
              ELSE list_transform(string_split(regexp_replace(line, ',+$', ''), ','),
                                  lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) END AS f
  FROM {t})"""

# SQL string literals of the decimal-number and whole-number patterns.
DECIMAL_SQL_PATTERN = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
WHOLE_SQL_PATTERN = "'^[+-]?[0-9]+$'"

# Two-decimal text of sum/count rounded half up, for half-step ratings.
def half_up_text(sum_expr: str, count_expr: str) -> str:
    """DuckDB text of ``sum / count`` with two decimals, rounded half up exactly."""
    return (
        f"printf('%.2f', floor((200 * ({sum_expr}) + ({count_expr})) / (2 * ({count_expr}))) / 100)"
    )


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given CTE definitions."""
    return "WITH " + ",".join(ctes)
