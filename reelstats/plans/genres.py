"""Genre-level summaries: rating-weighted means, catalog sizes, co-occurrence, rankings.

A movie's genre list is unnested on the (small) movie table.  Per-movie or
per-(movie, segment) rating sums are joined to the tokens and rolled up, so a
rating counts once per token of its movie without any rating row being
copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import release_year, utc_month
from reelstats.operators import mean_of, positive_score, rollup_sums, salted_join, top_k_per_group
from reelstats.plans.catalog import (
    genre_members,
    genre_tokens,
    genre_weights,
    movie_sums,
    movies_with_genres,
    rated,
)
from reelstats.plans.sql_parts import GENRE_TOKENS, KEPT_MOVIES, with_ctes
from reelstats.sources import read_tables


def movie_genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per (movie_id, position) with the trimmed genre token."""
    return genre_tokens(movies)


def weighted_genre_sums(sums: DataFrame, movies: DataFrame, keys=()) -> DataFrame:
    """Roll per-movie (or per-movie-and-``keys``) sums up to genre level, once per token."""
    joined = sums.join(genre_weights(movies), "movie_id")
    return rollup_sums(joined, ["genre", *keys], weight=F.col("weight"))


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating-weighted mean and count per genre token."""
    out = weighted_genre_sums(movie_sums(ratings), movies)
    return out.select("genre", mean_of().alias("avg_rating"), "n_ratings")


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 5) -> DataFrame:
    """The ``k`` best-rated movies of each genre among movies with enough ratings.

    The row_number filter is planned with a partial group limit before the
    shuffle, so a genre holding most movies still sends only k rows per task.
    """
    stats = movie_sums(ratings).withColumn("avg_rating", mean_of())
    stats = stats.where((F.col("n_ratings") >= min_ratings) & positive_score("avg_rating"))
    titles = movies_with_genres(movies).select("movie_id", "title")
    candidates = stats.join(genre_members(movies), "movie_id").join(titles, "movie_id")
    order = [F.col("avg_rating").desc(), F.col("movie_id").asc()]
    ranked = top_k_per_group(candidates, ["genre"], order, k)
    return ranked.select("genre", "rank", "movie_id", "title", "avg_rating", "n_ratings")


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Per pair of distinct non-empty genres (a < b), how many movies list both.

    Pairs are formed within one movie's own genre set, which is a short list,
    so the pair count per movie is bounded by the square of its list length.
    """
    sets = genre_members(movies).where(F.col("genre") != "").groupBy("movie_id").agg(
        F.array_sort(F.collect_set("genre")).alias("gs")
    )
    pairs = sets.select(
        "movie_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("gs"),
                    lambda a, i: F.transform(
                        F.slice(F.col("gs"), i + 2, F.greatest(F.size("gs") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("n_movies"))


def genre_catalog_size(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre: movies carrying it, how many of them are rated, and their ratings."""
    members = genre_members(movies)
    stats = movie_sums(ratings).select("movie_id", "n_ratings")
    joined = members.join(stats, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("n_ratings").alias("n_rated"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
    )


def distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame, salts: int = 16) -> DataFrame:
    """Per genre: exact distinct raters and distinct rated movies.

    Distinct (user, movie) pairs meet the genre list on movie_id; a hot movie's
    pairs are spread over ``salts`` join partitions by a hash of the user, and
    the genre side is repeated once per salt (it is one row per movie and
    genre).  Distinct (genre, user) pairs are then counted per genre.
    """
    pairs = rated(ratings).select("user_id", "movie_id").distinct()
    joined = salted_join(pairs, genre_members(movies), ["movie_id"], ["user_id"], salts)
    users = joined.select("genre", "user_id").distinct().groupBy("genre").agg(F.count(F.lit(1)).alias("n_users"))
    rated_movies = movie_sums(ratings).select("movie_id").join(genre_members(movies), "movie_id")
    n_movies = rated_movies.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    return users.join(n_movies, "genre").select("genre", "n_users", "n_movies")


def approx_distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per genre: an HLL estimate of distinct raters.

    One HLL sketch of user ids per movie (built map-side), then the sketches
    of a genre's movies are unioned.  ``lg_k`` = 14 gives about 0.8% relative
    standard error.  The genre set itself is exact.
    """
    sketches = rated(ratings).groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    joined = sketches.join(genre_members(movies), "movie_id")
    per_genre = joined.groupBy("genre").agg(F.hll_union_agg("sk").alias("sk"))
    return per_genre.select("genre", F.hll_sketch_estimate("sk").cast("bigint").alias("n_users_est"))


def genre_year_rollup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Weighted count and mean per (genre, release year), per genre, and in total."""
    years = movies_with_genres(movies).select("movie_id", release_year("title").alias("release_year"))
    years = years.where(F.col("release_year").isNotNull())
    sums = movie_sums(ratings).join(years, "movie_id").join(genre_weights(movies), "movie_id")
    sums = sums.withColumn("w_sum", F.col("rating_sum") * F.col("weight")).withColumn(
        "w_n", F.col("n_ratings") * F.col("weight")
    )
    out = sums.rollup("genre", "release_year").agg(
        F.sum("w_sum").alias("rating_sum"), F.sum("w_n").cast("bigint").alias("n_ratings")
    )
    return out.where(F.col("n_ratings") > 0).select("genre", "release_year", "n_ratings", mean_of().alias("avg_rating"))


def genre_monthly_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Weighted count and mean per (genre, UTC month of rating time)."""
    timed = rated(ratings).where(F.col("rated_at").isNotNull()).withColumn("month", utc_month("rated_at"))
    sums = timed.groupBy("movie_id", "month").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("n_ratings")
    )
    out = weighted_genre_sums(sums, movies, keys=["month"])
    return out.select("genre", "month", "n_ratings", mean_of().alias("avg_rating"))


def run_movie_genre_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return movie_genre_tokens(*read_tables(spark, table_dir, "movies"))


def run_genre_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_rating_summary(*read_tables(spark, table_dir, "ratings", "movies"))


def run_top_movies_per_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    return top_movies_per_genre(*read_tables(spark, table_dir, "ratings", "movies"))


def run_genre_cooccurrence(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_cooccurrence(*read_tables(spark, table_dir, "movies"))


def run_genre_catalog_size(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_catalog_size(*read_tables(spark, table_dir, "movies", "ratings"))


def run_distinct_raters_per_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    return distinct_raters_per_genre(*read_tables(spark, table_dir, "ratings", "movies"))


def run_approx_distinct_raters_per_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    return approx_distinct_raters_per_genre(*read_tables(spark, table_dir, "ratings", "movies"))


def run_genre_year_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_year_rollup(*read_tables(spark, table_dir, "ratings", "movies"))


def run_genre_monthly_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    return genre_monthly_trend(*read_tables(spark, table_dir, "ratings", "movies"))


# Reference SQL (DuckDB).

_TOKENS = with_ctes(KEPT_MOVIES, GENRE_TOKENS)

MOVIE_GENRE_TOKENS_SQL = _TOKENS + """
SELECT movie_id, CAST(position AS INTEGER) AS position, genre FROM genre_tokens"""

GENRE_RATING_SUMMARY_SQL = _TOKENS + """
SELECT t.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id
WHERE r.rating IS NOT NULL GROUP BY t.genre"""

TOP_MOVIES_PER_GENRE_SQL = _TOKENS + """,
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
          FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
members AS (SELECT DISTINCT movie_id, genre FROM genre_tokens)
SELECT g.genre,
       CAST(row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, m.title, s.avg_rating, s.n_ratings
FROM stats s JOIN members g ON s.movie_id = g.movie_id JOIN kept_movies m ON s.movie_id = m.movie_id
WHERE s.n_ratings >= 5 AND s.avg_rating > 0
QUALIFY rank <= 10"""

GENRE_COOCCURRENCE_SQL = _TOKENS + """,
members AS (SELECT DISTINCT movie_id, genre FROM genre_tokens WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM members a JOIN members b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

GENRE_CATALOG_SIZE_SQL = _TOKENS + """,
members AS (SELECT DISTINCT movie_id, genre FROM genre_tokens),
stats AS (SELECT movie_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT g.genre, count(*) AS n_movies, count(s.n) AS n_rated, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_ratings
FROM members g LEFT JOIN stats s ON g.movie_id = s.movie_id GROUP BY g.genre"""

DISTINCT_RATERS_PER_GENRE_SQL = _TOKENS + """
SELECT t.genre, count(DISTINCT r.user_id) AS n_users, count(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id
WHERE r.rating IS NOT NULL GROUP BY t.genre"""

GENRE_YEAR_ROLLUP_SQL = _TOKENS + """,
years AS (
  SELECT movie_id,
         CAST(regexp_extract(regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                             '[(]([0-9]{4})[)]$', 1) AS INTEGER) AS release_year
  FROM kept_movies
  WHERE regexp_matches(regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '[(][0-9]{4}[)]$'))
SELECT t.genre, y.release_year, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id JOIN years y ON r.movie_id = y.movie_id
WHERE r.rating IS NOT NULL
GROUP BY ROLLUP (t.genre, y.release_year)"""

GENRE_MONTHLY_TREND_SQL = _TOKENS + """
SELECT t.genre, CAST(date_trunc('month', r.rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id
WHERE r.rating IS NOT NULL AND r.rated_at IS NOT NULL GROUP BY 1, 2"""
