"""Per-user summaries, genre preferences, activity sessions and retention cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions import months_between_starts, utc_day, utc_month
from reelstats.operators import mean_of, rollup_sums, salted_join, tasks_for
from reelstats.plans.catalog import genre_weights, rated
from reelstats.plans.sql_parts import GENRE_TOKENS, KEPT_MOVIES, with_ctes
from reelstats.sources import read_tables

SESSION_GAP_SECONDS = 30 * 60


def user_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per user_id in ratings: rows, non-NULL ratings and their mean, distinct movies, time range.

    Rows are first reduced per (user, movie), so the distinct-movie count is a
    plain count and the hot user's rows collapse map-side.
    """
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_ratings"),
        F.sum("rating").alias("rating_sum"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    out = per_pair.groupBy("user_id").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
        F.sum("rating_sum").alias("rating_sum"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("first_rated_at").alias("first_rated_at"),
        F.max("last_rated_at").alias("last_rated_at"),
    )
    return out.select(
        "user_id", "n_rows", "n_ratings", mean_of().alias("avg_rating"), "n_movies",
        "first_rated_at", "last_rated_at",
    )


def user_genre_sums(ratings: DataFrame, weights: DataFrame, tasks: int, salts: int = 16) -> DataFrame:
    """Per (user_id, genre): weighted rating sum and count.

    Ratings meet the list of their movie's genre ``weights`` on movie_id.  A movie
    rated by a large share of users would put all its ratings in one join
    partition, so they are spread over ``salts`` partitions by a hash of the user
    and the (small) genre side is repeated once per salt.  Sums are taken after their rows are
    dealt out to ``tasks``, so no task keeps sums for more than its share.
    """
    rows = rated(ratings).select("user_id", "movie_id", F.col("rating").alias("rating_sum"), F.lit(1).alias("n_ratings"))
    lists = weights.groupBy("movie_id").agg(F.collect_list(F.struct("genre", "weight")).alias("genres"))
    joined = salted_join(rows, lists, ["movie_id"], ["user_id"], salts, tasks=tasks)
    listed = joined.select("user_id", "rating_sum", "n_ratings", F.inline("genres")).repartition(tasks, "user_id", "genre")
    return rollup_sums(listed, ["user_id", "genre"], weight=F.col("weight"))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): count, mean and lift over the user's overall mean."""
    tasks = tasks_for(ratings)
    sums = user_genre_sums(ratings, genre_weights(movies), tasks).withColumn("avg_rating", mean_of())
    user_means = rated(ratings).groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    out = sums.repartition(tasks, "user_id").join(user_means.repartition(tasks, "user_id").hint("merge"), "user_id")
    return out.select(
        "user_id", "genre", "n_ratings", "avg_rating", (F.col("avg_rating") - F.col("user_mean")).alias("lift")
    )


def user_favorite_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's most-rated genre; ties to the greater mean, then the smaller genre."""
    sums = user_genre_sums(ratings, genre_weights(movies), tasks_for(ratings)).withColumn("avg_rating", mean_of())
    best = F.min(
        F.struct(
            (-F.col("n_ratings")).alias("neg_n"),
            (-F.col("avg_rating")).alias("neg_avg"),
            F.col("genre"),
            F.col("n_ratings"),
            F.col("avg_rating"),
        )
    ).alias("_best")
    return sums.groupBy("user_id").agg(best).select(
        "user_id", "_best.genre", "_best.n_ratings", "_best.avg_rating"
    )


def inactive_users(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct listed users with no ratings row at all."""
    raters = ratings.select("user_id").distinct()
    return users.select("user_id").distinct().join(raters, "user_id", "left_anti")


def user_rating_sessions(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's rating times into sessions broken by gaps over ``gap_seconds``.

    Work is split by (user, UTC day) so one very active user does not land in
    a single task.  Each day's first row learns the previous active day's last
    time from a per-user window over day summaries (at most one row per
    day), rows within a day use ``lag``, and the session a row belongs to is
    the latest session start at or before it, carried across days the same
    way.
    """
    rows = ratings.where(F.col("rated_at").isNotNull()).select(
        "user_id", "movie_id", "rated_at", utc_day("rated_at").alias("day")
    )
    t = F.unix_micros(F.col("rated_at"))
    gap_micros = gap_seconds * 1_000_000

    days = rows.groupBy("user_id", "day").agg(F.max("rated_at").alias("day_last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))

    within = Window.partitionBy("user_id", "day").orderBy("rated_at")
    rows = rows.join(days.select("user_id", "day", "prev_day_last"), ["user_id", "day"])
    prev = F.coalesce(F.lag("rated_at").over(within), F.col("prev_day_last"))
    rows = rows.withColumn("is_start", prev.isNull() | ((t - F.unix_micros(prev)) > gap_micros))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start_in_day", F.max(F.when(F.col("is_start"), F.col("rated_at"))).over(running))

    day_starts = rows.groupBy("user_id", "day").agg(F.max("start_in_day").alias("last_start"))
    carried = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_starts = day_starts.withColumn("carried_start", F.last("last_start", ignorenulls=True).over(carried))
    rows = rows.join(day_starts.select("user_id", "day", "carried_start"), ["user_id", "day"])
    rows = rows.withColumn("session_start", F.coalesce(F.col("start_in_day"), F.col("carried_start")))

    return rows.groupBy("user_id", "session_start").agg(
        F.max("rated_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
    ).select("user_id", "session_start", "session_end", "n_rows", "n_movies")


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """Users by the month of their first rating and how many are active in each later month."""
    active = ratings.where(F.col("rated_at").isNotNull()).select(
        "user_id", utc_month("rated_at").alias("month")
    ).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id").withColumn(
        "months_since", months_between_starts("month", "cohort_month")
    )
    counts = joined.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "n_active", "cohort_size")


def run_user_rating_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_rating_summary(*read_tables(spark, table_dir, "ratings"))


def run_user_genre_affinity(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_genre_affinity(*read_tables(spark, table_dir, "ratings", "movies"))


def run_user_favorite_genre(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_favorite_genre(*read_tables(spark, table_dir, "ratings", "movies"))


def run_inactive_users(spark: SparkSession, table_dir: str) -> DataFrame:
    return inactive_users(*read_tables(spark, table_dir, "users", "ratings"))


def run_user_rating_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    return user_rating_sessions(*read_tables(spark, table_dir, "ratings"))


def run_cohort_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    return cohort_retention(*read_tables(spark, table_dir, "ratings"))


# Reference SQL (DuckDB).

USER_RATING_SUMMARY_SQL = """
SELECT user_id, count(*) AS n_rows, count(rating) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS n_movies, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id"""

_USER_GENRE = with_ctes(KEPT_MOVIES, GENRE_TOKENS) + """,
ug AS (
  SELECT r.user_id, t.genre, count(*) AS n_ratings, avg(r.rating) AS avg_rating
  FROM ratings r JOIN genre_tokens t ON r.movie_id = t.movie_id
  WHERE r.rating IS NOT NULL GROUP BY r.user_id, t.genre)"""

USER_GENRE_AFFINITY_SQL = _USER_GENRE + """,
um AS (SELECT user_id, avg(rating) AS mu FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT ug.user_id, ug.genre, ug.n_ratings, ug.avg_rating, ug.avg_rating - um.mu AS lift
FROM ug JOIN um ON ug.user_id = um.user_id"""

USER_FAVORITE_GENRE_SQL = _USER_GENRE + """
SELECT user_id, genre, n_ratings, avg_rating FROM ug
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, avg_rating DESC, genre) = 1"""

INACTIVE_USERS_SQL = """
SELECT DISTINCT user_id FROM users WHERE user_id NOT IN (SELECT user_id FROM ratings)"""

USER_RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, rated_at,
                  lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS prev
           FROM ratings WHERE rated_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(rated_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS sid
      FROM r)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS n_rows,
       count(DISTINCT movie_id) AS n_movies
FROM s GROUP BY user_id, sid"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       count(*) AS n_active, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN c ON a.user_id = c.user_id JOIN sz ON c.cohort_month = sz.cohort_month
GROUP BY 1, 2"""
