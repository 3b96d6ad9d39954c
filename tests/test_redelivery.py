"""A stream with redelivered ratings leaves each different rating once, whatever comes again and when."""

from pyspark.sql import functions as F

from reelstats.sources import read_tables
from reelstats.streaming import redelivery
from tests.compare import table_dir


def rows_of(df):
    return sorted(map(repr, df.select(*redelivery.COLUMNS).collect()))


def test_redelivered_ratings_land_once(spark, scratch_dir):
    (ratings,) = read_tables(spark, table_dir("odd"), "ratings")
    source, table, checkpoint = (f"{scratch_dir}/{name}" for name in ("source", "table", "checkpoint"))
    start = lambda: redelivery.start_deduplicated_copy(spark, f"{source}/part=*", table, checkpoint, files_per_batch=1)
    # The third delivery brings the first one again, the fourth has the rows of both others in another order.
    half = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(2))
    for part, delivered in enumerate([ratings.where(half == 0), ratings.where(half == 1), ratings.where(half == 0), ratings.orderBy("rating")]):
        delivered.write.parquet(f"{source}/part={part}")
        start().awaitTermination()
    assert rows_of(redelivery.read_deduplicated_copy(spark, table)) == rows_of(ratings.distinct())


def test_a_repeated_batch_changes_nothing(spark):
    schema = "user_id string, movie_id string, rating double, rated_at timestamp, ingested_at timestamp, ingested_month date"
    batch = spark.createDataFrame([("a", "1", None, None, None, None)] * 2 + [("a", "1", 3.0, None, None, None)], schema)
    assert redelivery.new_ratings(batch, batch.where("rating IS NULL")).collect() == batch.where("rating = 3").collect()
    assert redelivery.new_ratings(batch, batch.limit(0)).count() == 2
