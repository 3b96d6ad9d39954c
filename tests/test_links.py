"""Values sent along stored links reach every partner once, however many links a key has."""

from collections import Counter

from pyspark.sql import functions as F

from reelstats.operators.links import store_links


def test_every_link_delivers_once(spark):
    # "a" has ten links and needs several rows at three links a row; links without an end deliver nothing.
    links = [("a", f"m{n}", n) for n in range(10)] + [("b", "m1", 5), ("b", "m1", 5), (None, "m1", 1), ("b", None, 1), ("c", "m2", 7)]
    stored = store_links(spark.createDataFrame(links, "user_id string, movie_id string, n int"), "user_id", "movie_id", "n", links_per_row=3)
    assert {r.user_id: r.parts for r in stored.crowded.collect()} == {"a": 4}
    assert stored.rows.where(F.col("user_id") == "a").count() > 1
    values = spark.createDataFrame([("a", 0.5), ("b", 2.0), ("d", 9.0)], "user_id string, b double")
    sent = Counter((r.movie_id, r.n, r.b) for r in stored.send(values).collect())
    assert sent == Counter([(f"m{n}", n, 0.5) for n in range(10)] + [("m1", 5, 2.0)] * 2)
