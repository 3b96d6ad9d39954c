"""Streams over small made-up files, stopped after their first batch and restarted."""

import datetime as dt
import os
import time

import pytest

from reelstats.streaming import line_files, rating_streams
from reelstats.streaming.sinks import keyed_table_writer

UTC = dt.timezone.utc


def ts(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


# Made-up rating rows in arrival order, in three deliveries.  They include a
# repeated row, a NULL rating, a NULL rating time, and a row that arrives two
# days late (which the hourly stream ignores).
BATCHES = [
    [
        ("u1", "m1", 4.0, ts(1, 10, 5), ts(1, 10, 6)),
        ("u2", "m1", 3.0, ts(1, 10, 40), ts(1, 10, 41)),
        ("u2", "m1", 3.0, ts(1, 10, 40), ts(1, 10, 41)),
        ("u3", "m2", None, ts(1, 11, 0), ts(1, 11, 2)),
    ],
    [
        ("u1", "m2", 5.0, ts(1, 23, 59), ts(2, 0, 1)),
        ("u4", "m1", 1.0, None, ts(2, 1, 0)),
        ("u5", "m3", 2.5, ts(2, 9, 0), ts(2, 9, 30)),
    ],
    [
        ("u6", "m1", 2.0, ts(1, 10, 15), ts(3, 12, 0)),
        ("u7", "m3", 4.5, ts(3, 8, 30), ts(3, 8, 31)),
    ],
]
SCHEMA = "user_id string, movie_id string, rating double, rated_at timestamp, ingested_at timestamp"


@pytest.fixture()
def source(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "source")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part={i:04d}"))
        time.sleep(0.05)
    return os.path.join(folder, "part=*")


def stop_after_first_batch(query):
    while query.isActive and not query.recentProgress:
        time.sleep(0.05)
    query.stop()


def run_twice(start, *args):
    stop_after_first_batch(start(*args))
    start(*args).awaitTermination()


def all_rows():
    return [r for batch in BATCHES for r in batch]


def test_hourly_counts(spark, scratch_dir, source):
    table, ckpt = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ckpt")
    run_twice(rating_streams.start_hourly_counts, spark, source, table, ckpt, 1)
    got = {r["window_start"].replace(tzinfo=None): (r["n_rows"], r["n_ratings"], r["avg_rating"])
           for r in rating_streams.read_hourly_counts(spark, table).collect()}
    expected = {}
    for _, _, rating, rated, ingested in all_rows():
        if rated is None or (ingested - rated).total_seconds() > 24 * 3600:
            continue
        hour = rated.replace(minute=0, tzinfo=None)
        n, k, s = expected.get(hour, (0, 0, 0.0))
        expected[hour] = (n + 1, k + (rating is not None), s + (rating or 0.0))
    assert got == {h: (n, k, s / k if k else None) for h, (n, k, s) in expected.items()}
    assert spark.read.parquet(table).count() == len(expected)


def test_movie_stats(spark, scratch_dir, source):
    table, ckpt = os.path.join(scratch_dir, "stats"), os.path.join(scratch_dir, "ckpt")
    run_twice(rating_streams.start_movie_stats, spark, source, table, ckpt, 1)
    got = {r["movie_id"]: (r["n_rows"], r["n_ratings"], r["avg_rating"]) for r in
           rating_streams.read_movie_stats(spark, table).collect()}
    assert got == {"m1": (5, 5, 13.0 / 5), "m2": (2, 1, 5.0), "m3": (2, 2, 3.5)}
    assert spark.read.parquet(table).count() == 3


def test_a_batch_written_again_changes_nothing(spark, scratch_dir):
    table = os.path.join(scratch_dir, "keyed")
    write = keyed_table_writer(table, ["k"])
    batches = [[("a", 1), ("b", 1)], [("b", 2), ("c", 2)], [("a", 3), ("d", None)]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            write(spark.createDataFrame(rows, "k string, v int"), number)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("a", 3), ("b", 2), ("c", 2), ("d", None)]


def test_copy_lands_every_row_exactly_once(spark, scratch_dir, source):
    table, ckpt = os.path.join(scratch_dir, "copy"), os.path.join(scratch_dir, "ckpt")
    run_twice(rating_streams.start_rating_copy, spark, source, table, ckpt, 1)
    rating_streams.start_rating_copy(spark, source, table, ckpt, 1).awaitTermination()
    got = sorted((tuple(r) for r in rating_streams.read_rating_copy(spark, table).collect()), key=repr)
    want = sorted(((u, m, r, a.replace(tzinfo=None) if a else None, b.replace(tzinfo=None))
                   for u, m, r, a, b in all_rows()), key=repr)
    assert got == want


def test_line_files_split_into_table_and_quarantine(spark, scratch_dir):
    # Made-up raw lines in two delivered files, including malformed ones.
    landing = os.path.join(scratch_dir, "landing")
    files = [
        [("r1.txt", 0, "u1,m1,4.0,1"), ("r1.txt", 12, "u1,m2,abc"), ("r1.txt", 22, "")],
        [("r2.txt", 0, "u2,m1, 3 ,\r"), ("r2.txt", 11, "u2,m9"), ("r2.txt", 17, "u1,m1,4.0,1")],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, line_files.LINES_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"drop={i}"))
        time.sleep(0.05)
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    ckpt = os.path.join(scratch_dir, "ckpt")
    args = (spark, os.path.join(landing, "drop=*"), table, quarantine, ckpt)
    run_twice(line_files.start_rating_file_ingest, *args)
    loaded = sorted(tuple(r) for r in line_files.read_ingested(spark, table).collect())
    assert loaded == [("r1.txt", 0, "u1", "m1", 4.0), ("r2.txt", 0, "u2", "m1", 3.0), ("r2.txt", 17, "u1", "m1", 4.0)]
    rejected = sorted((r["file"], r["offset"], r["reason"]) for r in line_files.read_quarantine(spark, quarantine).collect())
    assert rejected == [("r1.txt", 12, "bad_number"), ("r1.txt", 22, "short"), ("r2.txt", 11, "short")]
