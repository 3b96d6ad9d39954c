"""The four report jobs on a small hand-written input, compared line by line."""

import os

import pytest
from pyspark.errors import PySparkException

from reelstats.plans import jobs
from reelstats.plans.movies import movie_rating_summary
from reelstats.plans.render import render_movie_report
from reelstats.sources import read_delimited, read_movies, read_ratings, read_report, read_users, write_report

# Made-up input for the test: a few movies, users and two rating shards that
# exercise ties, band edges, unknown ids, short lines and repeated rows.
MOVIES = """1, Amber Road (2001), Drama|Crime
2, Blue Harbor (1999), Drama
10, Cold Signal (2015), Sci-Fi| Drama|
3, Dust Orbit (2020), Sci-Fi
4, Empty Seats (1990), Comedy
5, Far Shore (2005), War
"""

USERS = """1,M,18
2,F,19
3,M,35
4,F,36
5,M,50
6,F,51
7,X,40
8,M,25,ignored
"""

RATINGS_1 = """1,2,4.5,1001
2,2,4.0,1002
3,2,5.0,1003
1,10,5.0,1004
2,10,4.0,1005
3,10,4.0,1006
1,1,4.0,1007
3,1,4.0,1008
5,1,4.0,1009
7,3,5.0,1010
6,5,2.0,1011
"""

RATINGS_2 = """4,2,4.0,1012
5,2,4.5,1013
6,2,4.0,1014
4,10,4.5,1015
5,10,4.5,1016
6,10,4.0,1017
5,1,4.5
77,3,4.0,1018
2,99,3.0,1019
6,5,2.0,1011
9,9
"""

MOVIE_REPORT = [
    "Amber Road (2001)\tAverage rating: 4.13 (Total ratings: 4)",
    "Blue Harbor (1999)\tAverage rating: 4.33 (Total ratings: 6)",
    "Cold Signal (2015)\tAverage rating: 4.33 (Total ratings: 6)",
    "Dust Orbit (2020)\tAverage rating: 4.50 (Total ratings: 2)",
    "Far Shore (2005)\tAverage rating: 2.00 (Total ratings: 2)",
    "RESULT\tCold Signal (2015) is the highest rated movie with an average rating of 4.333333333333333 "
    "among movies with at least 5 ratings.",
]

GENRE_REPORT = [
    "Crime\tAvg: 4.13, Count: 4",
    "Drama\tAvg: 4.28, Count: 16",
    "Sci-Fi\tAvg: 4.38, Count: 8",
    "War\tAvg: 2.00, Count: 2",
]

GENDER_REPORT = [
    "99\tMale: 0.00, Female: 3.00",
    "Amber Road (2001)\tMale: 4.13, Female: 0.00",
    "Blue Harbor (1999)\tMale: 4.67, Female: 4.00",
    "Cold Signal (2015)\tMale: 4.50, Female: 4.17",
    "Far Shore (2005)\tMale: 0.00, Female: 2.00",
]

AGE_REPORT = [
    "99\t0-18: NA, 18-35: 3.00, 35-50: NA, 50+: NA, ",
    "Amber Road (2001)\t0-18: 4.00, 18-35: 4.00, 35-50: 4.25, 50+: NA, ",
    "Blue Harbor (1999)\t0-18: 4.50, 18-35: 4.50, 35-50: 4.25, 50+: 4.00, ",
    "Cold Signal (2015)\t0-18: 5.00, 18-35: 4.00, 35-50: 4.50, 50+: 4.00, ",
    "Dust Orbit (2020)\t0-18: NA, 18-35: NA, 35-50: 5.00, 50+: NA, ",
    "Far Shore (2005)\t0-18: NA, 18-35: NA, 35-50: NA, 50+: 2.00, ",
]


@pytest.fixture()
def input_dir(scratch_dir):
    folder = os.path.join(scratch_dir, "input")
    os.makedirs(folder)
    for name, text in [("movies.txt", MOVIES), ("users.txt", USERS),
                       ("ratings_1.txt", RATINGS_1), ("ratings_2.txt", RATINGS_2)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def report_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                lines += fh.read().split("\n")[:-1]
    return lines


@pytest.mark.parametrize(
    "job,expected",
    [
        (jobs.movie_report_job, MOVIE_REPORT),
        (jobs.genre_report_job, GENRE_REPORT),
        (jobs.gender_report_job, GENDER_REPORT),
        (jobs.age_report_job, AGE_REPORT),
    ],
    ids=["movie", "genre", "gender", "age"],
)
def test_report_matches_line_for_line(spark, input_dir, scratch_dir, job, expected):
    out = os.path.join(scratch_dir, "out")
    returned = job(spark, input_dir, out)
    assert report_lines(out) == expected
    assert sorted(r["label"] + "\t" + r["text"] for r in returned.collect()) == sorted(expected)


def test_footer_is_section_one(spark, input_dir, scratch_dir):
    rows = jobs.movie_report_job(spark, input_dir, os.path.join(scratch_dir, "out")).collect()
    assert [r["label"] for r in rows if r["section"] == 1] == ["RESULT"]


def test_rerun_replaces_output(spark, input_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    jobs.movie_report_job(spark, input_dir, out)
    jobs.movie_report_job(spark, input_dir, out)
    assert report_lines(out) == MOVIE_REPORT


def test_short_lines_are_recorded_apart(spark, input_dir, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    jobs.movie_report_job(spark, input_dir, out)
    rejects = jobs.read_rejects(spark, out).collect()
    assert [(r["line"], r["reason"]) for r in rejects] == [("9,9", "short")]


def test_no_winner_means_no_footer(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "few")
    os.makedirs(folder)
    with open(os.path.join(folder, "movies.txt"), "w") as fh:
        fh.write("1,Only (2000),Drama\n2,Zero (2001),Drama\n")
    with open(os.path.join(folder, "ratings_1.txt"), "w") as fh:
        fh.write("".join(f"{u},1,4.0\n" for u in range(4)) + "".join(f"{u},2,0\n" for u in range(6)))
    rows = jobs.movie_report_job(spark, folder, os.path.join(scratch_dir, "out")).collect()
    assert sorted((r["section"], r["label"]) for r in rows) == [(0, "Only (2000)"), (0, "Zero (2001)")]


def test_readers_by_path(spark, input_dir):
    movies = {r["movie_id"]: (r["title"], r["genres"]) for r in read_movies(spark, input_dir + "/movies*").collect()}
    assert movies["10"] == ("Cold Signal (2015)", "Sci-Fi| Drama|")
    users = {r["user_id"]: (r["gender"], r["age"]) for r in read_users(spark, input_dir + "/users*").collect()}
    assert users["8"] == ("M", 25) and len(users) == 8
    ratings = read_ratings(spark, input_dir + "/ratings*")
    assert ratings.count() == 21
    assert ratings.where("movie_id = '5' and user_id = '6'").count() == 2
    pairs = read_delimited(spark, input_dir + "/users*", ["user_id", "gender"], 2).collect()
    assert len(pairs) == 8


def test_fail_mode_stops_on_an_unreadable_number(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad")
    os.makedirs(folder)
    with open(os.path.join(folder, "ratings_1.txt"), "w") as fh:
        fh.write("1,2,4.0\n1,3,abc\n")
    assert read_ratings(spark, folder + "/ratings*").count() == 1
    with pytest.raises(PySparkException):
        read_ratings(spark, folder + "/ratings*", on_bad="fail").collect()


def test_single_file_report_is_one_ordered_file(spark, input_dir, scratch_dir):
    movies = read_movies(spark, input_dir + "/movies*")
    ratings = read_ratings(spark, input_dir + "/ratings*")
    out = os.path.join(scratch_dir, "single")
    write_report(render_movie_report(movie_rating_summary(ratings, movies)), out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert report_lines(out) == MOVIE_REPORT


def test_lines_without_a_label_keep_their_tab(spark, scratch_dir):
    rows = [(0, None, "Male: 1.00"), (0, "A", "Male: 2.00")]
    write_report(spark.createDataFrame(rows, "section int, label string, text string"), scratch_dir + "/report")
    assert {tuple(r) for r in read_report(spark, scratch_dir + "/report").collect()} == {(0, "", "Male: 1.00"), (0, "A", "Male: 2.00")}
