"""Each rating line has one fate per report, checked on a few lines written for the test."""

from reelstats.plans.coverage import report_coverage


def lines(spark, text):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(text)], "file string, offset long, line string")


def test_fate_of_every_line(spark):
    # Made up for the test: two movies of one title, an untitled one, one without tokens, one without genres.
    movies = lines(spark, ["1,Rain,Drama", "2,Rain,Drama", "3,,War", "4,Wind,|", "5,Snow", "6"])
    users = lines(spark, ["1,M,30", "2,F,old", "3,X,40", "4,M"])
    ratings = lines(spark, ["1,1,4", "1,1,4", "1,2,5", "2,2,3", "3,3,1", "1,4,2", "1,5,2", "4,6,3", "1,1", "1,1,good", ""])
    found = {(r.report, r.fate): r.n_lines for r in report_coverage(movies, users, ratings).collect()}
    assert found == {
        ("movie", "malformed"): 3, ("movie", "unknown_movie"): 1, ("movie", "no_label"): 1, ("movie", "hidden"): 2, ("movie", "shown"): 4,
        ("genre", "malformed"): 3, ("genre", "unknown_movie"): 2, ("genre", "no_label"): 1, ("genre", "shown"): 5,
        ("gender", "malformed"): 3, ("gender", "unknown_user"): 1, ("gender", "other_gender"): 1, ("gender", "hidden"): 2, ("gender", "shown"): 4,
        ("age", "malformed"): 3, ("age", "unknown_user"): 2, ("age", "hidden"): 2, ("age", "shown"): 4,
    }


def test_no_table_is_sent_whole_to_every_executor(spark, scratch_dir, capsys):
    # Made up for the test: stored lines of 100 KB, which Spark takes for small enough to send.
    lines(spark, [f"{n},{hash((n, 'x')) % 10**9},{n % 90}" for n in range(9000)]).write.parquet(scratch_dir + "/lines")
    stored = spark.read.parquet(scratch_dir + "/lines")
    report_coverage(stored, stored, stored).explain()
    sent = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    assert sent == []


def test_no_lines_have_no_fate(spark):
    empty = lines(spark, ["x"]).limit(0)
    assert report_coverage(empty, empty, empty).count() == 0
