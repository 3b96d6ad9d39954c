"""The report command on made-up files: each report, replacement of earlier output, and failures."""

import os

import pytest

from reelstats.report_command import REPORTS, main
from reelstats.sources import read_report


@pytest.fixture()
def input_dir(scratch_dir):
    # Made up for the test.
    files = {
        "movies.txt": "1,First,Drama|Comedy\n2,Second,Drama\n",
        "users.txt": "u1,M,30\nu2,F,17\n",
        "ratings_1.txt": "u1,1,4,0\nu2,1,2,0\n",
        "ratings_2.txt": "u2,2,5,0\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    return scratch_dir


def test_every_report_is_written_and_replaced(spark, input_dir):
    for report in REPORTS:
        target = os.path.join(input_dir, "out", report)
        assert main([report, input_dir, target]) == 0
        first = [tuple(r) for r in read_report(spark, target).collect()]
        assert first
        assert main([report, input_dir, target]) == 0
        assert [tuple(r) for r in read_report(spark, target).collect()] == first


def test_failures_give_status_one(spark, input_dir):
    assert main([]) == 1
    assert main(["unknown", input_dir, input_dir]) == 1
    assert main(["movie", os.path.join(input_dir, "nowhere"), os.path.join(input_dir, "out")]) == 1
