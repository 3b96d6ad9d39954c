"""Column functions on small hand-made values, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from reelstats.functions import (
    age_band,
    fill_missing,
    format_mean,
    parse_decimal,
    parse_whole_number,
    release_year,
    shortest_double,
    split_fields,
    split_tags,
    trim_edges,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "line,fields",
    [
        ("1,Toy Story (1995),Animation", ["1", "Toy Story (1995)", "Animation"]),
        ('5,"Good, Bad (1999)",Drama', ["5", '"Good', 'Bad (1999)"', "Drama"]),
        ("6,Solo,", ["6", "Solo"]),
        ("6,Solo,,,", ["6", "Solo"]),
        ("6,Solo, ", ["6", "Solo", ""]),
        ("  22\t,Vesper (2013) ,\tThriller  ", ["22", "Vesper (2013)", "Thriller"]),
        ("1,2,4.0\r", ["1", "2", "4.0"]),
        ("1,2,\r", ["1", "2", ""]),
        (",a", ["", "a"]),
        ("", [""]),
        (",,,", []),
    ],
)
def test_split_fields(spark, line, fields):
    assert one(spark, split_fields, line) == fields


def test_split_fields_null(spark):
    assert one(spark, split_fields, None) is None


@pytest.mark.parametrize(
    "genres,tokens",
    [
        ("Drama|Crime", ["Drama", "Crime"]),
        ("Drama|", ["Drama"]),
        ("A||B", ["A", "", "B"]),
        ("|", []),
        ("|||", []),
        ("", [""]),
        (" ", [""]),
        ("Drama | Crime", ["Drama", "Crime"]),
        ("Drama|Comedy|Drama", ["Drama", "Comedy", "Drama"]),
        ("A| |", ["A", ""]),
        ("drama", ["drama"]),
    ],
)
def test_split_tags(spark, genres, tokens):
    assert one(spark, split_tags, genres) == tokens


def test_trim_edges_removes_control_characters(spark):
    assert one(spark, trim_edges, "\x01\t Title \r\x1f") == "Title"
    assert one(spark, trim_edges, "a ") == "a "


@pytest.mark.parametrize(
    "text,value",
    [("4", 4.0), ("4.0", 4.0), ("-1", -1.0), (".5", 0.5), ("1e1", 10.0), ("abc", None), ("four", None),
     ("", None), ("rating", None), ("NaN", None), ("Infinity", None), ("4.0.1", None)],
)
def test_parse_decimal(spark, text, value):
    assert one(spark, parse_decimal, text) == value


@pytest.mark.parametrize(
    "text,value",
    [("25", 25), ("-1", -1), ("+7", 7), ("25.0", None), ("unknown", None), ("", None),
     ("99999999999", None)],
)
def test_parse_whole_number(spark, text, value):
    assert one(spark, parse_whole_number, text) == value


@pytest.mark.parametrize(
    "age,band",
    [(-1, "0-18"), (0, "0-18"), (18, "0-18"), (19, "18-35"), (35, "18-35"), (36, "35-50"),
     (50, "35-50"), (51, "50+"), (999, "50+"), (None, None)],
)
def test_age_band_edges_are_inclusive(spark, age, band):
    assert one(spark, age_band, age, "v int") == band


@pytest.mark.parametrize(
    "x,text",
    [(3.775, "3.78"), (4.125, "4.13"), (4.0, "4.00"), (2.675, "2.68"), (4.333333333333333, "4.33"),
     (-1.005, "-1.01"), (None, None)],
)
def test_format_mean_rounds_half_up(spark, x, text):
    assert one(spark, format_mean, x, "v double") == text


def test_fill_missing(spark):
    assert one(spark, lambda c: fill_missing(c, "NA"), None, "v double") == "NA"
    assert one(spark, lambda c: fill_missing(c, "0.00"), 2.0, "v double") == "2.00"


@pytest.mark.parametrize("x,text", [(4.0, "4.0"), (26 / 6, "4.333333333333333"), (4.6, "4.6")])
def test_shortest_double(spark, x, text):
    assert one(spark, shortest_double, x, "v double") == text


@pytest.mark.parametrize(
    "title,year",
    [("Toy Story (1995)", 1995), ("Toy Story (1995)  ", 1995), ("Stray (1966) [Director's Cut]", None),
     ("No year", None), ("Odd (95)", None), (None, None), ("", None), ("(2001)", 2001)],
)
def test_release_year(spark, title, year):
    assert one(spark, release_year, title) == year


def test_line_separator_at_end_is_not_an_end_anchor(spark):
    # A trailing U+2028 is not trimmed, so the value is not a number and the title has no year.
    assert one(spark, parse_decimal, "4\u2028") is None
    assert one(spark, release_year, "Movie (1999)\u2028") is None
    assert one(spark, trim_edges, "abc \u2028") == "abc \u2028"
    assert one(spark, split_fields, "1,2,\u2028") == ["1", "2", "\u2028"]
