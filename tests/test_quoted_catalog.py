"""Quoted records against a parser that reads one character after the other."""

import os
import random

import duckdb
import pytest

from reelstats.plans.quoted_catalog import quoted_catalog_from_text, quoted_catalog_job
from reelstats.sources.quoted import parse_quoted, quoted_records
from tests.compare import table_dir

EDGES = "".join(map(chr, range(0x21)))


def read_file(text):
    """Records of a file as lists of fields, character by character."""
    records, fields, at = [], [], 0
    while at < len(text):
        start = at
        while text[at] in " \t":
            at += 1
        quoted = text[at] == '"'
        if quoted:
            value, at = "", at + 1
            while at < len(text):
                if text[at] == '"':
                    if text[at + 1 : at + 2] != '"':
                        break
                    at += 1
                value += text[at]
                at += 1
            while at < len(text) and text[at] not in ",\n":
                at += 1
        else:
            at = start
            while text[at] not in ",\n":
                at += 1
            value = text[start:at]
        fields.append((value, quoted))
        if at >= len(text) or text[at] == "\n":
            while fields and not fields[-1][0]:
                fields.pop()
            records.append([v if q else v.strip(EDGES) for v, q in fields])
            fields = []
        at += 1
    return records


def catalog_of(files):
    found = {}
    for record in (r for text in files for r in read_file(text) if len(r) > 1):
        movie, title, genres = (*record, None)[:3]
        found[movie] = max(found.get(movie, ("", False, "")), (title, genres is not None, genres or ""))
    return {(movie, title, genres if known else None) for movie, (title, known, genres) in found.items()}


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_records_equal_those_of_a_sequential_parser(spark, partitions):
    # Made up for the test: lines rich in quotes, some never closed.
    draw = random.Random(partitions)
    texts = ["".join(draw.choices(['"', '"', '""', ",", "a", " ", "\t", "\n", "é", "\r"], k=draw.randrange(1, 120))) + "\n" for _ in range(60)]
    rows = [(f"f{i:02}", place, line) for i, text in enumerate(texts) for place, line in enumerate(text[:-1].split("\n"))]
    lines = spark.createDataFrame(draw.sample(rows, len(rows)), "file string, place long, line string")
    found = parse_quoted(quoted_records(lines, partitions)).collect()
    for i, text in enumerate(texts):
        assert sorted(r.fields for r in found if r.file == f"f{i:02}") == sorted(read_file(text)), text


def test_files_may_be_cut_anywhere(spark, scratch_dir):
    text = "".join(f'{i},"Title {i},\n""part"" two {"x" * (i % 50)}\n",Drama|Crime\n{i + 1000},plain "x",\nshort\n' for i in range(400)) + '7,"never closed,\nDrama\n'
    os.makedirs(scratch_dir + "/in")
    for name in ("movies-1.txt", "movies-2.txt"):
        with open(f"{scratch_dir}/in/{name}", "w") as file:
            file.write(text if name == "movies-1.txt" else "0,zz\n")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    try:
        spark.conf.set(names[0], "997")
        spark.conf.set(names[1], "0")
        for _ in range(2):
            catalog = quoted_catalog_from_text(spark, scratch_dir + "/in", scratch_dir + "/out").collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert {tuple(r) for r in catalog} == catalog_of([text, "0,zz\n"]) and len(catalog) == 800
    assert {r.record for r in spark.read.parquet(scratch_dir + "/out/rejected").collect()} == {"short"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_of_the_line_table(spark, scratch_dir, scale):
    folder = table_dir(scale)
    files = duckdb.sql(f"""SELECT string_agg(line || chr(10), '' ORDER BY "offset") FROM '{folder}/movie_lines.parquet' GROUP BY file""").fetchall()
    catalog = quoted_catalog_job(spark, folder, scratch_dir).collect()
    assert len(catalog) == len({r.movie_id for r in catalog})
    assert {tuple(r) for r in catalog} == catalog_of([text for text, in files])
