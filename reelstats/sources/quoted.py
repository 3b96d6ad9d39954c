"""Records of text files in which quoted fields may hold commas and line breaks.

Whether a line begins a record or goes on inside a quoted field depends on all
lines before it.  So the lines are put in order and cut into ranges, and every
range is read for both cases at once.  One row per range then tells in which
case each really begins, and a second pass over the ranges cuts out the
records.  Only records that reach beyond a range are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import trim_edges
from reelstats.operators.iterative import cut_lineage

QUOTED_FIELD = re.compile(r'[ \t]*"((?:[^"]+|"")*)("?)[^,]*')
# A record is named by the range and line in which it begins.
Start = tuple[int, int]


def split_quoted(text: str) -> tuple[list[str], list[bool], bool]:
    """Fields of a record, which of them were quoted, and whether the last one lacks its closing quote.

    A field whose first character, after spaces and tabs, is ``"`` runs to the
    next ``"`` that isn't doubled; what stands between that and the next comma
    is ignored.  Elsewhere ``"`` is an ordinary character.
    """
    fields, quoted, at = [], [], 0
    while True:
        field = QUOTED_FIELD.match(text, at)
        if field:
            fields.append(field[1].replace('""', '"'))
            at = field.end()
        else:
            end = text.find(",", at)
            end = len(text) if end < 0 else end
            fields.append(text[at:end])
            at = end
        quoted.append(bool(field))
        if at >= len(text):
            return fields, quoted, bool(field) and not field[2]
        at += 1


@dataclass
class Reading:
    """A way to read a range: whether a quoted field is open, and where its record began (None: before the range)."""

    is_open: bool
    start: Start | None = None

    def after(self, line: str, place: Start) -> Reading:
        if self.is_open:
            return Reading(split_quoted('"' + line)[2], self.start)
        return Reading(split_quoted(line)[2], place)


def _in_order(lines: DataFrame, partitions: int | None) -> DataFrame:
    """(range, file, line) with all lines in order of file and place, stored with their partitioning."""
    partitions = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = lines.repartitionByRange(partitions, "file", "place").sortWithinPartitions("file", "place")
    return cut_lineage(ranged.select(F.spark_partition_id().alias("range"), "file", "line"))


def _outline(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per range: its first and last file, and how it ends if it begins between records or inside a field."""
    readings, first, last, number, place = [], None, None, None, 0
    for frame in frames:
        for number, file, line in zip(frame["range"], frame["file"], frame["line"]):
            if file != last:
                first = file if first is None else first
                readings = [Reading(False), Reading(last is None)]
                last = file
            same = readings[0] == readings[1]
            readings[0] = readings[0].after(line, (number, place))
            readings[1] = readings[0] if same else readings[1].after(line, (number, place))
            place += 1
    if first is not None:
        ends = {f"{name}_{key}": [value] for name, r in zip(("closed", "open"), readings) for key, value in (("ends_open", r.is_open), ("start", list(r.start) if r.start else None))}
        yield pd.DataFrame({"range": [number], "first_file": [first], "last_file": [last], **ends})


OUTLINE = "range int, first_file string, last_file string, closed_ends_open boolean, closed_start array<long>, open_ends_open boolean, open_start array<long>"


def _beginnings(outlines: list) -> dict[int, Start]:
    """For each range that begins inside a quoted field, where that field's record began."""
    found, file, reading = {}, None, Reading(False)
    for row in sorted(outlines, key=lambda r: r["range"]):
        inside = reading.is_open and file == row.first_file
        if inside:
            found[row["range"]] = reading.start
        ends_open, start = (row.open_ends_open, row.open_start) if inside else (row.closed_ends_open, row.closed_start)
        reading = Reading(ends_open, tuple(start) if start else reading.start)
        file = row.last_file
    return found


def quoted_records(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """(file, record) for every record of ``lines`` (file, place, line), where ``place`` orders a file's lines.

    A record's lines are joined by line feeds.  A quoted field without an end
    runs to the end of its file.  Lines must not be null.
    """
    ordered = _in_order(lines, partitions)
    beginnings = _beginnings(ordered.mapInPandas(_outline, OUTLINE).collect())

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[str] = []
        reading, file, place, whole = Reading(False), None, 0, True
        for frame in frames:
            done = []
            for number, next_file, line in zip(frame["range"], frame["file"], frame["line"]):
                if file is None and number in beginnings:
                    reading, whole = Reading(True, beginnings[number]), False
                elif next_file != file and held:
                    done.append((file, *reading.start, number, "\n".join(held), whole))
                    held, reading, whole = [], Reading(False), True
                file = next_file
                reading = reading.after(line, (number, place))
                held.append(line)
                place += 1
                if not reading.is_open:
                    done.append((file, *reading.start, number, "\n".join(held), whole))
                    held, whole = [], True
            yield pd.DataFrame(done, columns=["file", "start_range", "start_line", "range", "text", "whole"])
        if held:
            # The next range may go on with this record.
            yield pd.DataFrame([(file, *reading.start, number, "\n".join(held), False)], columns=["file", "start_range", "start_line", "range", "text", "whole"])

    pieces = ordered.mapInPandas(cut, "file string, start_range long, start_line long, range int, text string, whole boolean")
    pieces = cut_lineage(pieces)
    parted = pieces.where(~F.col("whole")).groupBy("file", "start_range", "start_line").agg(F.sort_array(F.collect_list(F.struct("range", "text"))).alias("pieces"))
    return pieces.where("whole").select("file", F.col("text").alias("record")).unionAll(parted.select("file", F.array_join("pieces.text", "\n")))


def parse_quoted(records: DataFrame) -> DataFrame:
    """Add ``fields`` to (file, record): empty fields at the end dropped, then unquoted ones trimmed of U+0000 to U+0020."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parsed = []
            for record in frame["record"]:
                fields, quoted, is_open = split_quoted(record)
                if is_open:
                    fields[-1] += "\n"  # the last line's own end
                while fields and not fields[-1]:
                    fields.pop()
                parsed.append([{"text": text, "quoted": mark} for text, mark in zip(fields, quoted)])
            yield frame.assign(fields=parsed)

    read = records.mapInPandas(parse, "file string, record string, fields array<struct<text:string,quoted:boolean>>")
    return read.withColumn("fields", F.transform("fields", lambda f: F.when(f["quoted"], f["text"]).otherwise(trim_edges(f["text"]))))


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (file, place, line); ``place`` orders the lines of a file, however Spark splits it."""
    raw = spark.read.option("lineSep", "\n").text(path)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    return raw.select(F.col("_metadata.file_path").alias("file"), place.alias("place"), F.col("value").alias("line"))
