"""Sources and sinks: stored tables, raw text lines and text reports."""

from reelstats.sources.delimited import read_delimited, read_movies, read_ratings, read_users
from reelstats.sources.lines import (
    MOVIE_LAYOUT,
    MOVIE_WITH_GENRES_LAYOUT,
    RATING_LAYOUT,
    USER_GENDER_LAYOUT,
    USER_LAYOUT,
    LineLayout,
    classify_lines,
    parse_lines,
    read_text_lines,
    rejected_lines,
)
from reelstats.sources.reports import read_report, write_report
from reelstats.sources.tables import checkpoint_dir, ensure_checkpoint_dir, read_table, read_tables, work_dir

__all__ = [
    "MOVIE_LAYOUT",
    "MOVIE_WITH_GENRES_LAYOUT",
    "RATING_LAYOUT",
    "USER_GENDER_LAYOUT",
    "USER_LAYOUT",
    "LineLayout",
    "checkpoint_dir",
    "classify_lines",
    "ensure_checkpoint_dir",
    "parse_lines",
    "read_delimited",
    "read_movies",
    "read_ratings",
    "read_report",
    "read_table",
    "read_tables",
    "read_text_lines",
    "read_users",
    "rejected_lines",
    "work_dir",
    "write_report",
]
