"""Column expressions used by the operators and queries."""

from reelstats.functions.bands import AGE_BANDS, AGE_EDGES, GENDERS, age_band
from reelstats.functions.formatting import fill_missing, format_mean, shortest_double
from reelstats.functions.text import (
    parse_decimal,
    parse_whole_number,
    release_year,
    split_fields,
    split_tags,
    trim_edges,
)
from reelstats.functions.timeparts import (
    delay_seconds,
    months_between_starts,
    utc_day,
    utc_month,
)

__all__ = [
    "AGE_BANDS",
    "AGE_EDGES",
    "GENDERS",
    "age_band",
    "delay_seconds",
    "fill_missing",
    "format_mean",
    "months_between_starts",
    "parse_decimal",
    "parse_whole_number",
    "release_year",
    "shortest_double",
    "split_fields",
    "split_tags",
    "trim_edges",
    "utc_day",
    "utc_month",
]
