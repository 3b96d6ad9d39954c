"""Column expressions for splitting and cleaning delimited text.

The raw files are comma-separated with no quoting rules, and the genre field is
pipe-separated.  Splitting follows one rule everywhere: cut at every separator,
drop empty pieces at the end (before trimming), then trim each piece of the
characters U+0000 through U+0020.  A value with no separator is one piece, so an
empty value is one empty piece, while a value made only of separators has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: the control characters
# U+0000..U+001F and the space U+0020 (this also removes tabs and a trailing \r).
# "\z" is the very end of the text; "$" would also match before a final \r.
EDGE_TRIM_PATTERN = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  "4", "4.0", ".5" and "1e3" qualify; "abc",
# "four", "" and "NaN" do not.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# A whole number with an optional sign, such as "25" or "-1" (not "25.0").
WHOLE_NUMBER_PATTERN = "^[+-]?[0-9]+\\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_edges(c: Column | str) -> Column:
    """Trim U+0000..U+0020 from both ends of a string column."""
    return F.regexp_replace(_as_col(c), EDGE_TRIM_PATTERN, "")


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split at every ``sep``, dropping empty pieces at the end, trimming each piece.

    Returns NULL for a NULL input, an empty array for a value made only of
    separators, and ``[""]`` for an empty value.
    """
    c = _as_col(c)
    quoted = "[" + sep + "]" if len(sep) == 1 else "\\Q" + sep + "\\E"
    stripped = F.regexp_replace(c, "(" + quoted + ")+\\z", "")
    pieces = F.split(stripped, quoted, -1)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.transform(pieces, trim_edges))
    )


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields of one raw text line (see the module docstring for the rule)."""
    return split_keep_leading(line, sep)


def split_tags(tags: Column | str) -> Column:
    """Tokens of a pipe-separated list such as a movie's genres; no de-duplication."""
    return split_keep_leading(tags, "|")


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number to DOUBLE; NULL when the text is not one."""
    text = _as_col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column | str) -> Column:
    """Parse a signed whole number to INT; NULL when it is not one or overflows."""
    text = _as_col(text)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def release_year(title: Column | str) -> Column:
    """The four digits of a ``(dddd)`` that ends the trimmed title, else NULL."""
    trimmed = trim_edges(title)
    return F.when(
        trimmed.rlike("[(][0-9]{4}[)]\\z"),
        F.regexp_extract(trimmed, "[(]([0-9]{4})[)]\\z", 1).cast("int"),
    )
