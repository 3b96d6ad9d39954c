"""Text rendering of numbers for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_mean(x: Column | str) -> Column:
    """Two decimals, rounding half up on the decimal form (3.775 gives "3.78").

    ``format_string`` uses the JVM formatter, which rounds half up.  A NULL input
    gives NULL, never the text "null".
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.when(x.isNotNull(), F.format_string("%.2f", x))


def fill_missing(x: Column | str, filler: str) -> Column:
    """``format_mean`` with ``filler`` for a missing value ("0.00" or "NA")."""
    return F.coalesce(format_mean(x), F.lit(filler))


def shortest_double(x: Column | str) -> Column:
    """A double in round-trip form, such as "4.0" or "4.333333333333333"."""
    x = F.col(x) if isinstance(x, str) else x
    return x.cast("string")
