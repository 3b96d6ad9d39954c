"""Helpers for building Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    A column named inside a lambda may be replaced by the expression behind it
    and then computed anew for every array element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
