"""Calendar parts of timestamps, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    later, earlier = _as_col(later), _as_col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def delay_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond precision."""
    return (F.unix_micros(_as_col(later)) - F.unix_micros(_as_col(earlier))) / 1_000_000.0
