"""Exact timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def units_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of units from ``start`` to ``end``, rounded towards negative infinity."""
    return _floor_divide(micros_between(start, end), to_micros(unit))


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(ts), to_micros(DAY)).cast("int")
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)
