"""Time buckets, inclusive date ranges and elapsed-time columns.

Buckets are ``date_trunc`` starts in a UTC session; weeks start on Monday.
Ranges are inclusive at both ends and compare calendar dates, so an
``end_date`` of 2026-07-01 keeps everything that happened on that day.
Elapsed times are computed from epoch microseconds, so whole days and whole
seconds truncate toward zero exactly (23 hours is 0 days).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("day", "week", "month", "year")
DEFAULT_BEGIN = "1970-01-01"
DEFAULT_END = "2026-07-01"
DEFAULT_AS_OF = "2026-07-01"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def check_period(period: str, allowed=PERIODS) -> str:
    if period not in allowed:
        raise ValueError(f"period must be one of {allowed}, got {period!r}")
    return period


def bucket(col: Column | str, period: str) -> Column:
    """Start of the period containing ``col`` as a timestamp at 00:00 UTC."""
    check_period(period)
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(period, c.cast("timestamp"))


def bucket_date(col: Column | str, period: str) -> Column:
    return bucket(col, period).cast("date")


def monday(col: Column | str) -> Column:
    """Monday of the ISO week of a date or timestamp, as a date."""
    return bucket(col, "week").cast("date")


def to_date_lit(value) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def to_ts_lit(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def in_range(col: Column | str, begin=DEFAULT_BEGIN, end=DEFAULT_END) -> Column:
    """Calendar day of ``col`` within [begin, end], both inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).between(to_date_lit(begin), to_date_lit(end))


def _micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def micros_between(start, end) -> Column:
    return _micros(end) - _micros(start)


def whole_seconds(start, end) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return _trunc_div(micros_between(start, end), MICROS_PER_SECOND)


def whole_days(start, end) -> Column:
    """Whole days from start to end, truncated toward zero."""
    return _trunc_div(micros_between(start, end), MICROS_PER_DAY)


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def seconds_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def _trunc_div(numerator: Column, divisor: int) -> Column:
    """Integer quotient truncated toward zero, computed exactly on longs."""
    n = numerator.cast("long")
    q = F.abs(n) - F.pmod(F.abs(n), F.lit(divisor))
    return (F.signum(n).cast("long") * (q / F.lit(divisor)).cast("long"))


def year_bounds(year: int) -> tuple[str, str]:
    return f"{int(year):04d}-01-01", f"{int(year):04d}-12-31"
