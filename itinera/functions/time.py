"""Time arithmetic on epoch microseconds, exact in any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, microsecond precision; negative allowed."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(60.0 * MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp; the session time zone is pinned to UTC."""
    return F.to_date(_col(ts))


def iso_week_start(value: Column | str) -> Column:
    """Monday starting the ISO week of a date or timestamp."""
    return F.to_date(F.date_trunc("week", _col(value)))


def month_start(value: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(value)), "month")
