"""Calendar columns and time arithmetic. All of it assumes a UTC session."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from docklane.functions.numbers import integer_divide

LOCAL_ZONE = "America/New_York"
MICROS_PER_SECOND = 1_000_000
HOUR = timedelta(hours=1)

# Sunday and Saturday, with Sunday counted as day 1.
_WEEKEND_DAYS = (1, 7)


def to_micros(span: timedelta) -> int:
    """The length of ``span`` in microseconds."""
    return span // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal; a naive value means UTC whatever this machine's zone is."""
    return F.lit(moment.isoformat()).cast("timestamp")


def hour_start(time: Column | str) -> Column:
    """``time`` cut to the hour."""
    return F.date_trunc("hour", time)


def hours_of_day(day: str) -> Column:
    """The starts of the 24 hours of the date column ``day``, as an array."""
    midnight = F.col(day).cast("timestamp")
    return F.sequence(midnight, midnight + 23 * HOUR, F.lit(HOUR))


def month_start(day: Column | str) -> Column:
    """The first day of the month of ``day``."""
    return F.trunc(day, "month")


def is_weekend(time: Column | str) -> Column:
    """Whether ``time`` falls on a Saturday or Sunday."""
    return F.dayofweek(time).isin(*_WEEKEND_DAYS)


def is_in_dates(day: str, days: Iterable[date]) -> Column:
    """Whether the date column ``day`` holds one of ``days``; on a partition column it prunes."""
    return F.col(day).isin(sorted(days))


def period_number(time: Column | str, length: timedelta) -> Column:
    """The number of the period that holds ``time``, counting periods from the epoch."""
    elapsed = F.unix_micros(time)
    return integer_divide(
        elapsed - F.pmod(elapsed, F.lit(to_micros(length))), to_micros(length)
    )


def period_start(number: Column, length: timedelta) -> Column:
    """The first instant of the period with this number."""
    return F.timestamp_micros(number * to_micros(length))


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """The exact time from ``earlier`` to ``later`` in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def whole_seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """The time from ``earlier`` to ``later``, cut to whole seconds."""
    return integer_divide(micros_between(earlier, later), MICROS_PER_SECOND)
