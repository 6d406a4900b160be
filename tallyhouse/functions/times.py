"""Reading times, measuring between them and cutting them into periods. The session's zone must be UTC."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, column

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000

# An ISO date and time of day, with an optional fraction and an optional zone.
TIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)? *\z"


def read_time(text: ColumnOrName) -> Column:
    """An ISO time text as a timestamp, or null for anything else.

    A plain cast would also accept fragments such as ``2025`` or ``12:30`` and invent the rest.
    """
    text = column(text)
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The exact time from start to end, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The time from start to end after cutting both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The time from start to end in days of 86,400 seconds, unrounded."""
    return micros_between(start, end) / MICROS_PER_DAY


def time_bucket(time: ColumnOrName, width: timedelta) -> Column:
    """The number of the fixed-width stretch of the clock that a time falls in."""
    return F.floor(F.unix_seconds(time) / int(width.total_seconds()))


def period_start(time: ColumnOrName, period: str = "day") -> Column:
    """The first date of a time's day, week (from Monday), month, quarter or year."""
    return F.to_date(time) if period == "day" else F.trunc(F.to_date(time), period)


def explode_periods(time: ColumnOrName, periods: Sequence[str]) -> Column:
    """A generator of one ``(period, period_start)`` row for each kind of period."""
    starts = [
        F.struct(
            F.lit(name).alias("period"), period_start(time, name).alias("period_start")
        )
        for name in periods
    ]
    return F.inline(F.array(*starts))
