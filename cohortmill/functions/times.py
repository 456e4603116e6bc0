"""Date and time expressions on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from an ISO string, a date or a naive datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def day_of(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def months_apart(start: Column, end: Column) -> Column:
    """Count the calendar month boundaries between two timestamps."""
    start, end = day_of(start), day_of(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def days_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def epoch_seconds(timestamp: Column) -> Column:
    """Return the time since 1970-01-01 00:00 in fractional seconds."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def hours(num_hours: int) -> Column:
    """Build an interval of ``num_hours`` hours."""
    return F.make_dt_interval(hours=F.lit(num_hours))
