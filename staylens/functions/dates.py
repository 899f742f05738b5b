"""Calendar arithmetic on date and `timestamp_ntz` columns, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp)).cast("long") * 24 + F.hour(timestamp)


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Count the month boundaries between two dates, so 31 January to 1 February is 1."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Return the difference between two timestamps, truncated to whole seconds."""
    return (later - earlier).cast("long")


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length `duration` that contains a timestamp."""
    return F.window(timestamp, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]


def ascending_sequence(start: Column | int, stop: Column) -> Column:
    """Return the integers from `start` to `stop` inclusive, or null if `stop` is below `start`."""
    return F.when(stop >= start, F.sequence(F.lit(start), stop))


def timestamp_ntz_literal(value: date | datetime | str | None) -> Column:
    """Build a `timestamp_ntz` literal. Plain `F.lit` would apply the system time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
