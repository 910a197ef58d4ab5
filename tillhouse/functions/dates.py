"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    substring_index,
    translate,
    trunc,
)

ALL_TIME = "all"


def to_day(column: str) -> Column:
    """Cast the timestamp to a date."""
    return col(column).cast("date")


def week_start(column: str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_day(column), "week")


def month_start(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(to_day(column), "month")


def format_day(column: str) -> Column:
    """Format the date as a string, e.g. ``2025-03-09``."""
    return to_day(column).cast("string")


def format_month(column: str) -> Column:
    """Format the month as a string, e.g. ``2025-03``."""
    return substring_index(format_day(column), "-", 2)


def format_year(column: str) -> Column:
    """Format the year as a string, e.g. ``2025``."""
    return substring_index(format_day(column), "-", 1)


def start_of_day(day: date | str) -> Column:
    """Return the timestamp for midnight at the start of the given day."""
    return lit(str(day)).cast("timestamp_ntz")


def in_month(column: str, month: str) -> Column:
    """Check whether the timestamp is in ``month``, e.g. ``2025-03``. Allows predicate pushdown."""
    start = start_of_day(f"{month}-01")
    return (col(column) >= start) & (col(column) < start + expr("INTERVAL 1 MONTH"))


def format_iso_seconds(column: str) -> Column:
    """Format the timestamp like ``2025-03-09T14:05:00``, without fractional seconds or zone."""
    return translate(substring_index(col(column).cast("string"), ".", 1), " ", "T")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(column: str) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(start_of_day("1970-01-01"), col(column))


def is_within_interval(start: Column, end: Column, interval: timedelta) -> Column:
    """Check whether ``end`` is at most ``interval`` after ``start``; false if either is null."""
    return coalesce(end - start <= lit(interval), lit(False))
