"""Date and TIMESTAMP_NTZ arithmetic, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    lit,
    month,
    split,
    to_date,
    trunc,
    year,
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(to_date(timestamp), period)


def year_month_key(timestamp: Column | str) -> Column:
    """Return the timestamp's year and month as a YYYYMM integer."""
    return year(timestamp) * 100 + month(timestamp)


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal, rounded down to whole seconds."""
    return expr(f"INTERVAL '{duration // timedelta(seconds=1)}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a date or timestamp."""
    seconds = seconds_between(
        timestamp_ntz_literal(date.min), timestamp.cast("timestamp_ntz")
    )
    return floor(seconds / bucket_width.total_seconds())


def days_between(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def month_ends(first: date, last: date) -> list[date]:
    """Return all month-end dates from ``first`` to ``last``, inclusive."""
    return [
        day for day in days_between(first, last) if (day + timedelta(days=1)).day == 1
    ]


def explode_dates(*dates: date) -> Column:
    """Explode each input row into one row per distinct date."""
    dates_csv = ",".join(day.isoformat() for day in sorted(set(dates)))
    return explode(split(lit(dates_csv), ",").cast("array<date>"))
