"""UTC date and time arithmetic. Uses epoch seconds, so results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86_400
WEEK = 604_800
MICROS = 1_000_000


def as_utc(value: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight, and naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds``."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch, seconds))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + lit(seconds).cast("long") * MICROS)


def next_tick_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the first tick at or after ``timestamp``, with ticks every ``seconds`` from the epoch."""
    preceding_second = unix_seconds(timestamp_micros(unix_micros(timestamp) - 1))
    return floor(preceding_second / seconds) + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday in UTC."""
    return weekday(utc_date(timestamp)) >= 5


def traffic_period(timestamp: Column | str) -> Column:
    """Classify ``timestamp`` by traffic period. ``morning`` and ``evening`` are the rush hours."""
    hour = hour_of_day(timestamp)
    return (
        when(hour.between(7, 9), "morning")
        .when(hour.between(10, 15), "midday")
        .when(hour.between(16, 18), "evening")
        .otherwise("off_hours")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with sub-second precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, with sub-second precision."""
    return seconds_between(start, end) / HOUR


def format_iso_timestamp(
    timestamp: Column | str, units: Sequence[int] = (HOUR, MINUTE, 1)
) -> Column:
    """Format ``timestamp`` as ``YYYY-MM-DDThh:mm:ss`` in UTC, truncated to the last of ``units``."""
    time_of_day = pmod(unix_seconds(timestamp), DAY)
    fields = [
        lpad(((time_of_day / unit).cast("int") % 60).cast("string"), 2, "0")
        for unit in units
    ]
    return concat(utc_date(timestamp).cast("string"), lit("T"), concat_ws(":", *fields))
