"""Key expressions that map a position report to its journey."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, unix_seconds, xxhash64

from kerbside.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    format_iso_timestamp,
    utc_date,
)
from kerbside.schemas import DEPARTURE

LINE_PARTITION_SQL = "substring_index(line_ref, '_', 1)"


def departure_hour() -> Column:
    """Return the scheduled departure time, truncated to the hour."""
    return floor_time(DEPARTURE, HOUR)


def journey_date_key() -> Column:
    """Build a key from the departure date and trip code, e.g. ``2024-02-22_17``. Null if either is null."""
    return concat(utc_date(DEPARTURE).cast("string"), lit("_"), "vehicle_journey_ref")


def journey_key() -> Column:
    """Build a key from the operator, departure, line and trip code, e.g. ``ZQXA_2024-02-22T08:151708589700_1_17``.

    The departure is formatted to minute precision and followed by its epoch seconds. Null if any component is null.
    """
    separator = lit("_")
    departure_minute = format_iso_timestamp(DEPARTURE, [HOUR, MINUTE])
    epoch = unix_seconds(DEPARTURE).cast("string")
    return concat(
        "operator_ref",
        separator,
        departure_minute,
        epoch,
        separator,
        "line_ref",
        separator,
        "vehicle_journey_ref",
    )


def line_hour_partition_key(hour: Column | str = "hour") -> Column:
    """Hash the line and departure hour into a partition key.

    A report shares this key with its duplicates and the rest of its journey, so each partition can be cleaned and
    summarised independently. Only the line code up to its first underscore is hashed,
    because line ``1_2`` with trip ``3`` has the same journey key as line ``1`` with trip ``2_3``.
    """
    return xxhash64(hour, expr(LINE_PARTITION_SQL))
