"""Strict parsers for feed values. Spark's built-in casts also accept forms such as ``1d`` or a bare year."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional surrounding whitespace and exponent. Return null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset (default UTC). Return null if invalid."""
    with_offset = when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_LOCAL_TIME}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")
