"""Window functions that give exact results when a group is split into consecutive chunks.

Each is evaluated within every chunk, then again over one summary row per chunk, and the two
results are combined. ``SkewAwareGroups.scan`` runs them.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from kerbside.scale.frames import as_column


class Scan(NamedTuple):
    """A window function whose state can be carried across chunks.

    ``over(value, window)`` evaluates it, ``summarise(value, order)`` aggregates a chunk to the one value
    that other chunks need, and ``combine(inside, carried)`` merges the within-chunk and cross-chunk results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag(value: Column | str) -> Scan:
    """Get ``value`` from the previous row. It must not be null; wrap nullable columns in a struct."""
    return Scan(
        as_column(value), lambda v, window: F.lag(v).over(window), max_by, coalesce
    )


def lead(value: Column | str) -> Scan:
    """Get ``value`` from the next row. It must not be null; wrap nullable columns in a struct."""
    return Scan(
        as_column(value), lambda v, window: F.lead(v).over(window), min_by, coalesce
    )


def last_non_null_before(value: Column | str) -> Scan:
    """Get the last non-null ``value`` in the preceding rows."""
    return Scan(
        as_column(value),
        lambda v, window: last(v, ignorenulls=True).over(_preceding_frame(window)),
        lambda v, order: max_by(v, when(v.isNotNull(), order)),
        coalesce,
    )


def sum_before(value: Column | str) -> Scan:
    """Compute the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return Scan(as_column(value), _sum_before, _sum, operator.add)


def max_before(value: Column | str) -> Scan:
    """Compute the maximum ``value`` over the preceding rows."""
    return Scan(
        as_column(value),
        lambda v, window: F.max(v).over(_preceding_frame(window)),
        _max,
        greatest,
    )


def position() -> Scan:
    """Compute the 1-based row number within the group."""
    return Scan(
        lit(1),
        lambda v, window: _sum_before(v, window) + 1,
        _sum,
        lambda row_number, chunk_start: row_number + chunk_start - 1,
    )


def group_first(value: Column | str) -> Scan:
    """Get ``value`` from the group's first row."""
    return Scan(
        as_column(value),
        lambda v, window: first(v).over(_unbounded_frame(window)),
        min_by,
        _take_carried,
    )


def group_max(value: Column | str) -> Scan:
    """Compute the maximum ``value`` over the group."""
    return Scan(
        as_column(value),
        lambda v, window: F.max(v).over(_unbounded_frame(window)),
        _max,
        _take_carried,
    )


def group_sum(value: Column | str) -> Scan:
    """Compute the sum of ``value`` over the group."""
    return Scan(
        as_column(value),
        lambda v, window: F.sum(v).over(_unbounded_frame(window)),
        _sum,
        _take_carried,
    )


def group_size() -> Scan:
    """Count the rows in the group."""
    return group_sum(lit(1))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_frame(window)), lit(0))


def _sum(value: Column, _order: Column) -> Column:
    return F.sum(value)


def _max(value: Column, _order: Column) -> Column:
    return F.max(value)


def _take_carried(_inside: Column, carried: Column) -> Column:
    return carried
