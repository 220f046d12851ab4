"""Gap-based sessionisation of reporting intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from kerbside.functions.times import floor_time, seconds_between
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import max_before, sum_before


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap_seconds: int, **measures: str
) -> DataFrame:
    """Merge each key's ``[first_time, last_time]`` intervals that are at most ``max_gap_seconds`` apart.

    A single report is a zero-length interval. ``measures`` must be aggregates that can be reapplied to their own
    output, so that incrementally merging stored intervals with new reports matches a full recompute.
    """
    measures = {
        "first_time": "min(first_time)",
        "last_time": "max(last_time)",
    } | measures
    # Intervals that start in the same gap-sized bucket always merge, so pre-aggregate them before sorting.
    buckets = intervals.groupBy(
        floor_time("first_time", max_gap_seconds).alias("slot"), *keys
    ).agg(*alias_columns(measures))
    gap_seconds = seconds_between("heard_until", "first_time")
    sessionised = (
        SkewAwareGroups.by(buckets, keys, costly=True)
        .scan(["first_time"], heard_until=max_before("last_time"))
        .with_columns(opens=when(gap_seconds <= max_gap_seconds, 0).otherwise(1))
        .scan(["first_time"], opened_before=sum_before("opens"))
    )
    sessions = sessionised.rows.groupBy(*keys, expr("opened_before + opens AS spell"))
    return sessions.agg(*alias_columns(measures)).drop("spell")
