"""Filter and deduplicate raw position reports, and order them within each journey."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, when

from kerbside.functions.keys import (
    departure_hour,
    journey_date_key,
    journey_key,
    line_hour_partition_key,
)
from kerbside.functions.times import as_utc
from kerbside.scale.frames import alias_columns, union_all
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import Scan, group_size, position
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY, JOURNEY_PARTS, LOCATION

IS_USABLE = "timestamp IS NOT NULL AND vehicle_lat BETWEEN -90 AND 90 AND vehicle_lon BETWEEN -180 AND 180"
HAS_JOURNEY = " AND ".join(f"{part} IS NOT NULL" for part in JOURNEY_PARTS)
AT_NULL_ISLAND = "(vehicle_lat = 0 AND vehicle_lon = 0)"

# Reports that match on these columns are duplicates, regardless of operator, vehicle or trip code.
# The most selective column comes first, because Spark resolves most sort comparisons on the first column alone.
DEDUP_KEY = [
    "timestamp",
    "hour",
    "line_ref",
    "direction_ref",
    "vehicle_lat",
    "vehicle_lon",
    "vehicle_bearing",
]
TIME_ORDER = ["timestamp", "id"]
MIN_REPORTS = 2


def filter_by_departure(
    rows: DataFrame,
    start: date | datetime,
    end: date | datetime,
    column: str = DEPARTURE,
) -> DataFrame:
    """Return rows with ``start <= column < end``. Filtering by departure keeps journeys that cross midnight intact."""
    start, end = as_utc(start), as_utc(end)
    if "departure_date" in rows.columns:
        rows = rows.where(
            col("departure_date").between(
                start.date(), (end - timedelta.resolution).date()
            )
        )
    return rows.where((col(column) >= start) & (col(column) < end))


def filter_by_operators(reports: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the reports from the given operators."""
    return reports.where(col("operator_ref").isin(list(codes)))


def departure_bounds(locations: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest scheduled departures, both null if there are none."""
    return locations.agg(
        F.min(DEPARTURE).alias("first_departure"),
        F.max(DEPARTURE).alias("last_departure"),
    )


def with_journey_keys(locations: DataFrame) -> DataFrame:
    """Add the departure ``hour``, both journey keys and the line-hour partition key ``lane``."""
    hour = departure_hour()
    return locations.withColumns(
        {
            "hour": hour,
            "vehicle_journey_date_ref": journey_date_key(),
            JOURNEY: journey_key(),
            "lane": line_hour_partition_key(hour),
        }
    )


def dedupe_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the lowest id in each group and adding the group size as ``copies``.

    Partial aggregation runs before the shuffle, so a report duplicated millions of times shuffles one row per task.
    """
    groups = locations.withColumn("hour", departure_hour()).groupBy(*DEDUP_KEY)
    deduplicated = groups.agg(
        min_by(struct(*locations.columns), "id").alias("report"),
        count("*").alias("copies"),
    )
    return deduplicated.select("report.*", "copies")


def group_reports(locations: DataFrame) -> SkewAwareGroups:
    """Deduplicate the usable reports that have a departure, and group them by partition key and journey key.

    A single shuffle on the partition key ``lane`` serves both deduplication and all later per-journey work.
    Skewed partitions too large for one task are shuffled twice instead: by deduplication key, after map-side
    deduplication, and then by journey. They are materialised in between, so that detecting and splitting
    oversized journeys reads only those partitions.
    """
    return _group_by_lane(locations.select(*LOCATION.names), _drop_repeats)


def _group_by_lane(
    locations: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> SkewAwareGroups:
    partitions = SkewAwareGroups.dealt(
        with_journey_keys(locations.where(f"{IS_USABLE} AND {DEPARTURE} IS NOT NULL")),
        ["lane"],
    )
    keys = ["lane", JOURNEY]
    non_skewed = deduplicate(union_all(partitions.small))
    if not partitions.large:
        return SkewAwareGroups(keys, [non_skewed], [])
    skewed = SkewAwareGroups.dealt(
        materialise(deduplicate(union_all(partitions.large))), keys
    )
    return SkewAwareGroups(keys, [non_skewed, *skewed.small], skewed.large)


def _drop_repeats(reports: DataFrame, *within: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*DEDUP_KEY, "lane", *within).orderBy("id")
    )
    deduplicated = (
        reports.withColumn("arrival", row_number).where("arrival = 1").drop("arrival")
    )
    # Recompute the long string keys here to keep them out of the shuffle and sort.
    return deduplicated.withColumns(
        {"vehicle_journey_date_ref": journey_date_key(), JOURNEY: journey_key()}
    )


def journey_reports(locations: DataFrame) -> SkewAwareGroups:
    """Apply ``group_reports`` and drop reports without a journey key. Single-report journeys are kept."""
    return group_reports(locations).where(HAS_JOURNEY)


def revised_journey_reports(stored: DataFrame, new: DataFrame) -> SkewAwareGroups:
    """Compute ``journey_reports`` both before and after merging ``new`` reports into the ``stored`` ones.

    The ``before`` and ``after`` columns flag which results contain each report. Both share a single shuffle.
    """
    stored, new = (df.select(*LOCATION.names) for df in (stored, new))
    combined = stored.withColumn("before", lit(True)).union(
        new.withColumn("before", lit(False))
    )
    return _group_by_lane(combined, _deduplicate_before_and_after).where(HAS_JOURNEY)


def _deduplicate_before_and_after(reports: DataFrame) -> DataFrame:
    # At most two rows remain per key: the first stored and the first new report. Ties go to the stored report.
    precedence = expr("struct(id, NOT before AS is_new)")
    is_first = precedence == F.min(precedence).over(
        Window.partitionBy(*DEDUP_KEY, "lane")
    )
    return (
        _drop_repeats(reports, "before")
        .withColumn("after", is_first)
        .where("before OR after")
    )


def journey_tracks(
    locations: DataFrame, min_reports: int = MIN_REPORTS, **scans: Scan
) -> SkewAwareGroups:
    """Return reports of journeys with at least ``min_reports``, adding ``seq``, ``num_reports`` and any ``scans``."""
    numbered = journey_reports(locations).scan(
        TIME_ORDER, seq=position(), num_reports=group_size(), **scans
    )
    return numbered.where(col("num_reports") >= min_reports)


def clean_locations(locations: DataFrame, min_reports: int = MIN_REPORTS) -> DataFrame:
    """Drop unusable reports, duplicates and short journeys, and add the keys and a time-ordered ``seq``.

    Reports without a journey key are kept with a null ``seq``.
    """
    numbered = (
        group_reports(locations)
        .scan(TIME_ORDER, seq=position(), num_reports=group_size())
        .rows
    )
    is_key_null = col(JOURNEY).isNull()
    return numbered.where(is_key_null | (col("num_reports") >= min_reports)).select(
        *LOCATION.names,
        "hour",
        "vehicle_journey_date_ref",
        JOURNEY,
        when(~is_key_null, col("seq")).alias("seq"),
    )


def journey_report_counts(
    locations: DataFrame, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Return each journey's report count after every cleaning step, and whether it qualifies for a summary."""
    metrics = {"raw": "count(*)", "usable": f"count_if({IS_USABLE})"}
    partial_counts = (
        locations.where(HAS_JOURNEY)
        .groupBy(*JOURNEY_PARTS)
        .agg(*alias_columns(metrics))
        .withColumn(JOURNEY, journey_key())
    )
    raw_counts = partial_counts.groupBy(JOURNEY).agg(
        F.sum("raw").alias("raw_reports"), F.sum("usable").alias("usable_reports")
    )
    clean_counts = journey_reports(locations).aggregate(
        kept="count(*)", time_passes="min(timestamp) < max(timestamp)"
    )
    num_clean_reports = coalesce("kept", lit(0))
    outcome = when(num_clean_reports < min_reports, "too_short").when(
        col("time_passes"), "summarised"
    )
    return raw_counts.join(clean_counts, JOURNEY, "left").select(
        *raw_counts.columns,
        num_clean_reports.alias("kept_reports"),
        outcome.otherwise("no_elapsed_time").alias("outcome"),
    )
