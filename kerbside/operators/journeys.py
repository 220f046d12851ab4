"""Build segments between consecutive reports and aggregate them into journey summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from kerbside.functions.geodesy import geodesic_miles
from kerbside.functions.keys import departure_hour, journey_date_key
from kerbside.functions.times import hours_between
from kerbside.operators.cleaning import MIN_REPORTS, TIME_ORDER, journey_reports
from kerbside.scale.grouped import SkewAwareGroups, Quantile, median
from kerbside.scale.scans import lag
from kerbside.schemas import DEPARTURE, JOURNEY, SUMMARY

STATIONARY_MPH = 1.0

# Faster segments are GPS jumps and longer ones are reporting gaps; neither reflects how the bus actually moved.
PLAUSIBLE_MPH = 80.0
MAX_GAP_SECONDS = 300

SEGMENT_COLUMNS = [
    "to_id",
    "from_id",
    JOURNEY,
    "start_time",
    "end_time",
    "time_hrs",
    "dist_miles",
    "speed_mph",
]

# Journey attributes taken from the first report, even when null.
FIRST_REPORT_COLUMNS = [
    "operator_ref",
    "line_ref",
    "direction_ref",
    "origin_ref",
    "origin_name",
    "destination_ref",
    "destination_name",
    "vehicle_ref",
    "vehicle_journey_ref",
    DEPARTURE,
]


def pair_reports(reports: SkewAwareGroups) -> SkewAwareGroups:
    """Add ``from_id``, ``start_time``, ``start_lat`` and ``start_lon`` from the journey's previous report."""
    paired = reports.scan(
        TIME_ORDER, _before=lag("struct(id, timestamp, vehicle_lat, vehicle_lon)")
    )
    return paired.with_columns(
        from_id="_before.id",
        start_time="_before.timestamp",
        start_lat="_before.vehicle_lat",
        start_lon="_before.vehicle_lon",
    ).transform(lambda df: df.drop("_before"))


def measure_segments(reports: SkewAwareGroups) -> SkewAwareGroups:
    """Add ``time_hrs``, ``dist_miles`` and ``speed_mph`` for the segment ending at each report.

    All three are null for a journey's first report and for a report with the same timestamp as the
    previous one. Such a report is still the start of the next segment.
    """
    has_elapsed_time = expr("start_time < timestamp")
    segments = pair_reports(reports).with_columns(
        time_hrs=when(has_elapsed_time, hours_between("start_time", "timestamp")),
        dist_miles=when(
            has_elapsed_time,
            geodesic_miles("start_lat", "start_lon", "vehicle_lat", "vehicle_lon"),
        ),
    )
    return segments.with_columns(speed_mph="dist_miles / time_hrs")


def group_segments(locations: DataFrame) -> SkewAwareGroups:
    """Return segments grouped by journey, each represented by its end report."""
    return measure_segments(journey_reports(locations)).where("start_time < timestamp")


def journey_segments(locations: DataFrame) -> DataFrame:
    """Return the uncapped duration, geodesic distance and speed between consecutive reports of each journey."""
    segments = group_segments(locations).rows
    return segments.withColumnsRenamed({"id": "to_id", "timestamp": "end_time"}).select(
        *SEGMENT_COLUMNS
    )


def describe_journeys(
    reports: SkewAwareGroups,
    attributes: Sequence[str],
    min_reports: int = MIN_REPORTS,
    **metrics: Column | str | Quantile,
) -> DataFrame:
    """Return one row per journey with its key, its first report's ``attributes``, ``num_reports`` and ``metrics``."""
    first_report = f"min_by(struct({', '.join(attributes)}), struct(timestamp, id))"
    journeys = reports.aggregate(
        first_report=first_report, num_reports="count(*)", **metrics
    )
    return journeys.where(col("num_reports") >= min_reports).select(
        JOURNEY, "first_report.*", "num_reports", *metrics
    )


def summarise_journeys(
    reports: SkewAwareGroups,
    stationary_mph: float = STATIONARY_MPH,
    min_reports: int = MIN_REPORTS,
) -> DataFrame:
    """Return the summary columns and ``operator_ref`` for each journey with at least one segment.

    ``num_points`` counts segments, medians are exact, and ``speed_mean_mph`` is the unweighted mean of
    the segment speeds rather than total distance over total time.
    """
    journeys = describe_journeys(
        measure_segments(reports),
        FIRST_REPORT_COLUMNS,
        min_reports,
        num_points_stationary=count_if(col("speed_mph") < stationary_mph),
        num_points="count(time_hrs)",
        time_intv_med=median("time_hrs"),
        time_total_hrs="sum(time_hrs)",
        time_intv_mean="avg(time_hrs)",
        time_intv_min="min(time_hrs)",
        time_intv_max="max(time_hrs)",
        dist_total_miles="sum(dist_miles)",
        dist_intv_med_miles=median("dist_miles"),
        dist_intv_mean_miles="avg(dist_miles)",
        speed_min_mph="min(speed_mph)",
        speed_max_mph="max(speed_mph)",
        speed_med_mph=median("speed_mph"),
        speed_mean_mph="avg(speed_mph)",
    )
    summaries = journeys.withColumns(
        {"hour": departure_hour(), "vehicle_journey_date_ref": journey_date_key()}
    )
    return summaries.where("num_points > 0").select(*SUMMARY.names, "operator_ref")


def locations_to_journeys(
    locations: DataFrame,
    stationary_mph: float = STATIONARY_MPH,
    min_reports: int = MIN_REPORTS,
) -> DataFrame:
    """Aggregate raw reports into one summary per journey: duration, distance, speed and stationary segment count."""
    return summarise_journeys(
        journey_reports(locations), stationary_mph, min_reports
    ).drop("operator_ref")


def plausible_journey_totals(locations: DataFrame) -> DataFrame:
    """Compute each journey's distance and speed excluding GPS jumps, since one jump can add thousands of miles."""
    is_plausible = f"speed_mph <= {PLAUSIBLE_MPH}"
    miles, hours = (
        f"sum(if({is_plausible}, {name}, 0D))" for name in ("dist_miles", "time_hrs")
    )
    totals = {
        "num_points": "count(*)",
        "num_jumps": f"count(*) - count_if({is_plausible})",
        "dist_total_miles": "sum(dist_miles)",
        "plausible_miles": miles,
        "plausible_hrs": hours,
        "plausible_mph": f"try_divide({miles}, {hours})",
    }
    return group_segments(locations).aggregate(**totals).select(JOURNEY, *totals)


def stationary_counts(
    locations: DataFrame, thresholds_mph: Sequence[int] = (1, 2, 3, 5)
) -> DataFrame:
    """Return each journey's stationary segment count and stationary hours for each speed threshold."""
    threshold_metrics = [
        struct(
            lit(threshold).alias("threshold_mph"),
            count("*").alias("num_points"),
            count_if(col("speed_mph") < threshold).alias("num_points_stationary"),
            hours_below(threshold).alias("stationary_hrs"),
        )
        for threshold in thresholds_mph
    ]
    return (
        group_segments(locations)
        .aggregate(tallies=array(*threshold_metrics))
        .select(JOURNEY, inline("tallies"))
    )


def hours_below(threshold_mph: float) -> Column:
    """Return an aggregate that sums the hours in segments slower than ``threshold_mph``, or 0 if there are none."""
    return F.sum(when(col("speed_mph") < threshold_mph, col("time_hrs")).otherwise(0.0))
