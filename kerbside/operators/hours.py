"""Journey summaries rolled up by departure hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.schemas import JOURNEY, JOURNEY_ATTRIBUTES, SUMMARY

HOUR_METRICS = {
    "num_journeys": "count(*)",
    "num_stationary_mean": "avg(num_points_stationary)",
    "num_stationary_med": median("num_points_stationary"),
    "num_stationary_min": "min(num_points_stationary)",
    "num_stationary_max": "max(num_points_stationary)",
    "num_points_mean": "avg(num_points)",
    "num_points_med": median("num_points"),
    "num_points_max": "max(num_points)",
    "num_points_min": "min(num_points)",
    "time_total_mean_hrs": "avg(time_total_hrs)",
    "time_total_med_hrs": median("time_total_hrs"),
    "time_total_min_hrs": "min(time_total_hrs)",
    "time_total_max_hrs": "max(time_total_hrs)",
    "time_intv_mean": "avg(time_intv_mean)",
    "time_intv_med": "avg(time_intv_med)",
    "time_intv_min": "min(time_intv_min)",
    "time_intv_max": "max(time_intv_max)",
    "dist_total_mean_miles": "avg(dist_total_miles)",
    "dist_total_med_miles": median("dist_total_miles"),
    "dist_total_min_miles": "min(dist_total_miles)",
    "dist_total_max_miles": "max(dist_total_miles)",
    "dist_intv_med_miles": "avg(dist_intv_med_miles)",
    "dist_intv_mean_miles": "avg(dist_intv_mean_miles)",
    "speed_min_mph": "min(speed_min_mph)",
    "speed_max_mph": "max(speed_max_mph)",
    "speed_med_mph": "avg(speed_med_mph)",
    "speed_mean_mph": "avg(speed_mean_mph)",
}


def summarise_hours(
    summaries: DataFrame,
    keys: Sequence[str] = ("direction_ref", "hour"),
    costly: bool = False,
) -> DataFrame:
    """Group by ``keys``, dropping null keys, and return the first journey's attributes and ``HOUR_METRICS``.

    Per-segment medians are averaged across journeys, since segment-level data is no longer available.
    Set ``costly`` if ``summaries`` is computed rather than read from storage.
    """
    groups = SkewAwareGroups.by(
        summaries.select(*SUMMARY.names).dropna(subset=list(keys)), keys, costly=costly
    )
    first_journey = f"min_by(struct({', '.join(JOURNEY_ATTRIBUTES.names)}), {JOURNEY})"
    return groups.aggregate(first_journey=first_journey, **HOUR_METRICS).select(
        "first_journey.*", *HOUR_METRICS
    )
