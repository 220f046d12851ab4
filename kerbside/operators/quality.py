"""Data quality checks on stored reports: missing values, duplicates, out-of-order arrivals and attribute changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by

from kerbside.functions.keys import departure_hour
from kerbside.functions.times import seconds_between, utc_date
from kerbside.operators.cleaning import (
    AT_NULL_ISLAND,
    HAS_JOURNEY,
    DEDUP_KEY,
    TIME_ORDER,
    IS_USABLE,
    journey_reports,
)
from kerbside.scale.frames import join_null_safe, alias_columns
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import last_non_null_before, max_before, lag
from kerbside.schemas import DEPARTURE, JOURNEY, VEHICLE

TRACKED_ATTRIBUTES = ["vehicle_ref", "destination_ref", "direction_ref"]


def location_quality(locations: DataFrame) -> DataFrame:
    """Build a quality scorecard per operator and departure date. A report is counted under every check it fails."""
    keys = ["operator_ref", "departure_date"]
    quality_metrics = {
        "unusable": f"count(*) - count_if({IS_USABLE})",
        "zero_positions": f"count_if({AT_NULL_ISLAND})",
        "keyless": f"count(*) - count_if({HAS_JOURNEY})",
        "no_direction": "count_if(direction_ref IS NULL)",
        "no_vehicle": "count_if(vehicle_ref IS NULL)",
        "bad_bearings": "count(*) - count_if(vehicle_bearing BETWEEN 0 AND 360)",
    }
    with_date = locations.withColumn("departure_date", utc_date(DEPARTURE))
    scorecard = with_date.groupBy(*keys).agg(
        *alias_columns({"reports": "count(*)"} | quality_metrics)
    )

    dedup_groups = locations.withColumn("hour", departure_hour()).groupBy(*DEDUP_KEY)
    deduplicated = dedup_groups.agg(
        min_by("operator_ref", "id").alias("operator_ref")
    ).withColumn("departure_date", utc_date("hour"))
    joined = join_null_safe(
        scorecard, deduplicated.groupBy(*keys).count(), keys, "left"
    )
    return joined.selectExpr(
        *keys, "reports", "reports - coalesce(count, 0) AS repeats", *quality_metrics
    )


def out_of_order_reports(locations: DataFrame) -> DataFrame:
    """Return reports that arrived after a newer report from the same vehicle, with their lateness."""
    reports = locations.select("id", *VEHICLE, "timestamp").dropna()
    arrivals = (
        SkewAwareGroups.by(reports, VEHICLE)
        .scan(["id"], newest_before=max_before("timestamp"))
        .scan(TIME_ORDER, time_before=lag("timestamp"))
    )
    return arrivals.rows.where("timestamp < newest_before").select(
        *reports.columns,
        "newest_before",
        seconds_between("timestamp", "newest_before").alias("lateness_secs"),
        expr("timestamp <=> time_before AS is_repeat"),
    )


def journey_attribute_changes(locations: DataFrame) -> DataFrame:
    """Detect changes of vehicle, destination or direction within a journey, ignoring nulls."""
    previous_values = {
        f"old_{name}": last_non_null_before(name) for name in TRACKED_ATTRIBUTES
    }
    reports = journey_reports(locations).scan(TIME_ORDER, **previous_values).rows
    stack_args = ", ".join(
        f"'{name}', old_{name}, {name}" for name in TRACKED_ATTRIBUTES
    )
    unpivoted = reports.selectExpr(
        "*",
        f"stack({len(TRACKED_ATTRIBUTES)}, {stack_args}) AS (attribute, old_value, new_value)",
    )
    return unpivoted.where("old_value != new_value").select(
        "id", "attribute", JOURNEY, "timestamp", "old_value", "new_value"
    )
