"""Departure punctuality and headway metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from kerbside.functions.geodesy import geodesic_metres
from kerbside.functions.times import traffic_period, seconds_between, utc_date
from kerbside.operators.cleaning import TIME_ORDER, journey_reports
from kerbside.operators.journeys import describe_journeys
from kerbside.scale.grouped import SkewAwareGroups, Quantile, median
from kerbside.scale.scans import group_first, lag
from kerbside.schemas import DEPARTURE, JOURNEY, VEHICLE

DEPARTURE_RADIUS_METRES = 100
EARLY_SECONDS, LATE_SECONDS = -60, 300


def journey_departures(
    locations: DataFrame, attributes: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per journey with ``left_at``, ``delay_secs`` and the given attributes and aggregates."""
    reports = journey_reports(locations).scan(
        TIME_ORDER, start=group_first("struct(vehicle_lat, vehicle_lon)")
    )
    metres_from_start = geodesic_metres(
        "start.vehicle_lat", "start.vehicle_lon", "vehicle_lat", "vehicle_lon"
    )
    reports = reports.with_columns(
        away_at=when(metres_from_start > DEPARTURE_RADIUS_METRES, col("timestamp"))
    )
    journeys = describe_journeys(
        reports, attributes, left_at="min(away_at)", **aggregates
    )
    return journeys.drop("num_reports").withColumn(
        "delay_secs", seconds_between(DEPARTURE, "left_at")
    )


def departure_punctuality(locations: DataFrame) -> DataFrame:
    """Classify each journey's punctuality by when it first moved beyond ``DEPARTURE_RADIUS_METRES`` from its start."""
    status = f"""CASE WHEN delay_secs IS NULL THEN 'not_seen_leaving' WHEN delay_secs < {EARLY_SECONDS} THEN 'early'
                      WHEN delay_secs > {LATE_SECONDS} THEN 'late' ELSE 'on_time' END"""
    journeys = journey_departures(
        locations, ["operator_ref", "line_ref", "origin_ref", DEPARTURE]
    )
    return journeys.withColumn("status", expr(status))


def line_punctuality(locations: DataFrame) -> DataFrame:
    """Aggregate departure status counts and delay percentiles per operator, line and traffic period."""
    keys = ["operator_ref", "line_ref", "period"]
    journeys = departure_punctuality(locations).withColumn(
        "period", traffic_period(DEPARTURE)
    )
    return SkewAwareGroups.by(
        journeys.select(*keys, "status", "delay_secs"), keys, costly=True
    ).aggregate(
        num_journeys="count(*)",
        **{
            status: f"count_if(status = '{status}')"
            for status in ("early", "on_time", "late", "not_seen_leaving")
        },
        on_time_share="try_divide(count_if(status = 'on_time'), count(delay_secs))",
        median_delay_secs=median("delay_secs"),
        p90_delay_secs=Quantile("delay_secs", 0.9),
    )


def knock_on_delays(locations: DataFrame) -> DataFrame:
    """Compute how much of each late departure's delay accrued while the vehicle was on its previous journey.

    A large ``inherited_secs`` indicates too little recovery time in the timetable, not a problem at the terminal.
    """
    journeys = journey_departures(
        locations, [*VEHICLE, DEPARTURE, "timestamp"], ended_at="max(timestamp)"
    )
    with_previous = SkewAwareGroups.by(
        journeys.dropna(subset=VEHICLE), VEHICLE, costly=True
    ).scan(
        ["timestamp", JOURNEY], before=lag(f"struct({JOURNEY} AS journey, ended_at)")
    )
    overrun_secs = greatest(seconds_between(DEPARTURE, "before.ended_at"), lit(0.0))
    return with_previous.rows.where(col("delay_secs") > LATE_SECONDS).select(
        JOURNEY,
        *VEHICLE,
        col("before.journey").alias("previous_journey"),
        "delay_secs",
        least(overrun_secs, "delay_secs").alias("inherited_secs"),
    )


def line_headways(locations: DataFrame) -> DataFrame:
    """Compute headways and the observed and scheduled average wait per line, terminal and date."""
    keys = ["operator_ref", "line_ref", "origin_ref", "departure_date"]
    journeys = departure_punctuality(locations).dropna(subset=["left_at", "origin_ref"])
    departures = journeys.withColumn("departure_date", utc_date(DEPARTURE)).select(
        *keys, JOURNEY, DEPARTURE, "left_at"
    )
    headways = (
        SkewAwareGroups.by(departures, keys, costly=True)
        .scan(["left_at", JOURNEY], left_before=lag("left_at"))
        .scan([DEPARTURE, JOURNEY], due_before=lag(DEPARTURE))
        .with_columns(
            observed=seconds_between("left_before", "left_at"),
            scheduled=seconds_between("due_before", DEPARTURE),
        )
    )
    return headways.aggregate(
        num_journeys="count(*)",
        min_headway_secs="min(observed)",
        mean_headway_secs="avg(observed)",
        max_headway_secs="max(observed)",
        observed_wait_secs="try_divide(sum(observed * observed), 2 * sum(observed))",
        scheduled_wait_secs="try_divide(sum(scheduled * scheduled), 2 * sum(scheduled))",
    ).where("num_journeys >= 2")
