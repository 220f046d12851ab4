"""Rank journeys by how far their path and speed deviate from their route's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, least, lit, log1p

from kerbside.functions.grid import STREET_GRID
from kerbside.operators.journeys import PLAUSIBLE_MPH
from kerbside.operators.routes import routed_segments
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups
from kerbside.scale.scans import position
from kerbside.scale.scratch import materialise
from kerbside.schemas import JOURNEY, ROUTE

# Minimum standard deviation of log speed in a cell, so a few similar journeys don't inflate the z-scores of others.
_MIN_LOG_SPEED_STDDEV = 0.25

_ROUTE_CELL_KEYS = [*ROUTE, "cell"]


def score_track_anomalies(locations: DataFrame, min_journeys: int = 5) -> DataFrame:
    """Score each journey that has a route, and rank it within the route, most anomalous first.

    Each journey is compared per grid cell with a leave-one-out baseline for its route. ``path_score`` is
    the mean surprisal, in nats, of the cells it visits. ``pace_score`` is the root mean square z-score
    of its log speed in those cells. ``anomaly_score`` is their sum. Routes with fewer than ``min_journeys``
    have no baseline, and their journeys get null scores.
    """
    visits = materialise(_aggregate_cell_visits(locations))
    baseline_mean = "try_divide(pace_sum - capped_pace, others)"
    baseline_variance = f"try_divide(pace_squares - pow(capped_pace, 2), others) - pow({baseline_mean}, 2)"
    z_squared = f"pow(pace - {baseline_mean}, 2) / ({baseline_variance} + {_MIN_LOG_SPEED_STDDEV**2})"
    has_baseline = f"route_journeys >= {min_journeys}"
    score_exprs = {
        "num_cells": "count(*)",
        "path_score": f"avg(ln((route_journeys - 0.5D) / (others + 0.5D))) FILTER (WHERE {has_baseline})",
        # Use a neutral pace score in cells no other journey visited; the path score already penalises them.
        "pace_score": f"sqrt(avg(coalesce({z_squared}, 1D)) FILTER (WHERE {has_baseline}))",
    }
    journeys = (
        visits.join(_aggregate_cell_baselines(visits), _ROUTE_CELL_KEYS)
        .groupBy(JOURNEY, *ROUTE, "route_journeys")
        .agg(*alias_columns(score_exprs))
        .withColumn("anomaly_score", col("path_score") + col("pace_score"))
    )
    by_route = SkewAwareGroups.by(
        journeys.withColumn("normality", -col("anomaly_score")), ROUTE, costly=True
    )
    ranked = by_route.scan(["normality", JOURNEY], place=position()).rows
    return ranked.selectExpr(
        *journeys.columns, f"if({has_baseline}, place, NULL) AS rank_in_route"
    )


def _aggregate_cell_visits(locations: DataFrame) -> DataFrame:
    """Return one row per journey and grid cell, with its log speed as ``pace``."""
    segments = routed_segments(locations).with_columns(
        cell=STREET_GRID.cell("start_lat", "start_lon")
    )
    log_speed = expr("log1p(coalesce(sum(dist_miles), 0) / sum(time_hrs)) AS pace")
    visits = segments.rows.groupBy(*segments.keys, *_ROUTE_CELL_KEYS).agg(log_speed)
    # Cap the speed used for baselines so a GPS jump flags its own journey without inflating the variance for others.
    return visits.withColumn("capped_pace", least("pace", log1p(lit(PLAUSIBLE_MPH))))


def _aggregate_cell_baselines(visits: DataFrame) -> DataFrame:
    """Compute the sums per route and cell needed for leave-one-out statistics."""
    aggregations = {
        "others": "count(*) - 1",
        "pace_sum": "sum(capped_pace)",
        "pace_squares": "sum(pow(capped_pace, 2))",
    }
    journey_counts = visits.groupBy(*ROUTE).agg(
        count_distinct(JOURNEY).alias("route_journeys")
    )
    return (
        visits.groupBy(*_ROUTE_CELL_KEYS)
        .agg(*alias_columns(aggregations))
        .join(journey_counts, ROUTE)
    )
