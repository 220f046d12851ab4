"""Estimate a centre line for each route from noisy GPS tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lag, lead, lit, struct

from kerbside.functions.geodesy import geodesic_miles
from kerbside.operators.cleaning import AT_NULL_ISLAND, TIME_ORDER
from kerbside.operators.journeys import PLAUSIBLE_MPH, STATIONARY_MPH
from kerbside.operators.routes import routed_segments
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scans import group_sum, sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import ROUTE

_AXES = ("lat", "lon")


def route_shapes(
    locations: DataFrame, steps: int = 50, length_tolerance: float = 0.15
) -> DataFrame:
    """Return each route's centre line as ``steps + 1`` vertices with their cumulative distance.

    Each vertex is the median position of the tracks at a given fraction of their length. Only tracks within
    ``length_tolerance`` of the route's median length are used, which excludes partial tracks and long diversions.
    """
    samples = materialise(_sample_tracks(locations, steps))
    deviation = F.abs(col("track_length") / col("usual_length") - 1)
    inliers = samples.join(
        _compute_median_lengths(samples.where("vertex = 0")), ROUTE
    ).where(deviation <= length_tolerance)
    vertex_groups = SkewAwareGroups.by(inliers, [*ROUTE, "vertex"], sized_like=samples)
    return _smooth_vertices(
        vertex_groups.aggregate(
            num_journeys="count(*)", lat=median("lat"), lon=median("lon")
        )
    )


def _sample_tracks(locations: DataFrame, steps: int) -> DataFrame:
    """Resample each track at equal distance intervals, excluding stationary segments and GPS jumps."""
    moving_segments = (
        routed_segments(locations.where(f"NOT {AT_NULL_ISLAND}"))
        .where(col("speed_mph").between(STATIONARY_MPH, PLAUSIBLE_MPH))
        # Integer millionths of a mile keep the running sum exact, so each sample falls in exactly one segment.
        .with_columns(length="ceil(dist_miles * 1e6)")
        .scan(TIME_ORDER, before=sum_before("length"), track_length=group_sum("length"))
    )
    first_vertex = f"int(if(before = 0, 0, before * {steps} DIV track_length + 1))"
    last_vertex = f"int((before + length) * {steps} DIV track_length)"
    fraction = f"(vertex * track_length / {steps} - before) / length"
    position = {
        axis: f"start_{axis} + {fraction} * (vehicle_{axis} - start_{axis})"
        for axis in _AXES
    }
    return (
        moving_segments.rows.where(f"{first_vertex} <= {last_vertex}")
        .withColumn("vertex", explode(expr(f"sequence({first_vertex}, {last_vertex})")))
        .select(*ROUTE, "vertex", "track_length", *alias_columns(position))
    )


def _compute_median_lengths(tracks: DataFrame) -> DataFrame:
    """Return each route's upper median track length, which unlike an interpolated median matches a real track."""
    medians = SkewAwareGroups.by(tracks, ROUTE).aggregate(middle=median("track_length"))
    upper_half = tracks.join(medians, ROUTE).where("track_length >= middle")
    return upper_half.groupBy(*ROUTE).agg(F.min("track_length").alias("usual_length"))


def _smooth_vertices(vertices: DataFrame) -> DataFrame:
    """Smooth interior vertices with cubic B-spline weights and add the cumulative distance along the line."""
    route_window = Window.partitionBy(*ROUTE).orderBy("vertex")
    smoothed = {
        axis: (
            lag(axis).over(route_window) + 4 * col(axis) + lead(axis).over(route_window)
        )
        / 6
        for axis in _AXES
    }
    segment_miles = coalesce(
        geodesic_miles("before.lat", "before.lon", "lat", "lon"), lit(0.0)
    )
    return (
        vertices.withColumns(
            {axis: coalesce(coord, axis) for axis, coord in smoothed.items()}
        )
        .withColumn("before", lag(struct(*_AXES)).over(route_window))
        .select(
            *ROUTE,
            "vertex",
            *_AXES,
            F.sum(segment_miles).over(route_window).alias("miles_along"),
            "num_journeys",
        )
    )
