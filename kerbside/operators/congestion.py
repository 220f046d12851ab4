"""Congestion analysis: dwell episodes, speeds per grid cell and stationary hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from kerbside.functions.grid import STOP_GRID, STREET_GRID
from kerbside.functions.times import hour_of_day, seconds_between
from kerbside.operators.cleaning import TIME_ORDER
from kerbside.operators.journeys import (
    MAX_GAP_SECONDS,
    PLAUSIBLE_MPH,
    STATIONARY_MPH,
    group_segments,
    hours_below,
)
from kerbside.scale.frames import alias_columns
from kerbside.scale.graphs import connected_components
from kerbside.scale.scans import lead, lag, sum_before
from kerbside.scale.scratch import materialise
from kerbside.schemas import JOURNEY


def dwell_episodes(
    locations: DataFrame, stationary_mph: float = STATIONARY_MPH
) -> DataFrame:
    """Merge each journey's consecutive stationary segments into dwell episodes with a location and duration."""
    stationary_segments = (
        group_segments(locations)
        .with_columns(still=coalesce(col("speed_mph") < stationary_mph, lit(False)))
        .scan(TIME_ORDER, still_before=lag("still"), still_after=lead("still"))
        .where("still")
        .with_columns(opens="int(still_before IS NOT TRUE)")
        .scan(TIME_ORDER, opened_before=sum_before("opens"))
    )
    metrics = {
        "start_time": "min(start_time)",
        "end_time": "max(timestamp)",
        "seconds": seconds_between(F.min("start_time"), F.max("timestamp")),
        "num_segments": "count(*)",
        "vehicle_lat": "min_by(start_lat, start_time)",
        "vehicle_lon": "min_by(start_lon, start_time)",
        "at_terminal": "max(still_before IS NULL OR still_after IS NULL)",
    }
    episodes = stationary_segments.rows.groupBy(
        *stationary_segments.keys, expr("int(opened_before + opens) AS episode")
    ).agg(*alias_columns(metrics))
    return episodes.select(JOURNEY, "episode", *metrics)


def congestion_grid(locations: DataFrame) -> DataFrame:
    """Aggregate speed and stationary time by grid cell and hour of day, excluding reporting gaps and GPS jumps."""
    segments = group_segments(locations).rows
    is_plausible = (seconds_between("start_time", "timestamp") <= MAX_GAP_SECONDS) & (
        col("speed_mph") <= PLAUSIBLE_MPH
    )
    group_keys = {
        "cell_y": STREET_GRID.y("start_lat"),
        "cell_x": STREET_GRID.x("start_lon"),
        "hour_num": hour_of_day("start_time"),
    }
    metrics = {
        "num_segments": "count(*)",
        "num_journeys": f"count(DISTINCT {JOURNEY})",
        "miles": "sum(dist_miles)",
        "hours": "sum(time_hrs)",
        "speed_mph": "sum(dist_miles) / sum(time_hrs)",
        "stationary_share": hours_below(STATIONARY_MPH) / F.sum("time_hrs"),
    }
    return (
        segments.where(is_plausible)
        .groupBy(*alias_columns(group_keys))
        .agg(*alias_columns(metrics))
    )


def stationary_hotspots(locations: DataFrame, min_journeys: int = 3) -> DataFrame:
    """Find connected components of grid cells that each have at least ``min_journeys`` journeys stop in them."""
    stationary_segments = group_segments(locations).where(
        col("speed_mph") < STATIONARY_MPH
    )
    cell_keys = {
        "node": STOP_GRID.cell("start_lat", "start_lon"),
        "cell_y": STOP_GRID.y("start_lat"),
        "cell_x": STOP_GRID.x("start_lon"),
    }
    partial_sums = {
        "segments": "count(*)",
        "hours": "sum(time_hrs)",
        "lats": "sum(start_lat)",
        "lons": "sum(start_lon)",
    }
    journey_cells = materialise(
        stationary_segments.rows.groupBy(
            *stationary_segments.keys, *alias_columns(cell_keys)
        ).agg(*alias_columns(partial_sums))
    )

    dense_cells = (
        journey_cells.groupBy("node")
        .count()
        .where(col("count") >= min_journeys)
        .select("node")
    )
    # Checking only the eastern and three northern neighbours yields each adjacent pair exactly once.
    offsets = [
        1,
        STOP_GRID.row_stride - 1,
        STOP_GRID.row_stride,
        STOP_GRID.row_stride + 1,
    ]
    neighbours = dense_cells.select(
        col("node").alias("a"),
        explode(array(*[col("node") + offset for offset in offsets])).alias("b"),
    )
    hotspots = connected_components(
        dense_cells, neighbours.join(dense_cells.toDF("b"), "b")
    )

    metrics = {
        "cell_y": "min_by(cell_y, node)",
        "cell_x": "min_by(cell_x, node)",
        "num_cells": "count(DISTINCT node)",
        "num_segments": "sum(segments)",
        "num_journeys": f"count(DISTINCT {JOURNEY})",
        "stationary_hrs": "sum(hours)",
        "centre_lat": "sum(lats) / sum(segments)",
        "centre_lon": "sum(lons) / sum(segments)",
    }
    return (
        journey_cells.join(hotspots, "node")
        .groupBy("component")
        .agg(*alias_columns(metrics))
        .drop("component")
    )
