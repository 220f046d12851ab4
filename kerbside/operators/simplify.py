"""Track simplification using the Douglas-Peucker algorithm (1973)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from kerbside.functions.geodesy import METRES_PER_DEGREE
from kerbside.operators.cleaning import TIME_ORDER, journey_tracks
from kerbside.scale.frames import union_all
from kerbside.scale.grouped import SkewAwareGroups, max_group_rows
from kerbside.scale.scans import group_first, position
from kerbside.scale.scratch import materialise
from kerbside.schemas import JOURNEY

_POINT_COLUMNS = ["seq", "id", "timestamp", "vehicle_lat", "vehicle_lon", "x", "y"]


def simplify_tracks(locations: DataFrame, tolerance_metres: float = 25.0) -> DataFrame:
    """Return the reports that approximate each journey within the tolerance, with a 1-based ``vertex`` index.

    Journeys that fit in one task are simplified in batches with NumPy. Longer journeys are first split at their
    farthest points in distributed passes, exactly as Douglas-Peucker would, until every segment fits.
    """
    tracks = journey_tracks(
        locations, first_lat=group_first("vehicle_lat")
    ).with_columns(
        x=f"vehicle_lon * {METRES_PER_DEGREE} * cos(radians(first_lat))",
        y=f"vehicle_lat * {METRES_PER_DEGREE}",
    )
    simplified = [
        _simplify_groups(part, tracks.keys, tolerance_metres) for part in tracks.small
    ]
    simplified += [
        _simplify_long_tracks(part, tolerance_metres) for part in tracks.large
    ]
    columns = [
        "id",
        JOURNEY,
        "int(vertex) AS vertex",
        "timestamp",
        "vehicle_lat",
        "vehicle_lon",
    ]
    return union_all(part.selectExpr(*columns) for part in simplified)


def _simplify_groups(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    @arrow_udf("ARRAY<BOOLEAN>")
    def compute_vertex_mask(x: pa.Array, y: pa.Array) -> pa.Array:
        offsets = x.offsets.to_numpy() - x.offsets[0].as_py()
        return pa.ListArray.from_arrays(
            offsets,
            mark_vertices(
                x.flatten().to_numpy(), y.flatten().to_numpy(), offsets, tolerance
            ),
        )

    polylines = points.groupBy(*keys).agg(
        sort_array(collect_list(struct(*_POINT_COLUMNS))).alias("line")
    )
    marked = polylines.withColumn("needed", compute_vertex_mask("line.x", "line.y"))
    vertices = marked.selectExpr(
        JOURNEY,
        "posexplode(filter(line, (point, place) -> needed[place])) AS (place, point)",
    )
    return vertices.selectExpr(JOURNEY, "place + 1 AS vertex", "point.*")


def mark_vertices(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep in the concatenated polylines delimited by ``offsets``.

    Each iteration processes one recursion level for all polylines at once.
    """
    keep_mask = np.zeros(len(x), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
    candidates = np.flatnonzero(~keep_mask)
    line_idx = np.searchsorted(offsets, candidates, side="right")
    left = offsets[line_idx - 1]
    right = offsets[line_idx] - 1
    while len(candidates):
        px = x[candidates] - x[left]
        py = y[candidates] - y[left]
        dx = x[right] - x[left]
        dy = y[right] - y[left]
        length_sq = dx * dx + dy * dy
        projection = np.clip(
            (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
        )
        distance = np.hypot(px - projection * dx, py - projection * dy)

        is_segment_start = np.diff(left, prepend=-1) > 0
        starts = np.flatnonzero(is_segment_start)
        segment_idx = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, starts)[segment_idx]
        split_idx = np.minimum.reduceat(
            np.where(distance == max_distance, candidates, len(x)), starts
        )[segment_idx]
        keep_mask[split_idx[max_distance > tolerance]] = True

        is_pending = (max_distance > tolerance) & (candidates != split_idx)
        left = np.where(candidates > split_idx, split_idx, left)[is_pending]
        right = np.where(candidates < split_idx, split_idx, right)[is_pending]
        candidates = candidates[is_pending]
    return keep_mask


def _simplify_long_tracks(tracks: DataFrame, tolerance: float) -> DataFrame:
    max_rows = max_group_rows(tracks.sparkSession)
    points = materialise(
        tracks.selectExpr(JOURNEY, *_POINT_COLUMNS, f"seq DIV {max_rows} AS block")
    )

    def join_points(segments: DataFrame) -> DataFrame:
        blocks = segments.selectExpr(
            "*",
            f"explode(sequence(a.seq DIV {max_rows}, b.seq DIV {max_rows})) AS block",
        )
        return points.join(blocks, [JOURNEY, "block"]).where(
            "seq BETWEEN a.seq AND b.seq"
        )

    px = "(x - a.x)"
    py = "(y - a.y)"
    dx = "(b.x - a.x)"
    dy = "(b.y - a.y)"
    projection = f"least(1, greatest(0, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    distance = f"hypot({px} - {projection} * {dx}, {py} - {projection} * {dy})"
    farthest = f"max(struct({distance} AS away, -seq, struct(seq, x, y) AS point))"
    subsegments = "array(struct(a, far.point AS b, false AS straight), struct(far.point AS a, b, false AS straight))"
    needs_split = f"b.seq - a.seq > {max_rows} AND NOT straight"

    endpoints = points.groupBy(JOURNEY).agg(
        expr("min(struct(seq, x, y)) AS a"), expr("max(struct(seq, x, y)) AS b")
    )
    segments = materialise(endpoints.withColumn("straight", lit(False)))
    while not segments.where(needs_split).isEmpty():
        split_points = (
            join_points(segments.where(needs_split))
            .groupBy(JOURNEY, "a", "b")
            .agg(expr(f"{farthest} AS far"))
        )
        split_segments = split_points.selectExpr(
            JOURNEY,
            f"inline(if(far.away > {tolerance}, {subsegments}, array(struct(a, b, true AS straight))))",
        )
        segments = materialise(
            segments.where(f"NOT ({needs_split})").unionByName(split_segments)
        )

    remaining = (
        join_points(segments)
        .where("NOT straight OR seq IN (a.seq, b.seq)")
        .withColumn("stretch", col("a.seq"))
    )
    vertices = (
        _simplify_groups(remaining, [JOURNEY, "stretch"], tolerance)
        .drop("vertex")
        .dropDuplicates(["id"])
    )
    return (
        SkewAwareGroups.by(vertices, [JOURNEY], costly=True)
        .scan(TIME_ORDER, vertex=position())
        .rows
    )
