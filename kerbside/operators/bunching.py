"""Detect bus bunching, where buses on the same service run close together.

Reports are self-joined on space-time bins. One side assigns each report to its own bin, and the other replicates
it to every bin in range. Bins use 3D Cartesian coordinates, so the poles and antimeridian need no special handling.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from kerbside.functions.geodesy import EQUATORIAL_RADIUS, FLATTENING, geodesic_metres
from kerbside.functions.times import MICROS
from kerbside.operators.cleaning import AT_NULL_ISLAND, journey_tracks
from kerbside.scale.frames import alias_columns
from kerbside.scale.joins import join_different_owners
from kerbside.scale.scratch import materialise
from kerbside.schemas import JOURNEY

# The ellipsoid's smallest radius of curvature, so distance on this sphere is a lower bound on geodesic distance.
_INNER_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING) ** 2

# Bin sizes as multiples of the search range. Larger bins need less replication but yield more false candidates.
_BOX_LENGTH, _BOX_DURATION = 8, 2


def bus_bunching(
    locations: DataFrame, max_seconds: int = 30, max_metres: float = 200
) -> DataFrame:
    """Find journey pairs with the same operator, line and direction whose reports are close in time and space."""
    tracks = journey_tracks(locations).rows.where(
        f"direction_ref IS NOT NULL AND NOT {AT_NULL_ISLAND}"
    )
    pairs = _find_nearby_pairs(
        materialise(_with_space_time_coordinates(tracks)),
        max_seconds * MICROS,
        ceil(max_metres) + 1,
    )
    distance = geodesic_metres("a.lat", "a.lon", "b.lat", "b.lon")
    pair_keys = {
        "journey_a": "least(a.journey, b.journey)",
        "journey_b": "greatest(a.journey, b.journey)",
    }
    distance_filter = f"FILTER (WHERE metres <= {max_metres})"
    metrics = {
        "close_pairs": f"count(*) {distance_filter}",
        "first_time": f"timestamp_micros(min(a.t) {distance_filter})",
        "last_time": f"timestamp_micros(max(b.t) {distance_filter})",
        "min_metres": "min(metres)",
    }
    return (
        pairs.withColumn("metres", distance)
        .groupBy(*alias_columns(pair_keys))
        .agg(*alias_columns(metrics))
        .where("close_pairs > 0")
    )


def _with_space_time_coordinates(tracks: DataFrame) -> DataFrame:
    lat = "radians(vehicle_lat)"
    lon = "radians(vehicle_lon)"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    return tracks.selectExpr(
        f"{JOURNEY} AS journey",
        "struct(operator_ref, line_ref, direction_ref) AS service",
        "vehicle_lat AS lat",
        "vehicle_lon AS lon",
        "unix_micros(timestamp) AS t",
        *[
            f"int({_INNER_RADIUS}D * {component}) AS {axis}"
            for axis, component in unit_vector.items()
        ],
    )


def _find_nearby_pairs(
    reports: DataFrame, max_micros: int, max_metres: int
) -> DataFrame:
    """Pair reports from different journeys of a service that are in range on every axis, with ``a`` before ``b``."""
    bin_sizes = {"t": _BOX_DURATION * max(max_micros, 1)} | dict.fromkeys(
        "xyz", _BOX_LENGTH * max_metres
    )
    search_ranges = {"t": (0, max_micros)} | dict.fromkeys(
        "xyz", (-max_metres, max_metres)
    )
    binned = replicated = reports
    for axis, bin_size in bin_sizes.items():
        low, high = (
            f"({axis} + {offset}) DIV {bin_size}" for offset in search_ranges[axis]
        )
        bins = expr(f"if({low} = {high}, array({low}), array({low}, {high}))")
        replicated = replicated.withColumn(f"box_{axis}", explode(bins))
        binned = binned.withColumn(f"box_{axis}", expr(f"{axis} DIV {bin_size}"))

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        report = f"struct(journey, lat, lon, t, x, y, z) AS {alias}"
        return df.selectExpr(
            "xxhash64(box_t, box_x, box_y, box_z) AS box",
            "service",
            "journey AS owner",
            report,
        )

    return join_different_owners(
        prepare_join_side(binned, "b"),
        prepare_join_side(replicated, "a"),
        ["box", "service"],
        "b",
    ).where(
        f"""b.t - a.t BETWEEN 0 AND {max_micros} AND (a.t < b.t OR a.journey < b.journey)
            AND greatest(abs(a.x - b.x), abs(a.y - b.y), abs(a.z - b.z)) <= {max_metres}"""
    )
