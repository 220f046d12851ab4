"""Journey track resampling and GeoJSON conversion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from kerbside.functions.times import MINUTE, next_tick_index, seconds_between
from kerbside.operators.cleaning import journey_reports
from kerbside.operators.journeys import (
    MAX_GAP_SECONDS,
    describe_journeys,
    group_segments,
)
from kerbside.scale.frames import alias_columns
from kerbside.schemas import JOURNEY


def resample_journeys(locations: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Interpolate each journey's position onto a shared time grid. Gaps over ``MAX_GAP_SECONDS`` are not filled."""
    first_tick = next_tick_index("start_time", step_seconds)
    last_tick = next_tick_index("timestamp", step_seconds) - 1
    duration = seconds_between("start_time", "timestamp")
    segments = group_segments(locations).rows.where(
        (duration <= MAX_GAP_SECONDS) & (first_tick <= last_tick)
    )
    sample_time = timestamp_seconds(col("tick") * step_seconds)
    fraction = seconds_between("start_time", sample_time) / duration
    position = {
        f"vehicle_{axis}": col(f"start_{axis}")
        + fraction * expr(f"vehicle_{axis} - start_{axis}")
        for axis in ("lat", "lon")
    }
    ticks = segments.withColumn("tick", explode(sequence(first_tick, last_tick)))
    return ticks.select(
        JOURNEY, sample_time.alias("sample_time"), *alias_columns(position), "speed_mph"
    )


def track_features(locations: DataFrame) -> DataFrame:
    """Build one GeoJSON LineString feature per journey, with a point for every cleaned report."""
    attributes = ["operator_ref", "line_ref", "destination_name"]
    bounds = {
        f"{agg}_{axis}": f"{agg}(vehicle_{axis})"
        for agg in ("min", "max")
        for axis in ("lon", "lat")
    }
    journeys = describe_journeys(
        journey_reports(locations),
        attributes,
        start_time="min(timestamp)",
        end_time="max(timestamp)",
        coordinates="sort_array(collect_list(struct(timestamp, id, array(vehicle_lon, vehicle_lat) AS point))).point",
        **bounds,
    )
    return journeys.select(
        lit("Feature").alias("type"),
        struct(lit("LineString").alias("type"), "coordinates").alias("geometry"),
        struct(
            JOURNEY, *attributes, "start_time", "end_time", "num_reports", *bounds
        ).alias("properties"),
    )
