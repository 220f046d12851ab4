"""Full-history statistics computed from sketches and other small, mergeable partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from kerbside.functions.grid import STREET_GRID
from kerbside.functions.times import hour_of_day, utc_date
from kerbside.operators.cleaning import IS_USABLE
from kerbside.operators.journeys import group_segments
from kerbside.scale.frames import alias_columns
from kerbside.schemas import VEHICLE

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def active_vehicles(locations: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per date and trailing week, by operator and overall (null ``operator_ref``).

    Reports are scanned once to build a HyperLogLog sketch per operator and date. Later steps only merge sketches.
    """
    daily = (
        locations.dropna(subset=[*VEHICLE, "timestamp"])
        .groupBy("operator_ref", utc_date("timestamp").alias("day"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg(xxhash64(*VEHICLE), _HLL_BITS).alias("sketch"),
        )
    )
    exploded = daily.withColumn("days_later", explode(expr("sequence(0, 6)")))
    exploded = exploded.withColumn("report_date", date_add("day", "days_later"))
    measures = {
        "reports": "sum(reports) FILTER (WHERE days_later = 0)",
        "vehicles_day": "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE days_later = 0))",
        "vehicles_week": "hll_sketch_estimate(hll_union_agg(sketch))",
    }
    keys = ["operator_ref", "report_date"]
    return (
        exploded.groupingSets([keys, ["report_date"]], *keys)
        .agg(*alias_columns(measures))
        .where("reports > 0")
    )


def speed_quantiles(locations: DataFrame) -> DataFrame:
    """Estimate segment speed quantiles per line, by departure hour of day and for all hours (null ``hour_num``)."""
    percentiles = (50, 85, 95)
    speeds = group_segments(locations).rows.select(
        "line_ref", hour_of_day("hour").alias("hour_num"), "speed_mph"
    )
    keys = ["line_ref", "hour_num"]
    aggregated = speeds.groupingSets([keys, ["line_ref"]], *keys).agg(
        count("*").alias("num_segments"),
        percentile_approx(
            "speed_mph", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
        ).alias("mph"),
    )
    return aggregated.selectExpr(
        *keys,
        "num_segments",
        *[f"mph[{i}] AS p{percent}_mph" for i, percent in enumerate(percentiles)],
    )


def busiest_cells(locations: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the grid cells that contain at least ``min_share`` of an operator's reports.

    Counts are exact: an operator's area has few cells, so each task's partial aggregate stays small.
    """
    reports = locations.where(f"operator_ref IS NOT NULL AND {IS_USABLE}")
    counts = reports.groupBy(
        "operator_ref", STREET_GRID.y().alias("cell_y"), STREET_GRID.x().alias("cell_x")
    ).count()
    totals = counts.groupBy("operator_ref").agg(
        F.sum("count").alias("operator_reports")
    )
    heavy_hitters = counts.join(totals, "operator_ref").where(
        col("count") / col("operator_reports") >= min_share
    )
    return heavy_hitters.selectExpr(
        "operator_ref",
        "cell_y",
        "cell_x",
        "operator_reports",
        "count AS estimated_reports",
    )
