"""Terminal stop analysis: name history, positions and network connectivity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, lead

from kerbside.functions.geodesy import METRES_PER_DEGREE
from kerbside.functions.times import utc_date
from kerbside.operators.cleaning import AT_NULL_ISLAND, journey_reports
from kerbside.operators.journeys import describe_journeys
from kerbside.scale.frames import alias_columns
from kerbside.scale.geometric_median import geometric_medians
from kerbside.scale.graphs import connected_components, shortest_paths
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scratch import materialise


def stop_name_history(summaries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each terminal's name, using its most frequently published name per day."""
    observations = summaries.select(
        utc_date("hour").alias("day"),
        expr(
            "stack(2, origin_ref, origin_name, destination_ref, destination_name) AS (stop_ref, stop_name)"
        ),
    )
    name_counts = observations.dropna().groupBy("stop_ref", "day", "stop_name").count()
    daily = name_counts.groupBy("stop_ref", "day").agg(
        expr("min(struct(-count, stop_name)).stop_name AS stop_name")
    )

    # Each stop now has one row per date, so window partitions stay small even for busy stops.
    stop_window = Window.partitionBy("stop_ref").orderBy("day")
    flagged = daily.withColumn(
        "renamed", ~col("stop_name").eqNullSafe(lag("stop_name").over(stop_window))
    )
    versions = (
        flagged.withColumn("version", count_if("renamed").over(stop_window).cast("int"))
        .groupBy("stop_ref", "version", "stop_name")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("stop_ref").orderBy("version")
    )
    return versions.select(
        "stop_ref",
        "version",
        "stop_name",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_seen",
    )


def terminal_networks(summaries: DataFrame) -> DataFrame:
    """Assign each terminal to a connected component of the journey graph, labelled by its minimum ``stop_ref``."""
    bidirectional = summaries.selectExpr(
        "stack(2, origin_ref, destination_ref, destination_ref, origin_ref) AS (a, b)"
    )
    edges = materialise(bidirectional.where("a IS NOT NULL").distinct())
    stops = edges.groupBy(col("a").alias("node")).agg(
        expr("count_if(a != b) AS neighbours")
    )
    components = connected_components(stops, edges.where("a < b"))
    sizes = components.groupBy("component").agg(count("*").alias("network_stops"))
    return components.join(sizes, "component").selectExpr(
        "node AS stop_ref", "component AS network_ref", "network_stops", "neighbours"
    )


def terminal_ride_times(summaries: DataFrame) -> DataFrame:
    """Compute the minimum ride time and minimum number of rides for every reachable pair of terminals."""
    pair_keys = ["origin_ref", "destination_ref"]
    trips = summaries.where("origin_ref != destination_ref AND time_total_hrs > 0")
    direct_rides = materialise(
        SkewAwareGroups.by(trips, pair_keys)
        .aggregate(direct_hrs=median("time_total_hrs"))
        .toDF("from_stop", "to_stop", "direct_hrs")
    )

    # Stack two copies of the graph, weighted by hours and by ride count, so one shortest-path run solves both.
    weighted = direct_rides.selectExpr(
        "*", "stack(2, 'hours', direct_hrs, 'rides', 1D) AS (unit, cost)"
    )
    edges = weighted.selectExpr(
        "struct(unit, from_stop AS stop) AS source",
        "struct(unit, to_stop AS stop) AS target",
        "cost",
    )
    measures = {
        "ride_hrs": "max(cost) FILTER (WHERE source.unit = 'hours')",
        "fewest_rides": "int(max(cost) FILTER (WHERE source.unit = 'rides'))",
    }
    endpoints = alias_columns({"from_stop": "source.stop", "to_stop": "target.stop"})
    return (
        shortest_paths(edges)
        .groupBy(*endpoints)
        .agg(*alias_columns(measures))
        .join(direct_rides, ["from_stop", "to_stop"], "left")
    )


def terminal_positions(
    locations: DataFrame, tolerance_metres: float = 0.1
) -> DataFrame:
    """Locate each origin stop at the geometric median of its journey start points, which is robust to GPS outliers."""
    journeys = describe_journeys(
        journey_reports(locations), ["origin_ref", "vehicle_lat", "vehicle_lon"]
    )
    start_points = materialise(
        journeys.where(f"origin_ref IS NOT NULL AND NOT {AT_NULL_ISLAND}").select(
            "origin_ref", "vehicle_lat", "vehicle_lon"
        )
    )
    measures = {
        "num_journeys": "count(*)",
        "metres_per_lon": f"{METRES_PER_DEGREE} * cos(radians(avg(vehicle_lat)))",
    }
    stops = materialise(
        start_points.groupBy("origin_ref").agg(*alias_columns(measures))
    )
    projected_points = start_points.join(stops, "origin_ref").selectExpr(
        "origin_ref",
        "vehicle_lon * metres_per_lon AS x",
        f"vehicle_lat * {METRES_PER_DEGREE} AS y",
    )
    medians = geometric_medians(
        projected_points, ["origin_ref"], tolerance_metres
    ).join(stops, "origin_ref")
    return medians.selectExpr(
        "origin_ref",
        "num_journeys",
        f"y / {METRES_PER_DEGREE} AS stop_lat",
        "x / metres_per_lon AS stop_lon",
    )
