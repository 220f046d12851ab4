"""Journey path analysis: route progress, diversions, route variants and shared corridors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    sort_array,
    struct,
    when,
)

from kerbside.functions.grid import STREET_GRID
from kerbside.functions.times import MINUTE, seconds_between
from kerbside.operators.cleaning import AT_NULL_ISLAND, TIME_ORDER, journey_reports
from kerbside.operators.journeys import (
    PLAUSIBLE_MPH,
    describe_journeys,
    measure_segments,
)
from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import SkewAwareGroups, Quantile, median
from kerbside.scale.scans import group_first, group_max, sum_before
from kerbside.scale.scratch import materialise
from kerbside.scale.similarity import similar_pairs, similarity_clusters
from kerbside.schemas import DEPARTURE, JOURNEY, ROUTE


def journey_cells(locations: DataFrame, skip_zero: bool = False) -> DataFrame:
    """Return one row per journey with its route, operator, departure and sorted, distinct grid ``cells``.

    The array grows with the area covered, not with the number of reports. ``skip_zero`` excludes
    the position (0, 0), which devices send when they have no GPS fix.
    """
    cell = (
        when(~expr(AT_NULL_ISLAND), STREET_GRID.cell())
        if skip_zero
        else STREET_GRID.cell()
    )
    return describe_journeys(
        journey_reports(locations),
        [*ROUTE, "operator_ref", DEPARTURE],
        cells=sort_array(collect_set(cell)),
    )


def routed_segments(locations: DataFrame) -> SkewAwareGroups:
    """Return the segments of journeys that have a route, with the route and ``began_at`` from the first report."""
    first_report = group_first(f"struct({', '.join(ROUTE)}, timestamp AS began_at)")
    reports = measure_segments(
        journey_reports(locations).scan(TIME_ORDER, first_report=first_report)
    )
    first_report_columns = {
        name: col(f"first_report.{name}") for name in [*ROUTE, "began_at"]
    }
    return reports.where("start_time < timestamp").transform(
        lambda df: df.withColumns(first_report_columns).dropna(subset=ROUTE)
    )


def route_progress_profile(
    locations: DataFrame, interval_miles: float = 0.5
) -> DataFrame:
    """Compute median and p90 minutes to each distance marker on a route, excluding journeys with a position jump."""
    segments = routed_segments(locations).scan(
        TIME_ORDER,
        miles_before=sum_before("dist_miles"),
        top_mph=group_max("coalesce(speed_mph, double('inf'))"),
    )
    first_marker = f"floor(miles_before / {interval_miles}D) + 1"
    last_marker = f"floor((miles_before + dist_miles) / {interval_miles}D)"
    crossings = segments.rows.where(
        f"top_mph <= {PLAUSIBLE_MPH} AND {first_marker} <= {last_marker}"
    )
    markers = crossings.withColumn(
        "mark", explode(expr(f"sequence(int({first_marker}), int({last_marker}))"))
    )
    fraction = expr(f"(mark * {interval_miles}D - miles_before) / dist_miles")
    elapsed_secs = seconds_between(
        "began_at", "start_time"
    ) + fraction * seconds_between("start_time", "timestamp")
    travel_times = markers.select(
        *ROUTE, "mark", (elapsed_secs / MINUTE).alias("minutes")
    )
    return SkewAwareGroups.by(travel_times, [*ROUTE, "mark"], costly=True).aggregate(
        num_journeys="count(*)",
        median_mins=median("minutes"),
        p90_mins=Quantile("minutes", 0.9),
    )


def off_route_journeys(
    locations: DataFrame,
    min_journeys: int = 5,
    rare_cell_share: float = 0.2,
    off_route_share: float = 0.25,
) -> DataFrame:
    """Count each journey's rare cells: those visited by at most ``rare_cell_share`` of its route's journeys."""
    journeys = materialise(
        journey_cells(locations).dropna(subset=ROUTE).select(JOURNEY, *ROUTE, "cells")
    )
    routes = (
        journeys.groupBy(*ROUTE)
        .agg(count("*").alias("route_journeys"))
        .where(col("route_journeys") >= min_journeys)
    )
    visits = journeys.select(JOURNEY, *ROUTE, explode("cells").alias("cell"))
    visit_counts = visits.groupBy(*ROUTE, "cell").count().join(routes, ROUTE)
    rare_cell_count = count_if(col("count") / col("route_journeys") <= rare_cell_share)
    metrics = {
        "num_cells": "count(*)",
        "unusual_cells": rare_cell_count,
        "off_route": rare_cell_count / count("*") > off_route_share,
    }
    return (
        visits.join(visit_counts, [*ROUTE, "cell"])
        .groupBy(JOURNEY, *ROUTE, "route_journeys")
        .agg(*alias_columns(metrics))
    )


def route_variants(locations: DataFrame, min_similarity: float = 0.7) -> DataFrame:
    """Cluster each route's journeys into variants: connected components of journeys with similar cells."""
    journeys = materialise(
        journey_cells(locations)
        .dropna(subset=ROUTE)
        .selectExpr(JOURNEY, *ROUTE, "cells AS tokens")
    )
    paths = materialise(
        journeys.groupBy(*ROUTE, "tokens").agg(
            F.min(JOURNEY).alias("id"), count("*").alias("weight")
        )
    )
    paths = materialise(
        similarity_clusters(paths, min_similarity, ROUTE).withColumnRenamed(
            "cluster", "variant_ref"
        )
    )
    variants = paths.groupBy(*ROUTE, "variant_ref").agg(
        F.sum("weight").alias("variant_journeys")
    )
    main_variants = variants.groupBy(*ROUTE).agg(
        expr("min(struct(-variant_journeys, variant_ref)).variant_ref AS main_ref")
    )
    return journeys.join(
        paths.join(variants.join(main_variants, ROUTE), [*ROUTE, "variant_ref"]),
        [*ROUTE, "tokens"],
    ).selectExpr(
        JOURNEY,
        *ROUTE,
        "variant_ref",
        "variant_journeys",
        "variant_ref = main_ref AS is_main",
    )


def shared_corridors(
    locations: DataFrame, min_similarity: float = 0.2, min_journeys: int = 2
) -> DataFrame:
    """Find pairs of lines with similar cells, counting only cells that at least ``min_journeys`` of a line visit."""
    visits = journey_cells(locations, skip_zero=True).select(
        "operator_ref", "line_ref", explode("cells").alias("cell")
    )
    served_cells = (
        visits.groupBy(*visits.columns).count().where(col("count") >= min_journeys)
    )
    lines = materialise(
        served_cells.groupBy(struct("operator_ref", "line_ref").alias("id")).agg(
            collect_list("cell").alias("tokens")
        )
    )
    pair_structs = (
        "struct(id_a AS id, size_a AS size), struct(id_b AS id, size_b AS size)"
    )
    pairs = similar_pairs(lines, min_similarity).selectExpr(
        f"least({pair_structs}) AS a",
        f"greatest({pair_structs}) AS b",
        "shared",
        "similarity",
    )
    return pairs.selectExpr(
        "a.id.operator_ref AS operator_a",
        "a.id.line_ref AS line_a",
        "b.id.operator_ref AS operator_b",
        "b.id.line_ref AS line_b",
        "bigint(a.size) AS cells_a",
        "bigint(b.size) AS cells_b",
        "bigint(shared) AS shared_cells",
        "similarity",
    )
