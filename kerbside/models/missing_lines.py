"""Infer a trip's missing line from its reported locations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from kerbside.functions.grid import STOP_GRID
from kerbside.functions.times import utc_date
from kerbside.operators.cleaning import AT_NULL_ISLAND, IS_USABLE
from kerbside.scale.frames import alias_columns
from kerbside.scale.joins import balanced_join
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE

# Probability that a trip visits a cell where its line has never been observed.
_OFF_ROUTE_PROBABILITY = 1e-4


def infer_missing_line(
    locations: DataFrame, held_out_date: date | None = None
) -> DataFrame:
    """Predict the line for trips that lack one, and for trips on ``held_out_date`` to measure accuracy.

    The model is naive Bayes over the grid cells that a trip visits, trained per operator on all other
    trips. A trip with no known cells falls back to its operator's most frequent line.
    """
    trip_keys = ["operator_ref", DEPARTURE, "vehicle_journey_ref"]
    cells = collect_set(when(~expr(AT_NULL_ISLAND), STOP_GRID.cell()))
    aggregations = {"trip_id": "min(id)", "num_reports": "count(*)", "cells": cells}
    trips = materialise(
        locations.where(IS_USABLE)
        .dropna(subset=trip_keys)
        .groupBy(*trip_keys, "line_ref")
        .agg(*alias_columns(aggregations))
    )
    needs_prediction = col("line_ref").isNull() | utc_date(DEPARTURE).eqNullSafe(
        held_out_date
    )
    train_df = trips.where(~needs_prediction)
    inference_df = trips.where(needs_prediction)

    # Trips with the same operator and cells get the same prediction, so deduplicate paths before scoring.
    inference_df = inference_df.withColumn(
        "path", sha2(to_json(struct("operator_ref", sort_array("cells"))), 256)
    )
    path_cells = inference_df.select(
        "path", "operator_ref", explode("cells").alias("cell")
    ).distinct()
    cell_weights = balanced_join(
        materialise(path_cells),
        _compute_log_likelihood_ratios(train_df),
        ["operator_ref", "cell"],
        "path",
    )
    scores = cell_weights.groupBy("path", "line_ref").agg(
        F.sum("weight").alias("score")
    )
    predicted_lines = scores.groupBy("path").agg(
        expr("max(struct(score, line_ref)).line_ref AS likeliest")
    )
    line_counts = train_df.groupBy("operator_ref", "line_ref").count()
    fallback_lines = line_counts.groupBy("operator_ref").agg(
        expr("max(struct(count, line_ref)).line_ref AS commonest")
    )
    return (
        inference_df.join(predicted_lines, "path", "left")
        .join(fallback_lines, "operator_ref", "left")
        .selectExpr(
            "trip_id",
            "operator_ref",
            "line_ref",
            "num_reports",
            "coalesce(likeliest, commonest) AS predicted_line_ref",
        )
    )


def _compute_log_likelihood_ratios(train_df: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of an on-route versus off-route visit, per operator, line and cell."""
    line_keys = ["operator_ref", "line_ref"]
    visit_counts = (
        train_df.select(*line_keys, explode("cells").alias("cell"))
        .groupBy(*line_keys, "cell")
        .count()
    )
    line_totals = visit_counts.groupBy(*line_keys).agg(
        F.sum("count").alias("line_visits")
    )
    # Integer weights keep scores deterministic regardless of summation order.
    weight = f"bigint(1e6 * log1p(count / line_visits / {_OFF_ROUTE_PROBABILITY}D)) AS weight"
    return materialise(
        visit_counts.join(line_totals, line_keys).selectExpr(*line_keys, "cell", weight)
    )
