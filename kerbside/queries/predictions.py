"""Queries that train and apply models, using a holdout period where possible."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.models import (
    anomalies,
    late_departures,
    missing_lines,
    route_profiles,
    running_times,
)
from kerbside.models import route_shapes as shapes
from kerbside.scale.scratch import scratch_path
from kerbside.sources.inputs import Inputs


def predict_journey_time(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 15),
    end: date = date(2024, 2, 22),
) -> DataFrame:
    """Predict the running time of each journey in the holdout period."""
    return running_times.predict_journey_time(
        Inputs(spark, data_dir).summaries, scratch_path(spark, "model"), start, end
    )


def predict_remaining_time(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 28),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Predict the remaining journey time at each report in the holdout period."""
    return running_times.predict_remaining_time(
        Inputs(spark, data_dir).locations, scratch_path(spark, "model"), start, end
    )


def predict_late_departure(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 2, 28),
    end: date = date(2024, 3, 1),
) -> DataFrame:
    """Predict the probability of a late departure for each journey in the holdout period."""
    return late_departures.predict_late_departure(
        Inputs(spark, data_dir).locations, scratch_path(spark, "model"), start, end
    )


def forecast_line_speed(
    spark: SparkSession, data_dir: str, start: date = date(2024, 2, 15)
) -> DataFrame:
    """Forecast each line's hourly speed over a one-week horizon."""
    return running_times.forecast_line_speed(Inputs(spark, data_dir).summaries, start)


def cluster_route_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes by their time-of-day slowdown profile."""
    return route_profiles.cluster_route_profiles(Inputs(spark, data_dir).summaries)


def fit_runtime_trends(
    spark: SparkSession, data_dir: str, reference_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Estimate each route's running time trend and rush-hour effect."""
    return route_profiles.fit_runtime_trends(
        Inputs(spark, data_dir).summaries, reference_date
    )


def infer_missing_line(
    spark: SparkSession, data_dir: str, holdout_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Infer the most likely line for trips with a missing line and for trips on the holdout date."""
    return missing_lines.infer_missing_line(
        Inputs(spark, data_dir).locations, holdout_date
    )


def route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth centre line for each route."""
    return shapes.route_shapes(Inputs(spark, data_dir).locations)


def score_track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's journeys by an anomaly score based on path and speed."""
    return anomalies.score_track_anomalies(Inputs(spark, data_dir).locations)
