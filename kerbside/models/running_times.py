"""Predict journey running times and forecast line speeds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit

from kerbside.functions.grid import STREET_GRID
from kerbside.functions.times import (
    HOUR,
    MINUTE,
    WEEK,
    as_utc,
    hour_of_day,
    is_weekend,
    traffic_period,
    plus_seconds,
    seconds_between,
)
from kerbside.models.factors import FactorModel
from kerbside.operators.cleaning import filter_by_departure, journey_tracks
from kerbside.operators.service import MIN_SEGMENTS
from kerbside.scale.grouped import SkewAwareGroups, median
from kerbside.scale.scans import group_first, group_max
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY, ROUTE

_RECENT_WINDOW = timedelta(days=14)


def _with_calendar_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "weekend": is_weekend("hour"),
            "hour_num": hour_of_day("hour"),
            "period": traffic_period("hour"),
        }
    )


def predict_journey_time(
    summaries: DataFrame, model_folder: str, start: date, end: date
) -> DataFrame:
    """Fit a running-time model on journeys before ``start``, save it, and predict from ``start`` to ``end``."""
    journeys = _with_calendar_features(summaries)
    training = journeys.where(col("hour") < as_utc(start)).where(
        "time_total_hrs IS NOT NULL"
    )
    levels = [
        ["line_ref"],
        ROUTE,
        ["weekend", "hour_num"],
        [*ROUTE, "weekend", "period"],
    ]
    FactorModel.fit(training, "time_total_hrs", levels, floor=1 / HOUR).save(
        model_folder
    )

    model = FactorModel.load(summaries.sparkSession, model_folder)
    predictions = model.predict(
        filter_by_departure(journeys, start, end, "hour"), "predicted_hrs"
    )
    return predictions.select(
        JOURNEY,
        col("time_total_hrs").alias("actual_hrs"),
        model.baseline_as("baseline_hrs"),
        "predicted_hrs",
    )


def predict_remaining_time(
    locations: DataFrame, model_folder: str, start: date, end: date
) -> DataFrame:
    """Fit a remaining-time model on journeys before ``start``, save it, and predict from ``start`` to ``end``.

    Each report gets a prediction based on its grid cell and the journey's route, schedule and elapsed time.
    """
    tracks = journey_tracks(
        locations.where(col(DEPARTURE) < as_utc(end)),
        first_report=group_first("struct(timestamp, origin_ref, destination_ref)"),
        last_time=group_max("timestamp"),
    )
    reports = tracks.rows.select(
        "id",
        JOURNEY,
        "hour",
        "line_ref",
        "first_report.origin_ref",
        "first_report.destination_ref",
        STREET_GRID.cell().alias("cell"),
        floor(
            seconds_between("first_report.timestamp", "timestamp") / (5 * MINUTE)
        ).alias("time_run"),
        seconds_between("timestamp", "last_time").alias("actual_secs"),
    )
    reports = _with_calendar_features(materialise(reports))
    levels = [
        ROUTE,
        [*ROUTE, "cell"],
        [*ROUTE, "time_run"],
        [*ROUTE, "weekend", "period"],
    ]
    FactorModel.fit(
        reports.where(col("hour") < as_utc(start)), "actual_secs", levels, floor=10.0
    ).save(model_folder)

    model = FactorModel.load(locations.sparkSession, model_folder)
    predictions = model.predict(
        filter_by_departure(reports, start, end, "hour"), "predicted_secs"
    )
    return predictions.select(
        "id",
        JOURNEY,
        "actual_secs",
        model.baseline_as("baseline_secs"),
        "predicted_secs",
    )


def forecast_line_speed(summaries: DataFrame, start: date) -> DataFrame:
    """Forecast each line's hourly median speed for the week beginning at ``start``, training on earlier hours.

    The last factor level captures a line's most recent two weeks, since some lines slow down permanently.
    """
    cutoff = as_utc(start)
    valid_summaries = summaries.where(
        f"num_points >= {MIN_SEGMENTS} AND speed_med_mph IS NOT NULL"
    )
    speeds = materialise(
        SkewAwareGroups.by(valid_summaries, ["line_ref", "hour"]).aggregate(
            actual_mph=median("speed_med_mph")
        )
    )

    def with_features(df: DataFrame) -> DataFrame:
        return _with_calendar_features(df).withColumn(
            "recent", col("hour") >= cutoff - _RECENT_WINDOW
        )

    training = with_features(speeds.where(col("hour") < cutoff))
    levels = [
        ["line_ref"],
        ["weekend", "hour_num"],
        ["line_ref", "weekend", "hour_num"],
        ["line_ref", "recent"],
    ]
    model = FactorModel.fit(training, "actual_mph", levels, floor=0.1)

    baselines = SkewAwareGroups.by(training, ["line_ref"]).aggregate(
        baseline_mph=median("actual_mph")
    )
    horizon = baselines.withColumn(
        "offset", explode(expr(f"sequence(0, {WEEK - HOUR}, {HOUR})"))
    )
    forecast = model.predict(
        with_features(
            horizon.withColumn("hour", plus_seconds(lit(cutoff), col("offset")))
        ),
        "forecast_mph",
    )
    return forecast.join(speeds, ["line_ref", "hour"], "left").select(
        "line_ref", "hour", "actual_mph", "baseline_mph", "forecast_mph"
    )
