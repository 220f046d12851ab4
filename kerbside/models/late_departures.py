"""Predict, at the scheduled departure time, whether a journey will depart late."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, format_string, lit

from kerbside.functions.keys import journey_key
from kerbside.functions.times import (
    MINUTE,
    as_utc,
    hour_of_day,
    is_weekend,
    seconds_between,
)
from kerbside.operators.cleaning import filter_by_departure
from kerbside.operators.punctuality import LATE_SECONDS, departure_punctuality
from kerbside.scale.scratch import materialise
from kerbside.schemas import DEPARTURE, JOURNEY
from kerbside.sources.files import replacing_folder

_FEATURES = ["logged_on", "lead_minutes", "operator_ref", "line", "time_slot"]


def predict_late_departure(
    locations: DataFrame,
    model_folder: str,
    start: date,
    end: date,
    num_features: int = 1 << 14,
    max_lead_minutes: float = 10.0,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit a logistic regression on journeys before ``start``, save it, and score those from ``start`` to ``end``.

    All features are known at the scheduled departure time: the line, the time of day, and whether and for how
    long a bus has been reporting for the journey. A bus still on its previous trip has no such reports.
    Lead time is capped at ``max_lead_minutes``, assuming that a longer lead does not improve readiness.

    Raises ``ArithmeticError`` if the fit has not converged after ``max_iterations``.
    """
    examples = materialise(
        _build_examples(locations.where(col(DEPARTURE) < as_utc(end)), max_lead_minutes)
    )
    train_df = examples.where(col(DEPARTURE) < as_utc(start))
    if train_df.isEmpty():
        return train_df.select(JOURNEY, "is_late", lit(0.0).alias("late_probability"))

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=num_features
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=max_iterations + 1, tol=1e-4
    )
    model = Pipeline(stages=[hasher, classifier]).fit(
        train_df.withColumn("label", col("is_late").cast("double"))
    )
    if model.stages[-1].summary.totalIterations > max_iterations:
        raise ArithmeticError(
            f"the regression did not settle in {max_iterations} iterations"
        )
    with replacing_folder(locations.sparkSession, model_folder) as path:
        model.save(path)

    predictions = PipelineModel.load(model_folder).transform(
        filter_by_departure(examples, start, end)
    )
    return predictions.select(
        JOURNEY, "is_late", vector_to_array("probability")[1].alias("late_probability")
    )


def _build_examples(locations: DataFrame, max_lead_minutes: float) -> DataFrame:
    pre_departure_reports = locations.where(col("timestamp") < col(DEPARTURE))
    lead_times = pre_departure_reports.groupBy(journey_key().alias(JOURNEY)).agg(
        F.max(seconds_between("timestamp", DEPARTURE)).alias("lead")
    )
    journeys = (
        departure_punctuality(locations)
        .where("delay_secs IS NOT NULL")
        .join(lead_times, JOURNEY, "left")
    )
    return journeys.select(
        JOURNEY,
        DEPARTURE,
        (col("delay_secs") > LATE_SECONDS).alias("is_late"),
        col("lead").isNotNull().alias("logged_on"),
        expr(
            f"least(coalesce(lead, 0) / {MINUTE}, {max_lead_minutes}D) AS lead_minutes"
        ),
        "operator_ref",
        concat_ws(" ", "operator_ref", "line_ref").alias("line"),
        format_string("%s %d", is_weekend(DEPARTURE), hour_of_day(DEPARTURE)).alias(
            "time_slot"
        ),
    )
