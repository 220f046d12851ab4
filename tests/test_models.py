"""Tests for model accuracy against baselines, holdout data leakage, and handling of edge cases and missing data."""

from datetime import date, datetime, timedelta
from math import cos, pi, sin
from random import Random

import numpy as np
import pandas as pd
import pytest

from kerbside.models.route_profiles import PERIODS
from kerbside.queries import predictions
from kerbside.queries import shared_sql as sql
from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING
from kerbside.schemas import JOURNEY, ROUTE
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.made_up import DEPARTURE_TIME, report, write_inputs
from tests.plain_feed import group_by_key

HOLDOUT_DATE_FILTER = "::DATE IN ('2024-02-28', '2024-02-29')"


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path of a dataset with enough journeys to measure accuracy."""
    return str(data_root / "sf0.1")


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    ("query", "average", "share_of_baseline"),
    [
        (predictions.predict_journey_time, np.mean, 0.8),
        (predictions.predict_remaining_time, np.median, 0.65),
        (predictions.forecast_line_speed, np.mean, 0.9),
    ],
)
def test_model_error_is_below_baseline(
    spark, large_dir, query, average, share_of_baseline
):
    actual, baseline, predicted = (
        table(query(spark, large_dir)).iloc[:, -3:].dropna().to_numpy().T
    )
    assert average(abs(predicted - actual)) <= share_of_baseline * average(
        abs(baseline - actual)
    )


@pytest.mark.parametrize(
    "query", [predictions.predict_journey_time, predictions.forecast_line_speed]
)
def test_holdout_targets_do_not_leak_into_predictions(
    spark, awkward, awkward_dir, tmp_path, query
):
    overrides = {"time_total_hrs": 99.0, "speed_med_mph": 99.0}
    modified = [
        row | overrides if row["hour"] >= datetime(2024, 2, 15) else row
        for row in awkward["journey_summary"]
    ]
    results = (
        query(spark, folder)
        for folder in (write_inputs(tmp_path, journey_summary=modified), awkward_dir)
    )
    assert_same_rows(*(result.drop("actual_hrs", "actual_mph") for result in results))


@pytest.mark.parametrize(
    "query", [predictions.predict_remaining_time, predictions.predict_late_departure]
)
def test_future_reports_do_not_leak_into_predictions(spark, awkward, tmp_path, query):
    departure_time = datetime(2024, 2, 28, 5)
    same_start_reports = [
        report(
            base_id + step,
            seconds,
            52.6 + step / 100,
            departs=departure_time,
            vehicle_journey_ref="twin " + trip,
            vehicle_bearing=base_id,
        )
        for base_id, trip, delay_seconds in ((10**6, "a", 60), (2 * 10**6, "b", 3000))
        for step, seconds in enumerate((-30, delay_seconds))
    ]
    result = table(
        query(
            spark,
            write_inputs(
                tmp_path, bus_location=awkward["bus_location"] + same_start_reports
            ),
        )
    )
    first_rows = (
        result[result[JOURNEY].str.contains("twin")]
        .sort_values(result.columns[0])
        .groupby(JOURNEY)
        .head(1)
    )
    assert len(first_rows) == 2 and first_rows.iloc[:, -1].nunique() == 1


def test_late_departures_score_higher(spark, large_dir):
    result = table(predictions.predict_late_departure(spark, large_dir))
    late_scores, on_time_scores = (
        result.late_probability[result.is_late == flag].to_numpy()
        for flag in (True, False)
    )
    assert result.late_probability.between(0, 1).all()
    assert (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2 >= 0.75


def test_late_probability_is_zero_without_late_training_examples(spark, tmp_path):
    days = [datetime(2024, 2, day) for day in (27, 28)]
    rows = [
        report(2 * n + step, 60 * step, 52.0 + step, departs=day)
        for n, day in enumerate(days)
        for step in (0, 1)
    ]
    (prediction,) = to_records(
        predictions.predict_late_departure(
            spark, write_inputs(tmp_path, bus_location=rows)
        )
    )
    assert prediction["late_probability"] == 0


def test_clustering_converges_with_low_inertia(spark, large_dir):
    result = table(predictions.cluster_route_profiles(spark, large_dir))
    profiles = result[PERIODS].to_numpy()
    centroids = result.groupby("cluster")[PERIODS].mean()
    assigned_sq_dist = ((profiles - centroids.loc[result.cluster].to_numpy()) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(result.cluster) == {0, 1, 2, 3} and np.allclose(
        assigned_sq_dist, nearest_sq_dist
    )
    assert assigned_sq_dist.sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


def test_line_inference_meets_accuracy_threshold(spark, large_dir):
    known = table(
        predictions.infer_missing_line(spark, large_dir).where(
            "line_ref IS NOT NULL AND num_reports >= 10"
        )
    )
    assert (
        len(known) >= 500
        and (known.line_ref == known.predicted_line_ref).mean() >= 0.85
    )


def test_line_inference_uses_locations_shared_by_many_lines(spark, tmp_path):
    corridor_reports = [report(line, line_ref=f"C{line}") for line in range(200)]
    distant_reports = [
        report(200 + trip, lat=55.0, line_ref="far", vehicle_journey_ref=str(trip))
        for trip in range(5)
    ]
    folder = write_inputs(
        tmp_path,
        bus_location=[*corridor_reports, *distant_reports, report(999, line_ref=None)],
    )
    assert (
        predictions.infer_missing_line(spark, folder)
        .first()
        .predicted_line_ref.startswith("C")
    )


def test_clusters_do_not_depend_on_group_splitting(spark, large_dir, configure):
    expected = predictions.cluster_route_profiles(spark, large_dir).toArrow()
    configure(MAX_GROUP_ROWS_SETTING, 35)
    assert_same_rows(predictions.cluster_route_profiles(spark, large_dir), expected)


def test_holdout_and_unlabelled_trips_get_line_from_same_operator(spark, awkward_dir):
    statement = f"""WITH {sql.reports()} SELECT min(id) AS trip_id, operator_ref, line_ref, count(*) AS num_reports,
        departure
        FROM reports WHERE usable AND operator_ref IS NOT NULL AND vehicle_journey_date_ref IS NOT NULL
        GROUP BY operator_ref, line_ref, departure, vehicle_journey_ref"""
    trips = to_records(run_sql(statement, awkward_dir))
    to_infer = [
        trip
        for trip in trips
        if trip.pop("departure").date() == date(2024, 2, 29) or trip["line_ref"] is None
    ]
    training_lines = {
        (trip["operator_ref"], trip["line_ref"])
        for trip in trips
        if trip not in to_infer
    }
    result = predictions.infer_missing_line(spark, awkward_dir)
    assert_same_rows(
        result.drop("predicted_line_ref"), [trip.values() for trip in to_infer]
    )
    assert {
        (row["operator_ref"], row["predicted_line_ref"]) for row in to_records(result)
    } <= training_lines


def test_runtime_trends_match_least_squares(spark, data_dir):
    trips = to_records(
        run_sql(
            f"WITH {sql.STORED_SUMMARIES_CTE} FROM stored WHERE {sql.HAS_ROUTE} AND time_total_hrs IS NOT NULL",
            data_dir,
        )
    )
    expected = []
    for route, rows in group_by_key(trips, lambda row: [row[name] for name in ROUTE]):
        hours, minutes = [row["hour"] for row in rows], np.array(
            [row["time_total_hrs"] * 60 for row in rows]
        )
        if len(rows) >= 10 and len(set(hours)) >= 3:
            is_peak = [
                hour.weekday() < 5 and hour.hour in (7, 8, 9, 16, 17, 18)
                for hour in hours
            ]
            weeks = [
                (hour - datetime(2024, 1, 1)) / timedelta(weeks=1) for hour in hours
            ]
            features = np.column_stack(
                [np.ones(len(rows)), weeks, is_peak][: 1 + len(set(is_peak))]
            )
            coef = np.linalg.lstsq(features, minutes, rcond=None)[0]
            expected.append(
                (
                    *route,
                    len(rows),
                    *[*coef.tolist(), None][:3],
                    float(np.sqrt(np.mean((features @ coef - minutes) ** 2))),
                )
            )
    assert_same_rows(predictions.fit_runtime_trends(spark, data_dir), expected)


@pytest.fixture(scope="module")
def ring_road_dir(tmp_path_factory) -> str:
    """Write noisy synthetic semicircular tracks, including diverted, slow and partial trips and lost GPS fixes."""
    rng, rows = Random(0), []
    for trip_index, trip in enumerate(
        ["diverted", "crawling", "fragment", *map(str, range(17))]
    ):
        for step in range(15 if trip == "fragment" else 61):
            radius = 0.045 if trip == "diverted" and 15 < step < 45 else 0.03
            lat, lon = (
                centre + radius * trig_fn(pi * step / 60) + rng.gauss(0, 0.00005)
                for centre, trig_fn in ((0.5, sin), (30, cos))
            )
            position = (0.0, 0.0) if (trip, step) == ("fragment", 7) else (lat, lon)
            seconds = step * (240 if trip == "crawling" else 50) + rng.uniform(0, 5)
            rows.append(
                report(
                    len(rows),
                    seconds,
                    *position,
                    DEPARTURE_TIME + timedelta(hours=trip_index),
                    vehicle_journey_ref=trip,
                )
            )
    rows += [
        report(-1, line_ref="rare"),
        report(-2, 60, 52.601, line_ref="rare"),
        report(-3, origin_ref=None),
        report(-4, 60, 52.601),
    ]
    return write_inputs(tmp_path_factory.mktemp("ring"), bus_location=rows)


def test_route_shape_follows_road_centre_line(spark, ring_road_dir):
    shapes = table(predictions.route_shapes(spark, ring_road_dir)).sort_values("vertex")
    assert shapes.groupby("line_ref").vertex.apply(list).to_dict() == dict.fromkeys(
        ["8", "rare"], list(range(51))
    )
    ring_shape = shapes[shapes.line_ref == "8"]
    error_metres = (
        abs(np.hypot(ring_shape.lat - 0.5, ring_shape.lon - 30) - 0.03) * 111_320
    )
    assert error_metres.max() < 10
    assert ring_shape.miles_along.is_monotonic_increasing
    assert ring_shape.miles_along.max() == pytest.approx(
        pi * 0.03 * 111_000 / 1609.344, rel=0.01
    )


def test_path_and_pace_anomalies_rank_first(spark, ring_road_dir):
    scores = table(predictions.score_track_anomalies(spark, ring_road_dir))
    assert scores[scores.line_ref == "rare"].anomaly_score.isna().tolist() == [True]
    ring_scores = (
        scores[scores.line_ref == "8"]
        .set_index(JOURNEY)
        .rename(lambda key: key.rpartition("_")[2])
    )
    assert (
        ring_scores.path_score.idxmax(),
        ring_scores.drop("fragment").pace_score.idxmax(),
    ) == ("diverted", "crawling")
    assert set(ring_scores.index[ring_scores.rank_in_route <= 3]) == {
        "diverted",
        "crawling",
        "fragment",
    }
