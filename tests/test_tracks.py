"""Tests for track and terminal queries with no SQL equivalent, checked against brute-force results or error bounds."""

from collections import Counter
from functools import cache
from math import cos, inf, radians

import numpy as np
import pytest

from kerbside.operators.sampling import sample_journeys_by_line
from kerbside.plans.exports import export_journey_sample
from kerbside.queries import geography, service
from kerbside.queries import shared_sql as sql
from kerbside.scale.grouped import MAX_GROUP_ROWS_SETTING
from kerbside.schemas import JOURNEY
from kerbside.sources.inputs import Inputs
from tests.brute_force import (
    douglas_peucker,
    shortest_path_costs,
    min_mean_distance,
    jaccard_similarity,
)
from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.made_up import report, write_inputs
from tests.plain_feed import group_by_key


@cache
def tracks(data_dir: str) -> dict[str, list[dict]]:
    rows = to_records(
        run_sql(
            f"WITH {sql.tracks_ctes()} SELECT *, {sql.GRID_CELL} AS cell FROM tracks ORDER BY seq",
            data_dir,
        )
    )
    return dict(group_by_key(rows, lambda row: row[JOURNEY]))


def expected_verdicts(data_dir: str) -> list[tuple]:
    pairs_sql = """(SELECT b.*, a.id AS anchor, a.vehicle_lat AS lat, a.vehicle_lon AS lon
               FROM tracks a JOIN tracks b USING (journey_date_line_ref) WHERE b.seq - a.seq BETWEEN 1 AND 6)"""
    distance_sql = sql.with_distance_metres(
        pairs_sql, "lat", "lon", "vehicle_lat", "vehicle_lon"
    )
    pairs = run_sql(
        f"WITH {sql.tracks_ctes()} SELECT anchor, id, metres / 1609.344 FROM ({distance_sql})",
        data_dir,
    )
    distances = {
        (anchor_id, report_id): miles
        for anchor_id, report_id, miles in to_sorted_tuples(pairs)
    }
    expected = []
    for key, (anchor, *rest) in tracks(data_dir).items():
        expected.append((anchor["id"], key, "start", None, None))
        for row in rest:
            miles, hours = (
                distances[anchor["id"], row["id"]],
                (row["timestamp"] - anchor["timestamp"]).total_seconds() / 3600,
            )
            jump_verdict = (
                "restart"
                if [previous[2] for previous in expected[-3:]] == ["dropped"] * 3
                else "dropped"
            )
            verdict = "kept" if miles <= 80 * hours else jump_verdict
            expected.append((row["id"], key, verdict, anchor["id"], miles))
            anchor = anchor if verdict == "dropped" else row
    return expected


def test_position_jumps(spark, data_dir):
    assert_same_rows(
        geography.filter_position_jumps(spark, data_dir), expected_verdicts(data_dir)
    )


def test_position_jumps_when_many_buses_share_a_journey(spark, tmp_path, any_task_size):
    offsets = np.random.default_rng(0).integers(6, size=400).tolist() + [0, 1] * 50
    folder = write_inputs(
        tmp_path,
        bus_location=[
            report(n, 10 * n, 50.0 + offset) for n, offset in enumerate(offsets)
        ],
    )
    expected = expected_verdicts(folder)
    assert {row[2] for row in expected} == {"start", "kept", "dropped", "restart"}
    assert_same_rows(geography.filter_position_jumps(spark, folder), expected)


def expected_vertices(data_dir: str) -> list[tuple]:
    expected = []
    for key, rows in tracks(data_dir).items():
        lon_scale = cos(radians(rows[0]["vehicle_lat"]))
        points = [
            complex(
                row["vehicle_lon"] * 111320 * lon_scale, row["vehicle_lat"] * 111320
            )
            for row in rows
        ]
        vertices = [
            rows[index] for index in douglas_peucker(points, 0, len(rows) - 1, 25)
        ] + rows[-1:]
        expected += [
            (r["id"], key, n, r["timestamp"], r["vehicle_lat"], r["vehicle_lon"])
            for n, r in enumerate(vertices, 1)
        ]
    return expected


def test_simplified_tracks(spark, data_dir):
    assert_same_rows(
        geography.simplify_tracks(spark, data_dir), expected_vertices(data_dir)
    )


def test_simplifies_tracks_exceeding_max_group_rows(spark, tmp_path, configure):
    configure(MAX_GROUP_ROWS_SETTING, 100)
    random_walk = (
        np.random.default_rng(0).normal(0, 0.0002, (400, 2)).cumsum(axis=0).tolist()
    )
    rows = [
        report(n, n, 52 + north, east)
        for n, (north, east) in enumerate([*random_walk, random_walk[0]])
    ]
    rows += [
        report(1000 + n, n, 51 + n / 1000, vehicle_journey_ref="straight")
        for n in range(250)
    ]
    folder = write_inputs(tmp_path, bus_location=rows)
    assert_same_rows(
        geography.simplify_tracks(spark, folder), expected_vertices(folder)
    )


def test_approx_similar_journeys_are_within_tolerance_of_best_match(spark, data_dir):
    days = {key: rows[0]["hour"].date() for key, rows in tracks(data_dir).items()}
    cells = {
        key: {tuple(r["cell"]) for r in rows if r["vehicle_lat"] or r["vehicle_lon"]}
        for key, rows in tracks(data_dir).items()
    }
    matches = to_sorted_tuples(geography.approx_similar_journeys(spark, data_dir))
    scores = {key: score for key, _, score in matches}
    assert len(scores) == len(matches) > 0
    for key, match, score in matches:
        assert days[match] < days[key] and 0.5 <= score == pytest.approx(
            jaccard_similarity(cells[key], cells[match])
        )
    for key in filter(cells.get, cells):
        best_score = max(
            (
                jaccard_similarity(cells[key], cells[other])
                for other in cells
                if days[other] < days[key]
            ),
            default=0,
        )
        assert best_score < 0.7 or scores[key] > best_score - 0.1


def test_terminal_positions(spark, data_dir):
    starts = [rows[0] for rows in tracks(data_dir).values()]
    valid_starts = [
        row
        for row in starts
        if row["origin_ref"] is not None and (row["vehicle_lat"] or row["vehicle_lon"])
    ]
    starts_by_stop = dict(group_by_key(valid_starts, lambda row: row["origin_ref"]))
    positions = to_sorted_tuples(service.terminal_positions(spark, data_dir))
    assert {row[:2] for row in positions} == {
        (stop, len(rows)) for stop, rows in starts_by_stop.items()
    }
    for stop, _, lat, lon in positions:
        coordinates = np.array(
            [(row["vehicle_lon"], row["vehicle_lat"]) for row in starts_by_stop[stop]]
        )
        offsets = (
            (coordinates - (lon, lat))
            * 111320
            * (cos(radians(coordinates[:, 1].mean())), 1)
        )
        assert np.hypot(*offsets.T).mean() <= min_mean_distance(offsets) + 0.1


def test_terminal_ride_times(spark, data_dir):
    statement = """SELECT origin_ref, destination_ref, median(time_total_hrs) FROM journey_summary
                   WHERE origin_ref <> destination_ref AND time_total_hrs > 0 GROUP BY 1, 2"""
    direct_hours = {
        (a, b): hours for a, b, hours in to_sorted_tuples(run_sql(statement, data_dir))
    }
    min_rides = shortest_path_costs(dict.fromkeys(direct_hours, 1))
    expected = [
        (*pair, hours, min_rides[pair], direct_hours.get(pair))
        for pair, hours in shortest_path_costs(direct_hours).items()
        if hours < inf
    ]
    assert_same_rows(service.terminal_ride_times(spark, data_dir), expected)


def test_stratified_sample_exports_ten_percent_of_journeys_per_line_in_full(
    spark, sample_dir, tmp_path
):
    journeys = tracks(sample_dir)
    sample = to_records(
        export_journey_sample(
            Inputs(spark, sample_dir).locations, str(tmp_path / "sample")
        )
    )
    journeys_per_line = Counter(
        (rows[0]["operator_ref"], rows[0]["line_ref"]) for rows in journeys.values()
    )
    assert Counter((row["operator_ref"], row["line_ref"]) for row in sample) == {
        line: -(-n // 10) for line, n in journeys_per_line.items()
    }
    assert sum(row["weight"] for row in sample) == pytest.approx(len(journeys))
    assert all(row["num_reports"] == len(journeys[row[JOURNEY]]) for row in sample)
    exported_df = spark.read.parquet(str(tmp_path / "sample")).select("id")
    assert_same_rows(
        exported_df,
        [(location["id"],) for row in sample for location in journeys[row[JOURNEY]]],
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    locations = Inputs(spark, awkward_dir).locations
    sample = to_sorted_tuples(geography.sample_journeys(spark, awkward_dir))
    assert (
        to_sorted_tuples(sample_journeys_by_line(locations.repartition(5)))
        == sample
        != to_sorted_tuples(sample_journeys_by_line(locations, seed=7))
    )
