"""Results worked out by hand, mostly right on a rule's boundary.

Buses here run along the equator, where a thousandth of a degree of longitude is 111.319 metres.
"""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from kerbside.queries import geography, journeys, service, streams
from kerbside.schemas import JOURNEY
from tests.comparing import assert_same_rows
from tests.made_up import DEPARTURE_TIME, key_of, report, summary, write_inputs

STEP_METRES = 111.319490793
STEP_MILES = STEP_METRES / 1609.344
POLE_TO_POLE_MILES = 20_003_931.4586 / 1609.344
MONDAY = datetime(2024, 1, 1, 8)

_ids = count(1)


def make_journey_reports(
    code: str, *fixes: tuple[float, float], **fields
) -> list[dict]:
    """The reports of a journey, each given as seconds after ``DEPARTS`` and thousandths of a degree past 10° east."""
    own = {"vehicle_journey_ref": code, "vehicle_bearing": float(next(_ids))} | fields
    return [
        report(
            next(_ids),
            lat=0.0,
            lon=10 + east / 1000,
            timestamp=time_after_departure(seconds),
            **own,
        )
        for seconds, east in fixes
    ]


def time_after_departure(seconds: float) -> datetime:
    return DEPARTURE_TIME + timedelta(seconds=seconds)


def key(code: str, **fields) -> str:
    return key_of(report(0, vehicle_journey_ref=code, **fields))


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on trips or summaries, and compare some of its columns."""

    def compare(query, rows: list, columns: str, expected: list[tuple]) -> None:
        table = (
            {"bus_location": sum(rows, [])}
            if isinstance(rows[0], list)
            else {"journey_summary": rows}
        )
        result = query(spark, write_inputs(tmp_path / query.__name__, **table))
        assert_same_rows(result.select(*columns.split()), expected)

    return compare


def test_a_pair_without_elapsed_time_does_not_end_a_halt(check):
    trips = [
        make_journey_reports(
            "a", (0, 0), (30, 0), (60, 2), (90, 2), (90, 3), (150, 3), (180, 5)
        )
    ]
    episodes = [(1, 30.0, 1, True), (2, 90.0, 2, False)]
    check(
        geography.dwell_episodes,
        trips,
        "episode seconds num_segments at_terminal",
        episodes,
    )


def test_long_gaps_and_jumps_are_not_congestion_or_distance(check):
    trips = [
        make_journey_reports("a", (0, 1), (300, 1), (360, 4), (660.5, 5), (661.5, 9))
    ]
    columns = "cell_y cell_x hour_num num_segments speed_mph stationary_share"
    check(
        geography.congestion_grid,
        trips,
        columns,
        [(0, 1000, 8, 2, 30 * STEP_MILES, 5 / 6)],
    )
    totals = [(1, 8 * STEP_MILES, 4 * STEP_MILES, 660.5 / 3600)]
    check(
        journeys.plausible_journey_totals,
        trips,
        "num_jumps dist_total_miles plausible_miles plausible_hrs",
        totals,
    )


def test_a_hotspot_needs_three_journeys_in_each_of_its_touching_cells(check):
    halts = [2] * 3 + [6] * 3 + [10] * 2 + [14] * 3
    trips = [
        make_journey_reports(str(number), (0, east), (36, east))
        for number, east in enumerate(halts)
    ]
    hotspots = [(2500, 2, 6, 0.06, 10.004), (2503, 1, 3, 0.03, 10.014)]
    check(
        geography.stationary_hotspots,
        trips,
        "cell_x num_cells num_journeys stationary_hrs centre_lon",
        hotspots,
    )


def test_half_mile_marks_are_timed_within_their_segment(check):
    trips = [
        make_journey_reports(str(seconds), (0, 0), (seconds, 1.25 / STEP_MILES))
        for seconds in (300, 600, 30)
    ]
    marks = [(1, 2, 3.0, 3.8), (2, 2, 6.0, 7.6)]
    check(
        geography.route_progress_profile,
        trips,
        "mark num_journeys median_mins p90_mins",
        marks,
    )


def test_a_quarter_of_unusual_cells_is_not_yet_off_route(check):
    paths = {
        "a": [5, 15, 25],
        "b": [5, 15, 25, 35],
        "c": [5, 15, 25, 35],
        "d": [5, 15, 25, 95],
        "e": [5, 15, 85],
    }
    trips = [
        make_journey_reports(code, *enumerate(path)) for code, path in paths.items()
    ]
    verdicts = [(key(code), int(code in "de"), code == "e") for code in paths]
    check(
        geography.off_route_journeys,
        trips,
        f"{JOURNEY} unusual_cells off_route",
        verdicts,
    )


def test_silences_of_exactly_the_limit_do_not_count(check):
    trips = [
        make_journey_reports("a", (0, 0), (180, 1), (360.5, 2), (1260.5, 3), (2161, 4))
    ]
    check(
        streams.stream_signal_gaps,
        trips,
        "seconds last_lon",
        [(180.5, 10.001), (900.0, 10.002), (900.5, 10.003)],
    )
    sessions = [
        (time_after_departure(0), time_after_departure(1260.5), 4),
        (time_after_departure(2161), time_after_departure(2161), 1),
    ]
    check(
        streams.stream_vehicle_sessions,
        trips,
        "session_start session_end reports",
        sessions,
    )


def test_weeks_without_service_count_in_what_is_expected(check):
    weeks = [0, 0, 0, 2, 2, 3]
    rows = [
        summary(number, MONDAY + timedelta(weeks=week))
        for number, week in enumerate(weeks)
    ]
    rows.append(summary(9, MONDAY + timedelta(weeks=4), line_ref="9"))
    shortfall = [("8", MONDAY + timedelta(weeks=4), 0, 1.5)]
    check(
        service.missing_service,
        rows,
        "line_ref hour observed_journeys expected_journeys",
        shortfall,
    )


def test_outliers_are_measured_in_median_deviations(check):
    hours = [10, 10, 10, 10, 9, 9, 11, 11, 15, 4]
    rows = [
        summary(number, MONDAY, time_total_hrs=value)
        for number, value in enumerate(hours)
    ]
    check(
        service.runtime_outliers,
        rows,
        "time_total_hrs median_hrs mad_hrs score",
        [(4.0, 10.0, 1.0, -4.047)],
    )


def test_a_name_that_returns_starts_a_new_version(check):
    sightings = [(0, "Old"), (2, "Old"), (3, "Old"), (3, "New"), (5, "Old")]
    rows = [
        summary(
            number, MONDAY + timedelta(days=day), origin_name=name, destination_ref=None
        )
        for number, (day, name) in enumerate(sightings)
    ]
    versions = [
        (1, "Old", date(2024, 1, 4), 2),
        (2, "New", date(2024, 1, 6), 1),
        (3, "Old", None, 1),
    ]
    check(
        service.stop_name_history,
        rows,
        "version stop_name valid_to days_seen",
        versions,
    )


def test_a_departure_on_only_half_of_the_days_is_not_in_the_timetable(check):
    runs = [
        (minute, week)
        for minute, weeks in (("05", 4), ("20", 2), ("45", 3))
        for week in range(weeks)
    ]
    rows = []
    for number, (minute, week) in enumerate(runs):
        hour = MONDAY + timedelta(weeks=week)
        own_key = f"OP_A_{hour:%Y-%m-%dT%H}:{minute}0_8_{number}"
        rows.append(
            summary(number, hour, journey_date_line_ref=own_key, time_total_hrs=week)
        )
    columns = "operator_ref weekday departure_time days_run days_recorded run_mins headway_mins"
    slots = [
        ("OP_A", 1, "08:05", 4, 4, 90.0, None),
        ("OP_A", 1, "08:45", 3, 4, 60.0, 40),
    ]
    check(service.infer_timetable, rows, columns, slots)
