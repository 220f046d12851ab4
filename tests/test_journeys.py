"""Tests for journey summaries and reports, using datasets small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest

from kerbside.operators import reports
from kerbside.operators.hours import summarise_hours
from kerbside.operators.journeys import journey_segments, locations_to_journeys
from kerbside.queries import reports as report_queries
from kerbside.schemas import STORED_SUMMARY
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.made_up import frame, report, summary

SAMPLE_REPORTS = [
    report(1, 30, 52.601),
    report(2, 0, 52.600),
    report(3, 30, 52.601),
    report(4, 90, 52.601),
    report(5, 90, 52.601, 1.301),
    report(6, 110, 52.601, 1.303),
    report(7, 200, 52.605, 1.303),
    report(8, 300, 52.7, vehicle_journey_ref="left with one report"),
    report(9, 0, 52.600, vehicle_journey_ref="left with one report"),
    report(10, 900, 52.800, vehicle_journey_ref="one instant"),
    report(11, 900, 52.801, vehicle_journey_ref="one instant"),
]


def test_segments_skip_duplicates_and_zero_duration_moves(spark):
    segments = to_records(
        journey_segments(frame(spark, SAMPLE_REPORTS)).orderBy("start_time")
    )
    assert [(row["from_id"], row["to_id"]) for row in segments] == [
        (2, 1),
        (1, 4),
        (5, 6),
        (6, 7),
    ]
    assert [row["speed_mph"] for row in segments] == pytest.approx(
        [8.297448, 0, 15.156251, 11.063269], abs=1e-6
    )


def test_journey_summary_keys_and_metrics(spark):
    (journey,) = to_records(locations_to_journeys(frame(spark, SAMPLE_REPORTS)))
    expected = {
        "journey_date_line_ref": "OPA_2024-02-22T08:151708589700_8_J1",
        "vehicle_journey_date_ref": "2024-02-22_J1",
        "num_points": 4,
        "num_points_stationary": 1,
        "time_total_hrs": 200 / 3600,
        "time_intv_med": 45 / 3600,
        "dist_total_miles": 0.429929,
        "speed_med_mph": 9.680358,
        "speed_mean_mph": 8.629242,
    }
    assert {name: journey[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    )


def test_thresholds_are_configurable(spark):
    locations = frame(spark, SAMPLE_REPORTS)
    assert (
        locations_to_journeys(locations, stationary_mph=12)
        .first()
        .num_points_stationary
        == 3
    )
    assert locations_to_journeys(locations, min_reports=7).isEmpty()


def test_summaries_ignore_later_duplicates_and_row_order(spark, awkward):
    rows = awkward["bus_location"]
    duplicated_rows = [
        row | {"id": row["id"] + 10**6, "vehicle_ref": "another"} for row in rows
    ] + rows[::-1]
    assert_same_rows(
        locations_to_journeys(frame(spark, duplicated_rows).repartition(7)),
        locations_to_journeys(frame(spark, rows)),
    )


def test_hourly_summary_computes_exact_mean_median_min_and_max(spark):
    rows = [
        summary(hours, datetime(2024, 1, 1), time_total_hrs=hours)
        for hours in (1, 2, 6)
    ]
    hourly_summary = summarise_hours(frame(spark, rows, STORED_SUMMARY)).first()
    assert [
        hourly_summary[f"time_total_{stat}_hrs"]
        for stat in ("mean", "med", "min", "max")
    ] == [3, 2, 1, 6]


def test_report_window_excludes_start_and_includes_end(spark):
    hours = [datetime(2024, 1, day, hour) for day in (25, 30) for hour in (0, 1)]
    summaries = frame(
        spark, [summary(i, hour) for i, hour in enumerate(hours)], STORED_SUMMARY
    )
    assert_same_rows(
        reports.report_window(summaries, date(2024, 1, 31), 7).select("id"),
        [(1,), (2,)],
    )


def test_report_metrics_round_half_to_even(spark):
    summaries = frame(
        spark,
        [
            summary(
                1, datetime(2024, 2, 20), time_total_hrs=0.0625, speed_med_mph=0.1875
            )
        ],
        STORED_SUMMARY,
    )
    entry = reports.round_report(reports.line_hour_report(summaries)).first()
    assert (entry.time_total_hrs_avg, entry.speed_med_mph_avg) == (0.062, 0.188)


@pytest.mark.parametrize(
    "query", [report_queries.report_document, report_queries.publish_json]
)
def test_report_document_is_valid_json_and_preserves_nulls(spark, awkward_dir, query):
    document = json.loads(
        "".join(row.line for row in query(spark, awkward_dir).collect())
    )
    assert list(document) == ["detailed", "summary", "num_days", "start"]
    assert (document["num_days"], document["start"]) == (7, "2024-02-22")
    entries = to_records(run_sql(report_queries.DAILY_REPORT_SQL, awkward_dir))
    for section, time_column in (("detailed", "hour"), ("summary", "hour_num")):
        fields = [time_column, *reports.LINE_AND_DIRECTION, *reports.REPORT_METRICS]
        expected = [
            {name: row[name] for name in fields}
            for row in entries
            if row["section"] == section
        ]
        assert sorted(document[section], key=repr) == sorted(expected, key=repr)
