"""Test the GTFS export of the observed timetable, as read by downstream tools."""

import csv
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from kerbside import cli
from kerbside.operators.observed_timetable import observed_timetable
from kerbside.plans.exports import export_observed_timetable
from kerbside.sources.gtfs import COLUMNS, validate_gtfs
from kerbside.sources.tables import LOCATIONS, Table
from tests.comparing import assert_same_rows
from tests.made_up import frame, key_of, report

LATE_NIGHT_DEPARTURE = datetime(2024, 2, 28, 23, 50)


def make_journey_reports(journey_id: int, lon: float = 1.3, **overrides) -> list[dict]:
    """Build reports for a journey first seen away from its origin after 90.9 seconds and last seen after an hour."""
    overrides |= {
        "vehicle_journey_ref": f"J{journey_id}",
        "vehicle_bearing": float(journey_id),
    }
    gps_fixes = [(0, 52.6), (30, 52.6001), (90.9, 52.61), (3600, 52.7)]
    return [
        report(10 * journey_id + i, *gps_fix, lon, **overrides)
        for i, gps_fix in enumerate(gps_fixes)
    ]


def read_gtfs_rows(gtfs_dir: Path, table_name: str) -> list[list[str]]:
    with open(gtfs_dir / f"{table_name}.txt", newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file, strict=True)
    assert header == COLUMNS[table_name]
    return rows


def test_exported_files_match_expected_rows(spark, tmp_path):
    opa_reports = make_journey_reports(1, 0.0005, departs=LATE_NIGHT_DEPARTURE)
    opb_reports = make_journey_reports(
        2,
        -0.0001,
        operator_ref="OP:B",
        origin_name="Park",
        departs=LATE_NIGHT_DEPARTURE,
    )
    excluded_reports = [
        *make_journey_reports(3, origin_ref=""),
        *make_journey_reports(4, destination_ref=None),
        *make_journey_reports(5)[:2],
    ]
    stop_times_df = export_observed_timetable(
        frame(spark, opa_reports + opb_reports + excluded_reports),
        str(tmp_path),
        "https://buses.example/",
    )

    opb_trip_id = key_of(opb_reports[0])
    opa_trip_id = key_of(opa_reports[0])
    agencies = [
        [code, code, "https://buses.example/", "Etc/UTC"] for code in ("OP:B", "OPA")
    ]
    assert read_gtfs_rows(tmp_path, "agency") == agencies
    assert read_gtfs_rows(tmp_path, "routes") == [
        ["OP%3AB:8", "OP:B", "8", "3"],
        ["OPA:8", "OPA", "8", "3"],
    ]
    assert read_gtfs_rows(tmp_path, "stops") == [
        ["S1", "Park", "52.6", "0.0002"],
        ["S2", "Market", "52.7", "0.0002"],
    ]
    assert read_gtfs_rows(tmp_path, "trips") == [
        [opb_trip_id, "OP%3AB:8", "20240228"],
        [opa_trip_id, "OPA:8", "20240228"],
    ]
    stop_times = [
        ["1", "S1", "23:51:30", "23:51:30"],
        ["2", "S2", "24:50:00", "24:50:00"],
    ]
    assert read_gtfs_rows(tmp_path, "stop_times") == [
        [trip_id, *stop_time]
        for trip_id in (opb_trip_id, opa_trip_id)
        for stop_time in stop_times
    ]
    assert read_gtfs_rows(tmp_path, "calendar_dates") == [["20240228", "20240228", "1"]]
    assert_same_rows(
        stop_times_df.select("service_date").distinct(), [(date(2024, 2, 28),)]
    )


@pytest.mark.parametrize("breaks", [[], ["two\nlines", "two\r\nlines", '"\n"', "\n"]])
def test_export_preserves_special_characters(spark, tmp_path, tiny_tasks, breaks):
    texts = [
        ' "Tŷ", <North>\\',
        '"',
        '""',
        "\\",
        'a\\"b',
        " ",
        "#1",
        "\ta\r",
        "null",
        "stop_id",
        "a\x00b",
        *breaks,
    ]
    text_columns = [
        "operator_ref",
        "line_ref",
        "origin_ref",
        "origin_name",
        "destination_ref",
    ]
    trips = [
        make_journey_reports(
            journey_id, destination_name="", **dict.fromkeys(text_columns, text)
        )
        for journey_id, text in enumerate(texts)
    ]
    unnamed_trip = make_journey_reports(
        99, operator_ref="", line_ref="", origin_name=None, destination_name=""
    )
    stop_times_df = export_observed_timetable(
        frame(spark, sum(trips, unnamed_trip)), str(tmp_path)
    )

    expected = [(key_of(rows[0]), *[text] * 4) for rows, text in zip(trips, texts)] * 2
    expected += [
        (key_of(unnamed_trip[0]), "", "", stop_id, stop_id) for stop_id in ("S1", "S2")
    ]
    assert_same_rows(
        stop_times_df.select(
            "trip_id", "agency_id", "route_short_name", "stop_id", "stop_name"
        ),
        expected,
    )
    assert [row[:2] for row in read_gtfs_rows(tmp_path, "stops")] == [
        [text, text] for text in sorted([*texts, "S1", "S2"])
    ]


def test_validates_primary_and_foreign_keys(spark):
    tables = observed_timetable(frame(spark, make_journey_reports(1)))
    string_columns = {
        name: [col(column).cast("string") for column in columns]
        for name, columns in COLUMNS.items()
    }
    valid_tables = {
        name: spark.createDataFrame(tables[name].select(*columns).toArrow())
        for name, columns in string_columns.items()
    }
    validate_gtfs(valid_tables)
    for name, df in valid_tables.items():
        with pytest.raises(ValueError, match=f"{name}.txt has .* more than once"):
            validate_gtfs(valid_tables | {name: df.union(df)})
        if name != "stop_times":
            with pytest.raises(ValueError, match=f"{name}.txt has .* nowhere"):
                validate_gtfs(valid_tables | {name: df.limit(0)})


def test_only_valid_export_overwrites_previous_export(spark, tmp_path):
    reports_df = frame(
        spark,
        make_journey_reports(1) + make_journey_reports(2, departs=LATE_NIGHT_DEPARTURE),
    )
    gtfs_dir = tmp_path / "gtfs"
    Table(spark, f"{tmp_path}/locations", LOCATIONS).append(reports_df)
    assert export_observed_timetable(reports_df.limit(0), str(gtfs_dir)).count() == 0
    cli.main(["export-gtfs", str(tmp_path), str(gtfs_dir), "--dates", "2024-02-28"])

    tables = observed_timetable(reports_df)
    with patch(
        "kerbside.plans.exports.observed_timetable",
        return_value=tables | {"stops": tables["stops"].limit(1)},
    ):
        with pytest.raises(ValueError, match="stop_times.txt refers to it"):
            export_observed_timetable(reports_df, str(gtfs_dir))
    assert [row[2] for row in read_gtfs_rows(gtfs_dir, "trips")] == ["20240228"]
