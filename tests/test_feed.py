"""Test poll parsing, ingestion and monitoring. All hand-written payloads, including malformed ones, are synthetic."""

import gzip
import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, col

from kerbside import schemas
from kerbside.functions.siri import is_well_formed
from kerbside.operators.feed import latest_successful_polls, parse_polls
from kerbside.plans.exports import archive_snapshots
from kerbside.queries import feed, streams
from kerbside.queries.journeys import LOCATIONS_TO_JOURNEYS_SQL
from kerbside.queries.reports import LINE_HOUR_REPORT_SQL
from kerbside.sources.inputs import Inputs
from kerbside.sources.landing import read_poll_files
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.made_up import (
    make_activity_xml,
    frame,
    key_of,
    payload,
    make_poll,
    write_inputs,
)
from tests.plain_feed import group_by_key, read_polls, group_successful_polls_by_feed


def parse_payloads(spark, payloads) -> list[dict]:
    polls_df = frame(
        spark,
        [make_poll(poll_id, text) for poll_id, text in enumerate(payloads)],
        schemas.POLL,
    )
    return to_records(parse_polls(polls_df).orderBy("poll_id", "pos"))


def parse_field_values(spark, field_name: str, raw_values) -> dict:
    rows = parse_payloads(
        spark, [payload(make_activity_xml(**{field_name: text})) for text in raw_values]
    )
    return {
        text: row["reason"] or row[field_name]
        for text, row in zip(raw_values, rows, strict=True)
    }


def test_parses_and_validates_numbers(spark):
    cases = {
        " 12.5\n": 12.5,
        "1.25E1": 12.5,
        "+.5": 0.5,
        "-90.": -90.0,
        None: "missing_element",
    }
    cases |= dict.fromkeys(
        ["", "x", "NaN", "-INF", "1,27", "1d", "0x1p3", "1e999", "90.0001", "1 2"],
        "bad_number",
    )
    assert parse_field_values(spark, "vehicle_lat", cases) == cases


def test_parses_and_validates_timestamps(spark):
    cases = {
        "2024-06-01T00:30:00+01:00": datetime(2024, 5, 31, 23, 30),
        "2024-06-01T00:30:00-0230": datetime(2024, 6, 1, 3),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.1234567Z": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    out_of_range = [
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01T00:00:00+25:00",
    ]
    malformed = [
        "",
        "2024",
        "2024-01-01",
        "2024-01-01 00:00:00",
        "2024-01-01T00:00:00Z\n",
        "20240101T000000Z",
    ]
    cases |= dict.fromkeys(out_of_range + malformed, "bad_time")
    assert parse_field_values(spark, "timestamp", cases) == cases


def test_text_is_unescaped_and_otherwise_preserved(spark):
    cases = {
        "007": "007",
        " ": " ",
        "": None,
        "a&amp;<![CDATA[<b>]]><!-- c -->&#233;": "a&<b>é",
        "1</LineRef><LineRef>2": "1",
    }
    assert parse_field_values(spark, "line_ref", cases) == cases


def test_handles_xml_document_variants(spark):
    valid_xml = payload(make_activity_xml())
    cases = {
        valid_xml.replace("<", "<s:")
        .replace("<s:/", "</s:")
        .replace("xmlns", "xmlns:s"): (0, None),
        '<?xml version="1.0" encoding="UTF-16"?>'
        + valid_xml.replace("<Bearing>", '<Bearing unit="deg">'): (0, None),
        valid_xml.replace("Bearing", "bearing"): (0, "missing_element"),
        payload("<VehicleActivity/>"): (0, "missing_element"),
        payload(f"<Wrapper>{make_activity_xml()}</Wrapper>"): (None, None),
        "<html><body>busy</body></html>": (None, None),
        valid_xml + valid_xml: (-1, "bad_document"),
        valid_xml.replace("Market", "&nbsp;"): (-1, "bad_document"),
    }
    assert [
        (row["pos"], row["reason"]) for row in parse_payloads(spark, cases)
    ] == list(cases.values())


def test_parses_polls_from_files(spark, tmp_path):
    feed_dir = tmp_path / "feed=007"
    feed_dir.mkdir()
    (feed_dir / "12_1709280000500000.xml").write_text(
        payload(make_activity_xml(), make_activity_xml()).replace("><", ">\n<")
    )
    (feed_dir / "13.xml").write_bytes(b"<Siri>\xff</Siri>")
    rows = to_records(
        parse_polls(read_poll_files(spark, str(tmp_path))).orderBy("poll_id", "pos")
    )
    assert [(row["feed"], row["poll_id"], row["pos"]) for row in rows] == [
        ("007", 12, 0),
        ("007", 12, 1),
        ("007", 13, -1),
    ]
    assert rows[0]["polled_at"] == datetime(2024, 3, 1, 8, 0, 0, 500000)


def test_preserves_text_around_unknown_elements(spark):
    mixed_content_xml = make_activity_xml(
        origin_name="Park<Note>closed</Note> Ride", vehicle_lat="<Q/>52.6"
    )
    (row,) = to_records(
        parse_polls(
            frame(spark, [make_poll(1, payload(mixed_content_xml))], schemas.POLL)
        )
    )
    assert (row["origin_name"], row["vehicle_lat"], row["reason"]) == (
        "Park Ride",
        52.6,
        None,
    )


def test_extends_lookback_only_for_failing_feeds(spark, monkeypatch):
    def guarded_is_well_formed(column: str):
        too_old = (col("feed") == "healthy") & (col("poll_id") < 98)
        return is_well_formed(column) & assert_true(~too_old).isNull()

    monkeypatch.setattr(
        "kerbside.operators.feed.is_well_formed", guarded_is_well_formed
    )
    polls = [make_poll(i, payload(), "healthy") for i in range(100)]
    polls += [
        make_poll(100 + i, payload() if i < 2 else "<cut", "failing") for i in range(40)
    ]
    latest_df = latest_successful_polls(
        frame(spark, [*polls, make_poll(200, None, "dead")], schemas.POLL)
    )
    assert_same_rows(
        latest_df.select("feed", "poll_id"), [("healthy", 99), ("failing", 101)]
    )


def test_ingest_polls(spark, data_dir):
    expected = [
        (p.poll_id, a.pos, p.feed, *a.values.values())
        for p in read_polls(data_dir)
        for a in p.valid
    ]
    assert_same_rows(feed.ingest_polls(spark, data_dir), expected)


def test_quarantine_rejects(spark, data_dir):
    polls = read_polls(data_dir)
    validation_results = [
        (p.poll_id, a.pos, p.feed, p.polled_at, a.reason)
        for p in polls
        for a in p.activities
    ]
    validation_results += [
        (p.poll_id, -1, p.feed, p.polled_at, "bad_document")
        for p in polls
        if not p.successful
    ]
    assert_same_rows(feed.validate_activities(spark, data_dir), validation_results)
    assert_same_rows(
        feed.quarantine_rejects(spark, data_dir),
        [row for row in validation_results if row[-1]],
    )


PARSE_STEPS = {
    feed.explode_activities: lambda a: a.texts.values(),
    feed.parse_coordinates: lambda a: [
        a.values[f"vehicle_{name}"] for name in ("lat", "lon", "bearing")
    ],
    feed.parse_timestamps: lambda a: [
        fields[name]
        for name in ("timestamp", schemas.DEPARTURE)
        for fields in (a.texts, a.values)
    ],
    feed.flatten_activities: lambda a: not a.reason and a.values.values(),
    feed.filter_operator: lambda a: not a.reason
    and a.vehicle[0] == "ZQXA"
    and a.values.values(),
    feed.snapshot_rows: lambda a: not a.reason and a.shown.values(),
}


@pytest.mark.parametrize("query", PARSE_STEPS)
def test_each_parse_step_matches_reference(spark, awkward_dir, query):
    rows = [
        (p, a, PARSE_STEPS[query](a))
        for p in read_polls(awkward_dir)
        for a in p.activities
    ]
    assert_same_rows(
        query(spark, awkward_dir),
        [(p.poll_id, a.pos, p.feed, *values) for p, a, values in rows if values],
    )


def test_scan_polls(spark, awkward, awkward_dir):
    assert_same_rows(
        feed.scan_polls(spark, awkward_dir),
        [row.values() for row in awkward["feed_polls"]],
    )


def test_assign_report_ids(spark, awkward, awkward_dir, any_task_size):
    valid_activities = [(p, a) for p in read_polls(awkward_dir) for a in p.valid]
    start_id = max(row["id"] for row in awkward["bus_location"]) + 1
    expected = [
        (p.poll_id, a.pos, report_id, a.values["entry_id"], a.values["timestamp"])
        for report_id, (p, a) in enumerate(valid_activities, start_id)
    ]
    assert_same_rows(feed.assign_report_ids(spark, awkward_dir), expected)


def test_check_column_widths(spark, awkward_dir):
    expected = [
        (p.poll_id, a.pos, name, p.feed, a.texts[name], len(a.texts[name]), width)
        for p in read_polls(awkward_dir)
        for a in p.valid
        for name, width in schemas.COLUMN_WIDTHS.items()
        if len(a.texts[name]) > width
    ]
    assert expected
    assert_same_rows(feed.check_column_widths(spark, awkward_dir), expected)


def test_polls_to_journeys(spark, awkward, awkward_dir, tmp_path):
    new_reports = [a.values for p in read_polls(awkward_dir) for a in p.valid]
    all_reports = awkward["bus_location"] + [
        row | {"id": report_id} for report_id, row in enumerate(new_reports, 10**9)
    ]
    summaries = to_records(
        run_sql(
            LOCATIONS_TO_JOURNEYS_SQL, write_inputs(tmp_path, bus_location=all_reports)
        )
    )
    affected_journey_keys = set(map(key_of, new_reports))
    expected = [
        row.values()
        for row in summaries
        if row[schemas.JOURNEY] in affected_journey_keys
    ]
    assert_same_rows(feed.polls_to_journeys(spark, awkward_dir), expected)


def test_run_live_reporting(spark, awkward, awkward_dir, tmp_path):
    new_reports = [a.values for p in read_polls(awkward_dir) for a in p.valid]
    all_reports = awkward["bus_location"] + [
        row | {"id": report_id} for report_id, row in enumerate(new_reports, 10**9)
    ]
    summaries = to_records(
        run_sql(
            LOCATIONS_TO_JOURNEYS_SQL,
            write_inputs(tmp_path / "raw", bus_location=all_reports),
        )
    )
    expected = run_sql(
        LINE_HOUR_REPORT_SQL,
        write_inputs(tmp_path / "summarised", journey_summary=summaries),
    )
    assert_same_rows(streams.run_live_reporting(spark, awkward_dir), expected)


def test_snapshot_archive(spark, awkward_dir, tmp_path):
    polls_by_id = {p.poll_id: p for p in read_polls(awkward_dir) if p.successful}
    rows = to_records(
        archive_snapshots(Inputs(spark, awkward_dir).polls, str(tmp_path / "archive"))
    )
    assert sorted(row["poll_id"] for row in rows) == list(polls_by_id)
    for row in rows:
        document = polls_by_id[row["poll_id"]].document
        assert json.loads(row["document"]) == document
        assert (row["snapshot_time"], row["num_entries"]) == (
            document["timestamp"],
            len(document["data"]),
        )
        assert row["vehicle_refs"] == [
            entry["vehicle_ref"] for entry in document["data"]
        ]
        assert row["directions"] == [
            entry["direction_ref"] for entry in document["data"]
        ]
    archived_jsonl = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("archive/feed=ZQXA/*.gz")
    )
    assert list(map(json.loads, archived_jsonl.splitlines())) == [
        p.document for p in polls_by_id.values() if p.feed == "ZQXA"
    ]


def test_write_snapshot(spark, awkward_dir):
    snapshots = {
        row["feed"]: json.loads(row["document"])
        for row in to_records(feed.write_snapshot(spark, awkward_dir))
    }
    assert snapshots == {
        feed_name: polls[-1].document
        for feed_name, polls in group_successful_polls_by_feed(read_polls(awkward_dir))
    }


def test_snapshot_changes(spark, awkward_dir, any_task_size):
    expected, null_position = [], (None, None)
    for feed_name, polls in group_successful_polls_by_feed(read_polls(awkward_dir)):
        previous = {}
        for p in polls:
            activities = [a for a in reversed(p.valid) if None not in a.vehicle]
            current = {
                a.vehicle: (a.values["vehicle_lat"], a.values["vehicle_lon"])
                for a in activities
            }
            for vehicle in previous | current:
                change = (
                    "appeared"
                    if vehicle not in previous
                    else "vanished" if vehicle not in current else "moved"
                )
                if previous.get(vehicle) != current.get(vehicle):
                    expected.append(
                        (
                            p.poll_id,
                            *vehicle,
                            feed_name,
                            change,
                            *previous.get(vehicle, null_position),
                            *current.get(vehicle, null_position),
                        )
                    )
            previous = current
    assert_same_rows(feed.snapshot_changes(spark, awkward_dir), expected)


def test_feed_health(spark, data_dir):
    first_poll_ids = {}
    for p in read_polls(data_dir):
        for a in p.valid:
            first_poll_ids.setdefault(
                (p.feed, a.vehicle, a.values["timestamp"]), p.poll_id
            )
    expected = [
        (
            *key,
            len(polls),
            sum(not p.successful for p in polls),
            sum(p.successful and not p.activities for p in polls),
            sum(len(p.valid) for p in polls),
            sum(len(p.activities) - len(p.valid) for p in polls),
            len({a.vehicle for p in polls for a in p.valid if None not in a.vehicle}),
            sum(list(first_poll_ids.values()).count(p.poll_id) for p in polls),
            sum(len((p.payload or "").encode()) for p in polls),
        )
        for key, polls in group_by_key(
            read_polls(data_dir),
            lambda p: (p.feed, datetime(*p.polled_at.timetuple()[:4])),
        )
    ]
    assert_same_rows(feed.feed_health(spark, data_dir), expected)


def test_feed_outages(spark, awkward_dir, any_task_size):
    expected = []
    for feed_name, polls in group_by_key(read_polls(awkward_dir), lambda p: p.feed):
        successful_polls = [
            (index, p)
            for index, p in enumerate(sorted(polls, key=lambda p: p.polled_at))
            if p.successful
        ]
        for (i, previous), (j, current) in zip(successful_polls, successful_polls[1:]):
            if (
                gap_seconds := (current.polled_at - previous.polled_at).total_seconds()
            ) > 60:
                expected.append(
                    (
                        feed_name,
                        previous.poll_id,
                        current.poll_id,
                        previous.polled_at,
                        current.polled_at,
                        gap_seconds,
                        j - i - 1,
                    )
                )
    assert_same_rows(feed.feed_outages(spark, awkward_dir), expected)


def test_report_staleness(spark, awkward_dir):
    valid_activities = [(p, a) for p in read_polls(awkward_dir) for a in p.valid]
    expected = []
    for key, rows in group_by_key(
        valid_activities, lambda row: (row[0].feed, row[1].values["line_ref"])
    ):
        ages = np.array(
            [(p.polled_at - a.values["timestamp"]).total_seconds() for p, a in rows]
        )
        counts = int((ages > 120).sum()), int((ages < 0).sum())
        expected.append(
            (*key, len(ages), *np.quantile(ages, [0.5, 0.95, 1]).tolist(), *counts)
        )
    assert_same_rows(feed.report_staleness(spark, awkward_dir), expected)


def test_feed_element_census(spark, data_dir):
    expected = []
    for feed_name, polls in group_by_key(read_polls(data_dir), lambda p: p.feed):
        activities = [(p.polled_at, a.leaves) for p in polls for a in p.activities]
        for path in {path for _, leaves in activities for path, _ in leaves}:
            poll_times = [
                polled_at for polled_at, leaves in activities if path in dict(leaves)
            ]
            non_empty_count = sum(
                any(text for leaf_path, text in leaves if leaf_path == path)
                for _, leaves in activities
            )
            expected.append(
                (
                    feed_name,
                    path,
                    len(poll_times),
                    non_empty_count,
                    len(poll_times) / len(activities),
                    min(poll_times),
                    max(poll_times),
                )
            )
    assert_same_rows(feed.feed_element_census(spark, data_dir), expected)
