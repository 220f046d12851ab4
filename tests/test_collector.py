"""Test the feed collector across micro-batches, failures and restarts."""

import gzip
import json
import time
from pathlib import Path

import pytest
from kerbside.queries import streams
from kerbside.schemas import POLL, PROVENANCE, REPORT
from kerbside.sources.inputs import stream_parquet
from kerbside.sources.landing import (
    read_poll_files,
    stream_poll_files,
    sweep_poll_files,
)
from kerbside.streaming.collector import FeedCollector
from tests.comparing import assert_same_rows, to_records
from tests.made_up import make_activity_xml, payload, make_poll, write_parquet
from tests.plain_feed import (
    Poll,
    group_by_key,
    read_polls,
    group_successful_polls_by_feed,
)
from tests.stopping import stopped_before


def expected_status(polls: list[Poll]) -> list[tuple]:
    rows = []
    for feed_name, feed_polls in group_by_key(polls, lambda p: p.feed):
        successful_polls = [p for p in feed_polls if p.successful]
        valid_count = sum(len(p.valid) for p in successful_polls)
        row = (
            feed_name,
            len(feed_polls),
            len(feed_polls) - len(successful_polls),
            valid_count,
            sum(len(p.activities) for p in successful_polls) - valid_count,
        )
        for output_polls in (successful_polls, successful_polls[2::3]):
            row += (
                (output_polls[-1].poll_id, len(output_polls[-1].valid))
                if output_polls
                else (None, None)
            )
        rows.append(row)
    return rows


def expected_publications(polls: list[Poll]) -> list[tuple]:
    return [
        (
            feed_name,
            p.poll_id,
            p.polled_at,
            3 * ordinal,
            len(p.valid),
            ordinal == len(successful_polls) // 3,
        )
        for feed_name, successful_polls in group_successful_polls_by_feed(polls)
        for ordinal, p in enumerate(successful_polls[2::3], 1)
    ]


def expected_snapshots(polls: list[Poll]) -> list[tuple]:
    latest_polls = [
        successful_polls[-1]
        for _, successful_polls in group_successful_polls_by_feed(polls)
    ]
    return [
        (p.feed, a.pos, p.poll_id, p.document["timestamp"], *a.shown.values())
        for p in latest_polls
        for a in p.valid
    ]


def expected_reports(polls: list[Poll]) -> list[tuple]:
    valid_activities = [(p, a) for p in polls for a in p.valid]
    return [
        (
            p.poll_id,
            a.pos,
            p.feed,
            *a.values.values(),
            a.values["origin_aimed_departure_time"].date(),
        )
        for p, a in valid_activities
    ]


def ingest_polls(
    spark, collector: FeedCollector, landing_dir: Path, rows: list[dict]
) -> None:
    if rows:
        write_parquet(landing_dir / f"{rows[0]['poll_id']}.parquet", rows, POLL)
    collector.start(stream_parquet(spark, str(landing_dir), POLL)).awaitTermination()


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.run_feed_collection, expected_status),
        (streams.stream_throttled_publish, expected_publications),
        (streams.stream_latest_snapshot, expected_snapshots),
        (streams.stream_ingest_polls, expected_reports),
    ],
)
def test_final_state_matches_reference(spark, sample_dir, query, expected):
    assert_same_rows(query(spark, sample_dir), expected(read_polls(sample_dir)))


def test_all_outputs_recover_after_failures(spark, awkward, awkward_dir, tmp_path):
    rows = awkward["feed_polls"]
    polls = read_polls(awkward_dir)
    output_dir = tmp_path / "out"
    collector = FeedCollector(
        str(output_dir), store=True, publish=True, pause_seconds=None
    )
    ingest_polls(spark, collector, tmp_path / "in", rows[:31])
    for batch, failure_path in ((rows[31:70], "/snapshots/"), (rows[70:], "/feeds/")):
        with stopped_before(failure_path):
            ingest_polls(spark, collector, tmp_path / "in", batch)
        ingest_polls(spark, collector, tmp_path / "in", [])

    assert_same_rows(collector.status(spark), expected_status(polls))
    assert_same_rows(collector.publications(spark), expected_publications(polls))
    assert_same_rows(collector.snapshots(spark), expected_snapshots(polls))
    stored_df = (
        collector.table(spark, "locations")
        .read()
        .select("id", *PROVENANCE.names, *REPORT.names, "departure_date")
    )
    assert_same_rows(
        stored_df,
        [(report_id, *row) for report_id, row in enumerate(expected_reports(polls), 1)],
    )
    rejected_count = sum(
        len(p.activities) - len(p.valid) if p.successful else 1 for p in polls
    )
    assert collector.table(spark, "quarantine").read().count() == rejected_count

    successful_polls = dict(group_successful_polls_by_feed(polls))["007"]
    published = gzip.decompress(
        (output_dir / "published/feed=007/current_bus_locations.json").read_bytes()
    )
    assert json.loads(published) == successful_polls[2::3][-1].document
    assert (
        json.loads((output_dir / "snapshots/feed=007/snapshot.json").read_bytes())
        == successful_polls[-1].document
    )
    assert (
        json.loads((output_dir / "snapshots/feed=gone/snapshot.json").read_bytes())[
            "data"
        ]
        == []
    )


def test_older_or_failed_poll_does_not_overwrite_snapshot(spark, tmp_path):
    collector = FeedCollector(
        str(tmp_path / "out"), operator_codes=["OPA"], pause_seconds=None
    )
    ingest_polls(
        spark,
        collector,
        tmp_path / "in",
        [
            make_poll(5, payload(make_activity_xml(vehicle_ref="new"))),
            make_poll(6, payload(make_activity_xml()), "OPB"),
        ],
    )
    ingest_polls(
        spark,
        collector,
        tmp_path / "in",
        [
            make_poll(4, payload(make_activity_xml(vehicle_ref="old"))),
            make_poll(7, None),
        ],
    )
    assert [
        (row["poll_id"], row["vehicle_ref"])
        for row in to_records(collector.snapshots(spark))
    ] == [(5, "new")]
    assert (
        not (tmp_path / "out/locations").exists()
        and not (tmp_path / "out/published").exists()
    )


def test_keeps_running_until_stopped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    collector = FeedCollector(str(tmp_path / "out"), pause_seconds=0.2)
    query = collector.start(stream_parquet(spark, str(tmp_path / "in"), POLL))
    try:
        time.sleep(0.5)
        Path(
            write_parquet(
                tmp_path / "first.parquet",
                [make_poll(1, payload(make_activity_xml()))],
                POLL,
            )
        ).rename(tmp_path / "in/first.parquet")
        query.processAllAvailable()
        assert query.isActive and collector.snapshots(spark).count() == 1
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("path", "settings"),
    [
        ("file", {}),
        ("file/below", {}),
        ("out", {"publish_interval": 0}),
        ("out", {"published_name": "../up.json"}),
    ],
)
def test_rejects_invalid_settings_before_starting(spark, tmp_path, path, settings):
    (tmp_path / "file").write_text("kept")
    with pytest.raises(ValueError):
        FeedCollector(str(tmp_path / path), **settings).start(
            stream_parquet(spark, str(tmp_path), POLL)
        )
    assert not spark.streams.active and (tmp_path / "file").read_text() == "kept"
