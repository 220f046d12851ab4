"""Tests that batch jobs can be rerun after an interruption and reject input that would corrupt their tables."""

import gzip
import json
import zlib
from datetime import date, datetime

import pytest

from kerbside import cli
from kerbside.operators.journeys import locations_to_journeys
from kerbside.operators.reports import ReportPeriod
from kerbside.plans import exports, nightly
from kerbside.plans import summaries as summary_jobs
from kerbside.schemas import LOCATION, POLL, STORED_SUMMARY
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, SUMMARIES, Table
from tests.comparing import assert_same_rows
from tests.made_up import (
    DEPARTURE_TIME,
    make_activity_xml,
    frame,
    payload,
    report,
    summary,
    write_parquet,
)
from tests.stopping import stopped_before


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def locations(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "locations"), LOCATIONS)


@pytest.fixture
def summaries(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "summaries"), SUMMARIES)


def test_incremental_summaries_match_single_run(inputs, summaries):
    summaries.append(inputs.summaries)
    start = datetime(2024, 2, 22, 9)
    middle = datetime(2024, 2, 24, 12)
    end = date(2024, 2, 26)
    out_of_range_files = summaries.read([date(2024, 2, 21)]).inputFiles()
    summary_jobs.summarise_range(inputs.locations, summaries, start, middle)
    summary_jobs.summarise_range(inputs.locations, summaries, middle, end)
    incremental_result = summaries.read()
    summary_jobs.summarise_range(inputs.locations, summaries, start, end)
    assert_same_rows(summaries.read(), incremental_result)
    assert summaries.read([date(2024, 2, 21)]).inputFiles() == out_of_range_files


def test_clears_summaries_for_period_without_reports(spark, summaries):
    summaries.append(
        frame(
            spark,
            [summary(1, datetime(2024, 2, 29, 23)), summary(2, datetime(2024, 3, 1))],
            STORED_SUMMARY,
        )
    )
    summary_jobs.summarise_previous_day(frame(spark, []), summaries, date(2024, 3, 1))
    assert_same_rows(summaries.read().select("id"), [(2,)])


def test_rejects_period_not_aligned_to_hours(inputs, summaries):
    with pytest.raises(ValueError, match="whole hours"):
        summary_jobs.summarise_range(
            inputs.locations, summaries, DEPARTURE_TIME, date(2024, 3, 1)
        )


def test_upsert_is_atomic_and_idempotent(inputs, summaries):
    summaries.append(inputs.summaries)
    with stopped_before("/summaries/"):
        summary_jobs.upsert_summaries(inputs.locations, summaries)
    assert_same_rows(summaries.read().drop("departure_date"), inputs.summaries)
    summary_jobs.upsert_summaries(inputs.locations, summaries)
    merged = summaries.read()
    summary_jobs.upsert_summaries(inputs.locations, summaries)
    assert_same_rows(summaries.read(), merged)


def test_resuming_completed_backfill_writes_nothing(inputs, summaries):
    assert (
        summary_jobs.resume_backfill(inputs.locations, summaries)
        .where("status = 'written'")
        .count()
        > 0
    )
    assert (
        summary_jobs.resume_backfill(inputs.locations, summaries)
        .where("status = 'written'")
        .isEmpty()
    )


def test_report_compressed_in_parallel_is_single_json_document(
    spark, inputs, tmp_path, configure
):
    period = ReportPeriod(date(2024, 2, 23))
    documents = []
    for coalesce in ("true", "false"):
        configure("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        nightly.publish_daily_report(inputs.summaries, str(tmp_path), period)
        documents.append((tmp_path / nightly.REPORT_NAME).read_bytes())
    # Like a browser, zlib.decompress reads only the first gzip member.
    coalesced, partitioned = (
        json.loads(zlib.decompress(document, wbits=31)) for document in documents
    )
    assert (
        coalesced == partitioned == json.loads(gzip.decompress(documents[1]))
        and documents[0] != documents[1]
    )
    assert nightly.read_daily_report(spark, str(tmp_path)).count() == len(
        coalesced["detailed"] + coalesced["summary"]
    )


def test_track_export_writes_geojson_and_overwrites_previous_export(spark, tmp_path):
    for journey_ref in ("old", "new"):
        rows = [
            report(
                2,
                0.5,
                52.6,
                -1.5,
                vehicle_journey_ref=journey_ref,
                destination_name=None,
            ),
            report(1, 30, vehicle_journey_ref=journey_ref),
        ]
        exports.export_journey_tracks(frame(spark, rows), str(tmp_path / "tracks"))
    (feature,) = [
        json.loads(line)
        for path in tmp_path.glob("tracks/*.json")
        for line in path.read_text().splitlines()
    ]
    assert feature["type"] == "Feature"
    assert feature["geometry"] == {
        "type": "LineString",
        "coordinates": [[-1.5, 52.6], [1.3, 52.6]],
    }
    assert feature["properties"]["journey_date_line_ref"].endswith("_new")
    assert feature["properties"]["start_time"] == "2024-02-22T08:15:00.500000Z"
    assert feature["properties"]["destination_name"] is None


def test_cli_end_to_end_from_xml_to_published_report(spark, tmp_path, capsys):
    home = str(tmp_path / "home")
    landing_dir = tmp_path / "polls/feed=OPA"
    landing_dir.mkdir(parents=True)
    (landing_dir / "1.xml").write_text(
        payload(make_activity_xml(report(0, 1800, 52.7)))
    )
    reports_path = write_parquet(tmp_path / "reports.parquet", [report(1)], LOCATION)
    journeys_path = write_parquet(
        tmp_path / "journeys.parquet",
        [summary(1, datetime(2024, 2, 1, 8))],
        STORED_SUMMARY,
    )

    cli.main(["load", home, reports_path, journeys_path])
    cli.main(["collect", home, str(landing_dir.parent), "--store", "--once"])
    cli.main(["compact", home])
    cli.main(["live", home, "last-positions", "--once"])
    cli.main(["summarise", home, "--previous-day", "--run-date", "2024-02-23"])
    cli.main(
        [
            "summarise",
            home,
            "--publish-to",
            str(tmp_path / "www"),
            "--run-date",
            "2024-02-25",
        ]
    )
    cli.main(["superseded", home])

    document = json.loads(
        gzip.decompress((tmp_path / "www/daily_summary.json").read_bytes())
    )
    assert [
        (entry["hour"], entry["time_total_hrs_avg"]) for entry in document["detailed"]
    ] == [("2024-02-22T08:00:00", 0.5)]
    assert [
        (entry["hour_num"], entry["num_journeys"]) for entry in document["summary"]
    ] == [(8, 2)]
    superseded = capsys.readouterr().out
    assert superseded.count("/locations/write=") == 2
    assert all(
        f"/{table}/_manifests/" in superseded
        for table in ("feeds", "poll_ledger", "last-positions/result")
    )
