"""Tests that live tables converge to the same result regardless of arrival order, batching or interruptions."""

from datetime import timedelta
from itertools import product
from unittest.mock import patch

import pytest

from kerbside.operators.journeys import locations_to_journeys
from kerbside.operators.reports import line_hour_report
from kerbside.plans.summaries import merge_summaries
from kerbside.queries import streams
from kerbside.schemas import SUMMARY
from kerbside.sources.inputs import Inputs, stream_parquet
from kerbside.sources.tables import SUMMARIES, Table
from kerbside.streaming.fleet import (
    DeduplicatedReports,
    LastKnownPositions,
    VehicleSessions,
)
from kerbside.streaming.journeys import (
    JourneySummaries,
    OverrunAlerts,
    SignalGaps,
    median_running_times,
)
from kerbside.streaming.lines import LineActivity, LineHourReport
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    DEPARTURE_TIME,
    SCHEMAS,
    frame,
    payload,
    report,
    summary,
    write_parquet,
    write_inputs,
)
from tests.stopping import stopped_before

SQL_BY_TABLE = {
    DeduplicatedReports: streams.STREAM_DEDUPE_REPORTS_SQL,
    LastKnownPositions: streams.STREAM_LAST_KNOWN_POSITION_SQL,
    VehicleSessions: streams.STREAM_VEHICLE_SESSIONS_SQL,
    LineHourReport: streams.STREAM_LINE_HOUR_REPORT_SQL,
    LineActivity: streams.STREAM_LINE_ACTIVITY_SQL,
    JourneySummaries: streams.STREAM_JOURNEY_SUMMARIES_SQL,
    SignalGaps: streams.STREAM_SIGNAL_GAPS_SQL,
    OverrunAlerts: streams.STREAM_OVERRUN_ALERTS_SQL,
}


@pytest.mark.parametrize("kind", SQL_BY_TABLE)
def test_out_of_order_batches_with_restart_match_reference_sql(
    spark, awkward, tmp_path, kind
):
    full_input_dir = write_inputs(tmp_path / "whole", **awkward | {"late_location": []})
    source = "journey_summary" if kind is LineHourReport else "bus_location"
    rows = awkward[source]
    schema = SCHEMAS[source]
    batch_size = len(awkward[source]) // 3
    job_args = (
        [median_running_times(Inputs(spark, full_input_dir).summaries)]
        if kind is OverrunAlerts
        else []
    )
    job = kind(str(tmp_path / "job"), *job_args)

    def ingest_batch(name: str, batch: list[dict]):
        write_parquet(tmp_path / "in" / f"{name}.parquet", batch, schema)
        return job.catch_up(stream_parquet(spark, str(tmp_path / "in"), schema))

    ingest_batch("a", rows[:batch_size])
    with stopped_before("/result/"):
        ingest_batch("b", rows[batch_size : 2 * batch_size])
    assert_same_rows(
        ingest_batch("c", rows[2 * batch_size :]),
        run_sql(SQL_BY_TABLE[kind], full_input_dir),
    )


def test_late_duplicate_with_lower_id_retracts_summary_of_another_journey(
    spark, tmp_path
):
    job = JourneySummaries(str(tmp_path / "job"))
    schema = SCHEMAS["bus_location"]
    write_parquet(tmp_path / "in/a.parquet", [report(5, 0), report(6, 30)], schema)
    assert (
        job.catch_up(stream_parquet(spark, str(tmp_path / "in"), schema)).count() == 1
    )
    write_parquet(
        tmp_path / "in/b.parquet", [report(1, 0, vehicle_journey_ref="J2")], schema
    )
    assert (
        job.catch_up(stream_parquet(spark, str(tmp_path / "in"), schema)).count() == 0
    )


@pytest.mark.parametrize("kind", SQL_BY_TABLE)
def test_single_new_row_reads_and_writes_one_partition_per_table(spark, tmp_path, kind):
    def make_row(row_id: int, hour: int, line: str, seconds: int) -> dict:
        departure_time = DEPARTURE_TIME + timedelta(hours=hour)
        if kind is LineHourReport:
            return summary(row_id, departure_time.replace(minute=0), line_ref=line)
        return report(
            row_id, seconds, departs=departure_time, line_ref=line, vehicle_ref=line
        )

    baseline = [
        summary(i, DEPARTURE_TIME, line_ref=line, time_total_hrs=0.01)
        for i, line in enumerate("12345")
    ]
    job_args = (
        [median_running_times(frame(spark, baseline, SCHEMAS["journey_summary"]))]
        if kind is OverrunAlerts
        else []
    )
    job = kind(str(tmp_path / "job"), *job_args, buckets=4)
    schema = SCHEMAS["journey_summary" if kind is LineHourReport else "bus_location"]

    def ingest_batch(name: str, batch: list[dict]) -> set:
        write_parquet(tmp_path / "in" / name, batch, schema)
        job.start(
            stream_parquet(spark, str(tmp_path / "in"), schema)
        ).awaitTermination()
        return set(tmp_path.glob("job/*/write=*/cell=*"))

    initial_dirs = ingest_batch(
        "a.parquet",
        [
            make_row(i, *args)
            for i, args in enumerate(product(range(3), "12345", (0, 600)))
        ],
    )
    with patch.object(
        Table, "_read_folders", autospec=True, side_effect=Table._read_folders
    ) as mock_read:
        written_dirs = (
            ingest_batch("b.parquet", [make_row(99, 1, "3", 300)]) - initial_dirs
        )
    read_dirs = {
        tmp_path / table.path / folder
        for (table, folders), _ in mock_read.call_args_list
        for folder in folders
    }
    assert (
        read_dirs
        and written_dirs
        and len({path.name for path in read_dirs | written_dirs})
        == 1
        < len({path.name for path in initial_dirs})
    )


def test_updated_summaries_count_once_and_deleted_summaries_are_excluded(
    spark, tmp_path
):
    summaries = Table(spark, str(tmp_path / "summaries"), SUMMARIES)
    job = LineHourReport(f"{tmp_path}/job", buckets=2)
    hours = [DEPARTURE_TIME.replace(minute=0) + timedelta(days=day) for day in range(3)]

    def merge(upserts: list[dict], deletes: list[dict]) -> None:
        merge_summaries(
            frame(spark, upserts, SUMMARY), summaries, frame(spark, deletes, SUMMARY)
        )

    merge(
        [
            summary(i, hours[i // 2], line_ref=str(i), time_total_hrs=9.0)
            for i in range(5)
        ],
        [],
    )
    assert job.catch_up(summaries).count() == 5
    unchanged_files = (
        job.result(spark)
        .read(job.result(spark).layout.cells_of([hours[1].date()]))
        .inputFiles()
    )

    merge(
        [summary(0, hours[0], direction_ref="OUTBOUND")], deletes=[summary(4, hours[2])]
    )
    with stopped_before("/result/"):
        job.catch_up(summaries)
    assert_same_rows(job.catch_up(summaries), line_hour_report(summaries.read()))
    assert summaries.read().count() == 4 and set() < set(unchanged_files) < set(
        job.read(spark).inputFiles()
    )
    with pytest.raises(ValueError, match="revised"):
        VehicleSessions(str(tmp_path / "other")).start(summaries)
