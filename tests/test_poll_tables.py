"""Tests for read-only Parquet poll tables and oversized bundles, using synthetic polls, corruption and I/O errors."""

import io
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside import cli
from kerbside.queries import streams
from kerbside.schemas import POLL
from kerbside.sources import landing
from kerbside.sources.arrival_source import ArrivalReader
from kerbside.sources.arrivals import PRIVATE_SWEEPER, ArrivalStore, entry_path
from kerbside.sources.bundles import Slice, unpack_bundle
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, Table
from tests.comparing import assert_same_rows
from tests.made_up import to_arrow_table, make_poll, write_parquet
from tests.plain_feed import read_polls
from tests.stopping import stopped_before
from tests.test_collector import expected_status
from tests.test_landing import VALID_PAYLOAD, read_paths_by_partition, save_polls


def write_row_groups(path: Path, poll_ids: range, row_group_size: int = 10) -> bytes:
    """Write polls in small row groups, and return the file's content."""
    path.parent.mkdir(parents=True, exist_ok=True)
    polls = to_arrow_table(
        [make_poll(poll_id, VALID_PAYLOAD) for poll_id in poll_ids], POLL
    )
    pq.write_table(polls, path, row_group_size=row_group_size, write_page_checksum=True)
    return path.read_bytes()


def get_poll_ids_by_partition(
    folder: Path, log_folder: Path, start_offset: dict | None = None
) -> list[list[int]]:
    """Return the poll IDs in each partition of the stream's next micro-batch."""
    reader = ArrivalReader(str(folder), [], 4, str(log_folder))
    partitions = read_paths_by_partition(
        reader, start_offset or reader.initialOffset(), reader.latestOffset()
    )
    return [
        [int(Path(path).name.partition("_")[0]) for path in paths]
        for paths in partitions
    ]


def ids_of(polls) -> list[int | None]:
    return [poll and poll["poll_id"] for poll in polls]


@pytest.fixture
def table(tmp_path, monkeypatch) -> Path:
    """Create a single-file table of 120 polls that is read as six slices."""
    content = write_row_groups(tmp_path / "polls.parquet" / "large.parquet", range(120))
    monkeypatch.setattr(landing, "SLICE_BYTES", len(content) // 6 + 1)
    return tmp_path / "polls.parquet"


@pytest.mark.parametrize("slices", [1, 3, 10, 25])
def test_slices_contain_each_poll_exactly_once(tmp_path, slices):
    content = write_row_groups(tmp_path / "polls.parquet", range(95))
    ids_by_slice = [
        ids_of(unpack_bundle(content, Slice(index, slices))) for index in range(slices)
    ]
    assert sum(ids_by_slice, []) == list(range(95))


def test_only_corrupt_row_group_is_lost(tmp_path):
    content = bytearray(write_row_groups(tmp_path / "polls.parquet", range(30)))
    payload_metadata = (
        pq.read_metadata(tmp_path / "polls.parquet").row_group(1).column(3)
    )
    content[payload_metadata.data_page_offset - 20] ^= 0xFF
    assert ids_of(unpack_bundle(bytes(content))) == [*range(10), None, *range(20, 30)]


@pytest.mark.parametrize("sound_reads", range(8))
def test_transient_storage_error_is_not_treated_as_corruption(tmp_path, sound_reads):
    read_outcomes = iter([True] * sound_reads + [False])

    class FlakyStream(io.BytesIO):
        def read(self, size: int) -> bytes:
            if not next(read_outcomes, True):
                raise ConnectionResetError("connection reset")
            return super().read(size)

    with pytest.raises(ConnectionResetError):
        list(
            unpack_bundle(
                FlakyStream(write_row_groups(tmp_path / "polls.parquet", range(30)))
            )
        )


def test_large_bundle_is_scanned_by_multiple_tasks(spark, table):
    rows = (
        landing.read_poll_files(spark, str(table))
        .selectExpr("poll_id", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        sorted(row.poll_id for row in rows) == list(range(120))
        and len({row.task for row in rows}) > 1
    )


def test_file_named_like_slice_is_read_in_full_and_logged_once(spark, tmp_path):
    folder = tmp_path / "polls.parquet"
    log_folder = tmp_path / "logs"
    write_row_groups(folder / "1-of-3.parquet", range(30))
    assert [
        landing.sweep_poll_files(spark, str(folder), log_folder=str(log_folder))
        for _ in range(2)
    ] == [1, 0]
    assert get_poll_ids_by_partition(folder, log_folder) == [list(range(30))]


def test_interrupted_sweep_resumes_remaining_slices_without_modifying_table(
    spark, table, tmp_path
):
    log_folder = tmp_path / "logs"
    original_paths = sorted(table.rglob("*"))
    with stopped_before(entry_path(PRIVATE_SWEEPER, 3)):
        landing.sweep_poll_files(spark, str(table), log_folder=str(log_folder))
    assert [
        landing.sweep_poll_files(spark, str(table), log_folder=str(log_folder))
        for _ in range(2)
    ] == [4, 0]
    assert get_poll_ids_by_partition(table, log_folder) == [
        list(range(start, start + 20)) for start in range(0, 120, 20)
    ]
    assert sorted(table.rglob("*")) == original_paths


def test_private_log_adds_only_files_missing_from_source_logs(spark, table, tmp_path):
    log_folder = tmp_path / "logs"
    landing.sweep_poll_files(spark, str(table))
    start_offset = {"entries": ArrivalStore(str(table)).positions()}
    save_polls(table, [make_poll(200, VALID_PAYLOAD)])
    write_parquet(table / "later.parquet", [make_poll(201, "")], POLL)
    assert landing.sweep_poll_files(spark, str(table), log_folder=str(log_folder)) == 1
    assert sorted(
        sum(get_poll_ids_by_partition(table, log_folder, start_offset), [])
    ) == [200, 201]


def test_bundle_logged_by_fetcher_is_not_logged_again_as_slices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "SLICE_BYTES", 500)
    ArrivalStore(str(tmp_path)).save_polls(
        [make_poll(poll_id, VALID_PAYLOAD) for poll_id in range(5)]
    )
    assert landing.sweep_poll_files(spark, str(tmp_path), grace=timedelta()) == 0


def test_collect_command_ingests_incrementally_across_restarts(spark, table, tmp_path):
    command = [
        "collect",
        f"{tmp_path}/home",
        str(table),
        "--store",
        "--once",
        "--log-folder",
        f"{tmp_path}/logs",
    ]
    cli.main(command)
    write_row_groups(table / "later.parquet", range(120, 125))
    cli.main(command)
    stored_df = Table(spark, f"{tmp_path}/home/locations", LOCATIONS).read()
    assert_same_rows(
        stored_df.select("id", "poll_id"),
        [(poll_id + 1, poll_id) for poll_id in range(125)],
    )


def test_streaming_queries_read_table_partitioned_by_feed_and_fail_on_corrupt_file(
    spark, awkward_dir, tmp_path
):
    Inputs(spark, awkward_dir).polls.repartition(2).write.partitionBy("feed").parquet(
        f"{tmp_path}/feed_polls.parquet"
    )
    assert_same_rows(
        streams.run_feed_collection(spark, str(tmp_path)),
        expected_status(read_polls(awkward_dir)),
    )
    (tmp_path / "feed_polls.parquet" / "cut.parquet").write_bytes(b"PAR1")
    with pytest.raises(Exception, match="cut.parquet is not a sound file of polls"):
        streams.stream_ingest_polls(spark, str(tmp_path))
