"""Tests for listing poll files, recording them in the arrival log and streaming them. All files are synthetic."""

import json
import os
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from kerbside import cli
from kerbside.queries import feed
from kerbside.schemas import POLL, PROVENANCE, REPORT
from kerbside.sources import landing
from kerbside.sources.arrival_source import ArrivalReader
from kerbside.sources.arrivals import SWEEPER, ArrivalStore, entry_path, poll_path
from kerbside.sources.files import Storage
from kerbside.sources.folders import Folder, FolderEntry
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import LOCATIONS, Table
from kerbside.streaming.collector import FeedCollector
from kerbside.streaming.sweeping import follow_and_sweep
from tests.comparing import assert_same_rows, to_records
from tests.made_up import (
    DEPARTURE_TIME,
    make_activity_xml,
    payload,
    make_poll,
    write_parquet,
)
from tests.plain_feed import read_polls
from tests.stopping import stopped_before
from tests.test_collector import (
    expected_publications,
    expected_reports,
    expected_status,
)

VALID_PAYLOAD = payload(make_activity_xml())


def drop(folder: Path, files: dict[str, str]) -> str:
    """Write files to the landing folder without recording them in the arrival log."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def save_polls(folder: Path, rows: list[dict]) -> None:
    arrivals = ArrivalStore(str(folder))
    for row in rows:
        arrivals.save_poll(**row | {"payload": (row["payload"] or "").encode()})


def list_logged_paths(folder: Path) -> list[str]:
    arrivals = ArrivalStore(str(folder))
    entries = [
        (writer, number)
        for writer, last in arrivals.positions().items()
        for number in range(1, last + 1)
    ]
    return [path for entry in entries for path in arrivals.paths_in(*entry)]


def read_paths_by_partition(
    reader: ArrivalReader, start: dict, end: dict
) -> list[list[str]]:
    partitions = reader.partitions(start, end)
    return [
        [path for batch in reader.read(partition) for path in batch["path"].to_pylist()]
        for partition in partitions
    ]


def test_polls_round_trip_through_files(spark, awkward_dir, tmp_path):
    folder = str(tmp_path / "in box %41 é/feed_polls")
    polls = Inputs(spark, awkward_dir).polls
    assert (
        landing.write_poll_files(polls.where("poll_id % 2 = 0"), folder)
        == polls.where("poll_id % 2 = 0").count()
    )
    assert (
        landing.write_poll_files(polls, folder)
        == polls.where("poll_id % 2 != 0").count()
    )
    assert (
        len(set(list_logged_paths(Path(folder))))
        == len(list_logged_paths(Path(folder)))
        == polls.count()
    )
    assert_same_rows(
        feed.scan_polls(spark, os.path.dirname(folder)).drop("path"),
        polls.fillna({"payload": ""}),
    )
    assert_same_rows(
        feed.feed_health(spark, os.path.dirname(folder)),
        feed.feed_health(spark, awkward_dir),
    )


def test_feed_code_poll_id_and_timestamp_round_trip_through_path(spark, tmp_path):
    codes = [
        "",
        ".",
        "..",
        "_x",
        "a/b",
        "a%2Fb",
        "a b+c",
        "feed=x/",
        "line\nbreak",
        "é𝒜",
        "*?[{:",
    ]
    rows = [make_poll(i - 2, VALID_PAYLOAD, code) for i, code in enumerate(codes)]
    rows[0]["polled_at"] = datetime(1969, 12, 31, 23, 59, 59, 250000)
    save_polls(tmp_path, rows)
    assert_same_rows(
        landing.read_poll_files(spark, str(tmp_path)).drop("path"),
        [row.values() for row in rows],
    )
    assert landing.sweep_poll_files(spark, str(tmp_path), grace=timedelta()) == 0


def test_listing_parses_paths_and_skips_hidden_and_non_xml_files(spark, tmp_path):
    files = [
        "feed=A/1_5.xml",
        "feed=A/x/y/2.xml",
        "2024/feed=B/3.xml",
        "feed=100%/4.xml",
        "feed=A/x5.xml",
        "6.xml",
    ]
    ignored = ["feed=A/7.json", "feed=A/.8.xml", "feed=A/_tmp/9.xml"]
    folder = drop(tmp_path, dict.fromkeys(files + ignored, "abc"))
    os.utime(tmp_path / "2024/feed=B/3.xml", (0, 86_400))
    listing = landing.list_poll_files(spark, folder)
    expected = [(1, "A"), (2, "A"), (3, "B"), (4, "100%"), (None, "A"), (None, None)]
    assert_same_rows(
        listing.select("poll_id", "feed", "size"), [(*row, 3) for row in expected]
    )
    expected_times = [(datetime(1970, 1, 1, microsecond=5),), (datetime(1970, 1, 2),)]
    assert_same_rows(
        listing.where("poll_id IN (1, 3)").select("polled_at"), expected_times
    )
    assert_same_rows(
        landing.read_poll_files(spark, f"{folder}/feed=A/x").select("poll_id", "feed"),
        [(2, "A")],
    )


def test_feed_filter_prunes_partitions(spark, tmp_path):
    folder = drop(
        tmp_path,
        {
            "feed=007/1.xml": VALID_PAYLOAD,
            "feed=7/2.xml": VALID_PAYLOAD,
            "old/feed=007/3.xml": "",
            "4.xml": "",
        },
    )
    # The symlink loop makes any attempt to list this folder fail.
    (tmp_path / "feed=7/loop").symlink_to("loop")
    assert_same_rows(
        landing.read_poll_files(spark, folder, ["007"]).select("poll_id", "payload"),
        [(1, VALID_PAYLOAD), (3, "")],
    )
    with pytest.raises(Exception, match="symbolic links"):
        landing.list_poll_files(spark, folder)


def test_date_filter_prunes_partitions(spark, tmp_path):
    names = [
        "1970-01-01/1_86400000000.xml",
        "1970-01-02/2_0.xml",
        "3_86399999999.xml",
        "4_86400000000.xml",
    ]
    folder = drop(tmp_path, {f"feed=A/{name}": "" for name in names})
    (tmp_path / "feed=A/1970-01-02/loop").symlink_to("loop")
    assert_same_rows(
        landing.list_poll_files(spark, folder, dates=[date(1970, 1, 1)]).select(
            "poll_id"
        ),
        [(1,), (3,)],
    )


def test_listing_runs_on_executors_and_balances_skewed_feed(spark, tmp_path):
    folder = drop(
        tmp_path, {f"feed={'A' if i % 10 else 'B'}/{i}.xml": "" for i in range(400)}
    )
    with (
        patch("os.scandir", side_effect=AssertionError),
        patch.object(Storage, "names", side_effect=AssertionError),
    ):
        partition_counts = (
            landing.read_poll_files(spark, folder)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts) == 400
        and max(count for _, count in partition_counts) < 140
    )


def test_empty_folder_has_no_polls_and_missing_folder_raises(spark, tmp_path):
    assert (
        landing.read_poll_files(spark, str(tmp_path)).count()
        == landing.sweep_poll_files(spark, str(tmp_path))
        == 0
    )
    for read_fn in (landing.read_poll_files, landing.stream_poll_files):
        with pytest.raises(FileNotFoundError):
            read_fn(spark, str(tmp_path / "mistyped"))


def test_remote_filesystem_listing_matches_mounted_filesystem(tmp_path):
    mounted = Folder(
        drop(tmp_path, {"a b.xml": "abc", "sub/c.xml": "", ".hidden": "", "_log/x": ""})
    )
    with patch.object(fs, "FileSystem") as mock_fs:
        mock_fs.from_uri.return_value = (
            fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem()),
            tmp_path.name,
        )
        remote = Folder("s3a://made-up-bucket/landing")
    mock_fs.from_uri.assert_called_once_with("s3://made-up-bucket/landing")
    for folder in (mounted, remote):
        (file, subfolder), file_stat = (
            sorted(folder.items("")),
            (tmp_path / "a b.xml").stat(),
        )
        assert (
            file
            == folder.item("a%20b.xml")
            == ("a%20b.xml", False, 3, file_stat.st_mtime_ns // 1000)
        )
        assert subfolder[:2] == ("sub", True) and folder.read(file.name) == b"abc"
        assert not list(folder.items("absent")) and not folder.item(
            f"../{tmp_path.name}/sub"
        )


def test_interrupted_sweep_resumes_in_poll_id_order(
    spark, tmp_path, monkeypatch, tiny_tasks
):
    monkeypatch.setattr(landing, "ENTRY_FILES", 2)
    paths = [f"feed={'AB'[i % 2]}/{i}.xml" for i in range(101)]
    folder = drop(tmp_path, dict.fromkeys(paths, ""))
    with stopped_before("/4.txt"):
        landing.sweep_poll_files(spark, folder)
    assert list_logged_paths(tmp_path) == paths[:6]
    assert [landing.sweep_poll_files(spark, folder) for _ in range(2)] == [95, 0]
    assert list_logged_paths(tmp_path) == paths


def test_concurrent_sweeps_log_each_file_once(spark, tmp_path):
    folder = drop(tmp_path, {"feed=A/1.xml": "", "feed=B/2.xml": ""})
    original_parts = Storage.parts
    pending_sweeps = [["B"]]

    def parts_with_concurrent_sweep(storage: Storage, staging_dir: str) -> list[str]:
        if pending_sweeps:
            landing.sweep_poll_files(spark, folder, pending_sweeps.pop())
        return original_parts(storage, staging_dir)

    with patch.object(Storage, "parts", parts_with_concurrent_sweep):
        landing.sweep_poll_files(spark, folder)
    assert list_logged_paths(tmp_path) == ["feed=B/2.xml", "feed=A/1.xml"]


def test_sweep_allows_grace_period_for_fetcher_to_log_its_file(spark, tmp_path):
    save_polls(tmp_path, [make_poll(1, VALID_PAYLOAD), make_poll(1, "<saved again")])
    folder = drop(
        tmp_path,
        {
            "feed=OPA/2.xml": VALID_PAYLOAD,
            "feed=OPA/3.xml": VALID_PAYLOAD,
            "feed=OPB/4.xml": VALID_PAYLOAD,
        },
    )
    os.utime(tmp_path / "feed=OPA/2.xml", (0, 0))
    landing.sweep_poll_files(spark, folder)
    assert list_logged_paths(tmp_path) == [
        poll_path(1, "OPA", make_poll(1, "")["polled_at"]),
        "feed=OPA/2.xml",
        "feed=OPB/4.xml",
    ]
    assert (tmp_path / list_logged_paths(tmp_path)[0]).read_text() == VALID_PAYLOAD


def test_trigger_cost_is_independent_of_history_size(tmp_path):
    def measure_trigger_cost(history_size: int) -> tuple[int, int]:
        folder = tmp_path / str(history_size)
        save_polls(folder, [make_poll(i, "", f"F{i % 2}") for i in range(history_size)])
        reader = ArrivalReader(str(folder), [], 4)
        listed_entries = []
        original_items = Folder.items
        start = reader.latestOffset()
        assert start == {
            "entries": {"feed=F0": history_size // 2, "feed=F1": history_size // 2}
        }
        save_polls(folder, [make_poll(history_size + i, "", "F0") for i in range(3)])

        def items_spy(self: Folder, path: str) -> list:
            listed_entries.extend(entries := list(original_items(self, path)))
            return entries

        with (
            patch.object(Folder, "items", items_spy),
            patch.object(
                Folder, "item", autospec=True, side_effect=Folder.item
            ) as mock_item,
            patch.object(Folder, "read", side_effect=AssertionError),
        ):
            assert len(reader.partitions(start, reader.latestOffset())) == 3
        return len(listed_entries), mock_item.call_count

    assert measure_trigger_cost(4) == measure_trigger_cost(4400) == (2, 8)


def test_backlog_is_partitioned_evenly_and_batch_replay_is_deterministic(tmp_path):
    save_polls(
        tmp_path,
        [make_poll(i, "", "busy" if i % 10 else f"F{i % 30}") for i in range(3000)],
    )
    reader = ArrivalReader(str(tmp_path), [], 4)
    start = reader.initialOffset()
    end = reader.latestOffset()
    partition_paths = read_paths_by_partition(reader, start, end)
    assert (
        sum(partition_paths, []) == list_logged_paths(tmp_path)
        and max(map(len, partition_paths)) < 300
    )
    save_polls(tmp_path, [make_poll(3000, "", "busy"), make_poll(3001, "", "new")])
    assert (
        read_paths_by_partition(ArrivalReader(str(tmp_path), [], 4), start, end)
        == partition_paths
    )
    assert read_paths_by_partition(reader, end, end) == [[]]
    assert (
        len(
            sum(
                read_paths_by_partition(
                    ArrivalReader(str(tmp_path), ["F10"], 4), start, end
                ),
                [],
            )
        )
        == 100
    )


def test_planning_large_backlog_uses_one_lookup_per_page_and_no_listing(tmp_path):
    reader = ArrivalReader(str(tmp_path), [], 4)
    entry = FolderEntry("1.txt", False, 50, 0)
    with (
        patch.object(Folder, "items", side_effect=AssertionError),
        patch.object(Folder, "item", return_value=entry) as mock_item,
    ):
        partitions = reader.partitions(
            {"entries": {"feed=A": 7}}, {"entries": {"feed=A": 10_000_007}}
        )
    entry_ranges = [
        entry_range for partition in partitions for _, entry_range in partition.value
    ]
    assert (
        mock_item.call_count == 10_000
        and len(entry_ranges) < 2 * len(partitions) < 100_000
    )
    assert [r.start for r in entry_ranges] + [10_000_008] == [8] + [
        r.stop for r in entry_ranges
    ]


def test_missing_log_entry_in_large_backlog_fails_read_task(tmp_path):
    drop(
        tmp_path,
        {
            entry_path("feed=A", number): "feed=A/1.xml\n"
            for number in range(1, 1200)
            if number != 500
        },
    )
    reader = ArrivalReader(str(tmp_path), [], 4)
    with pytest.raises(FileNotFoundError, match="500.txt"):
        read_paths_by_partition(reader, reader.initialOffset(), reader.latestOffset())


def test_reader_accepts_truncated_log_but_rejects_gaps_and_incompatible_offsets(
    tmp_path,
):
    drop(
        tmp_path,
        {
            entry_path(SWEEPER, number): f"feed=A/{number}.xml\n"
            for number in (2999, 3000, 3001)
        },
    )
    reader = ArrivalReader(str(tmp_path), [], 1)
    end = reader.latestOffset()
    assert read_paths_by_partition(reader, reader.initialOffset(), end) == [
        [f"feed=A/{n}.xml" for n in (2999, 3000, 3001)]
    ]
    with pytest.raises(FileNotFoundError, match="lost entries"):
        reader.partitions({"entries": {SWEEPER: 2990}}, end)
    with pytest.raises(ValueError, match="another source"):
        reader.partitions({"logOffset": 3}, end)


def test_collector_handles_restarts_and_duplicate_log_entries(
    spark, awkward, awkward_dir, tmp_path
):
    rows = awkward["feed_polls"]
    polls = read_polls(awkward_dir)
    collector = FeedCollector(
        str(tmp_path / "out"), store=True, publish=True, pause_seconds=None
    )

    def ingest_batch(batch: list[dict]) -> None:
        save_polls(tmp_path / "in", batch)
        # Simulate a faulty writer that logs every path again, including this batch's polls.
        arrivals = ArrivalStore(str(tmp_path / "in"))
        all_paths = "\n".join(set(list_logged_paths(tmp_path / "in")))
        arrivals.folder.write(
            entry_path("echo", arrivals.last_entry("echo") + 1), all_paths.encode()
        )
        collector.start(
            landing.stream_poll_files(spark, str(tmp_path / "in"))
        ).awaitTermination()

    ingest_batch(rows[:31])
    with stopped_before("/feeds/"):
        ingest_batch(rows[31:70])
    ingest_batch(rows[70:])

    assert_same_rows(collector.status(spark), expected_status(polls))
    assert_same_rows(collector.publications(spark), expected_publications(polls))
    stored = (
        collector.table(spark, "locations")
        .read()
        .select("id", *PROVENANCE.names, *REPORT.names, "departure_date")
    )
    assert_same_rows(
        stored,
        [(row_id, *row) for row_id, row in enumerate(expected_reports(polls), 1)],
    )
    offset = json.loads(
        (tmp_path / "out/_checkpoint/offsets/2").read_text().splitlines()[-1]
    )
    assert (
        sum(offset["entries"].values()) == len(rows) + 3
        and not (tmp_path / "out/_checkpoint/sources").exists()
    )


def test_running_stream_handles_late_empty_and_missing_files_for_selected_feeds(
    spark, tmp_path
):
    polls = landing.stream_poll_files(spark, str(tmp_path), ["OPA"]).select(
        "poll_id", "payload"
    )
    records = []
    query = polls.writeStream.foreachBatch(
        lambda batch_df, _: records.extend(to_records(batch_df))
    ).start()
    try:
        save_polls(
            tmp_path,
            [
                make_poll(10, VALID_PAYLOAD),
                make_poll(11, VALID_PAYLOAD, "OPB"),
                make_poll(12, ""),
            ],
        )
        query.processAllAvailable()
        assert len(records) == 2
        drop(
            tmp_path,
            {
                poll_path(1, "OPA", DEPARTURE_TIME - timedelta(days=900)): "late",
                "feed=OPB/2.xml": "late",
            },
        )
        os.utime(next(tmp_path.rglob("1_*.xml")), (0, 0))
        landing.sweep_poll_files(spark, str(tmp_path))
        Folder(str(tmp_path)).write(entry_path("script", 1), b"feed=OPA/13.xml\r\n\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(tuple(row.values()) for row in records) == [
        (1, "late"),
        (10, VALID_PAYLOAD),
        (12, ""),
        (13, None),
    ]


def test_sweeps_back_off_exponentially_when_no_files_are_found(spark, tmp_path):
    query = Mock(**{"awaitTermination.side_effect": [False] * 6 + [True]})
    with patch(
        "kerbside.streaming.sweeping.sweep_poll_files",
        side_effect=[9, 0, 0, 0, 0, 1, 0],
    ):
        follow_and_sweep(
            spark, str(tmp_path), lambda _: query, least_seconds=5, most_seconds=30
        )
    assert [call.args[0] for call in query.awaitTermination.call_args_list] == [
        5,
        10,
        20,
        30,
        30,
        5,
        10,
    ]


def test_cli_replays_table_into_collector_with_sweeping_disabled(spark, tmp_path):
    table_path = write_parquet(
        tmp_path / "polls.parquet",
        [make_poll(1, VALID_PAYLOAD), make_poll(2, VALID_PAYLOAD, "OPB")],
        POLL,
    )
    home = str(tmp_path / "home")
    folder = drop(tmp_path / "in", {"feed=OPA/3.xml": VALID_PAYLOAD})

    def run_and_get_poll_ids(*commands: list[str]) -> list[int]:
        for command in commands:
            cli.main(command)
        return sorted(
            row.poll_id
            for row in Table(spark, f"{home}/locations", LOCATIONS).read().collect()
        )

    collect_command = ["collect", home, folder, "--store", "--once", "--sweep", "0"]
    assert run_and_get_poll_ids(
        ["replay", table_path, folder, "--operators", "OPA"], collect_command
    ) == [1]
    assert run_and_get_poll_ids(["sweep", folder], collect_command) == [1, 3]
    assert run_and_get_poll_ids(
        ["replay", table_path, folder], ["ingest", home, folder, "--operators", "OPB"]
    ) == [1, 2, 3]
