"""Tests for table storage, output folder replacement and scratch space."""

import shutil
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from kerbside.scale.scratch import materialise, scratch_scope, get_scratch_folder
from kerbside.schemas import LOCATION
from kerbside.sources.database import Database, to_database_types
from kerbside.sources.files import Storage, replacing_folder
from kerbside.sources.tables import (
    LOCATIONS,
    SUMMARIES,
    MicroBatch,
    ConcurrentChangeError,
    Table,
    superseded_paths,
)
from tests.comparing import assert_same_rows
from tests.made_up import DEPARTURE_TIME, frame, report
from tests.stopping import stopped_before

NEXT_DAY = DEPARTURE_TIME + timedelta(days=1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    locations = Table(spark, str(tmp_path / "table"), LOCATIONS)
    locations.append(
        frame(
            spark,
            [
                report(1),
                report(2, departs=NEXT_DAY),
                report(3, origin_aimed_departure_time=None),
            ],
        )
    )
    return locations


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.layout)


def ids(table: Table, days=None) -> list[int]:
    return sorted(row.id for row in reopen_table(table).read(days).collect())


def test_reads_by_date(table):
    assert table.days == [date(2024, 2, 22), date(2024, 2, 23)]
    assert (ids(table), ids(table, [NEXT_DAY.date(), None]), ids(table, [])) == (
        [1, 2, 3],
        [2, 3],
        [],
    )


def test_replace_can_clear_date_partition(spark, table):
    snapshot_df = table.read()
    table.replace(frame(spark, [report(4)]), [DEPARTURE_TIME.date(), NEXT_DAY.date()])
    assert ids(table) == [3, 4]
    assert snapshot_df.count() == 3


def test_interrupted_write_leaves_table_unchanged(spark, table):
    with stopped_before("_manifests"):
        table.replace(frame(spark, [report(4)]))
    assert ids(table) == [1, 2, 3]


def test_replayed_micro_batch_is_ignored(spark, table):
    for report_id, batch in (
        (4, MicroBatch("a", 0)),
        (5, MicroBatch("a", 0)),
        (6, MicroBatch("b", 0)),
    ):
        reopen_table(table).append(frame(spark, [report(report_id)]), batch)
    assert ids(table) == [1, 2, 3, 4, 6]


def test_compaction_merges_appends_without_rewriting_compacted_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("kerbside.sources.tables.MERGED_FOLDERS", 2)
    file_sets = [set(table.read().inputFiles())]
    for report_ids in ((4, 5, 6, 7, 7), (8, 9, 10, 11)):
        for report_id in report_ids:
            table.append(frame(spark, [report(report_id)]), MicroBatch("a", report_id))
        file_sets.append(set(table.read().inputFiles()))
    assert ids(table) == list(range(1, 12))
    assert file_sets[0] < file_sets[1] < file_sets[2] and list(map(len, file_sets)) == [
        3,
        4,
        5,
    ]


def test_opening_table_does_not_list_manifests(spark, table, monkeypatch):
    monkeypatch.setattr("kerbside.sources.manifests.POINTER_INTERVAL", 3)
    for report_id in (4, 5):
        table.append(frame(spark, [report(report_id)]))
    with patch.object(Storage, "_sorted_listing", side_effect=AssertionError):
        assert ids(table) == [1, 2, 3, 4, 5]


def test_id_lookup_prunes_folders_that_cannot_match(spark, table):
    unseen_df = table.unseen(frame(spark, [report(1), report(-7), report(900)]), "id")
    assert sorted(row.id for row in unseen_df.collect()) == [-7, 900]
    assert unseen_df.inputFiles() == table.read([DEPARTURE_TIME.date()]).inputFiles()


def test_concurrent_writes_merge_unless_they_conflict(spark, table):
    appender = reopen_table(table)
    conflicting_writer = reopen_table(table)
    appender.append(frame(spark, [report(4)]))
    table.replace(frame(spark, [report(5)]), [DEPARTURE_TIME.date()])
    with pytest.raises(ConcurrentChangeError):
        conflicting_writer.replace(frame(spark, [report(6)]), [DEPARTURE_TIME.date()])
    assert ids(table) == [2, 3, 4, 5]


def test_concurrent_writers_cannot_assign_same_id(spark, table):
    reopen_table(table).append(frame(spark, [report(4)]))
    with pytest.raises(ConcurrentChangeError):
        table.append(frame(spark, [report(table.highest_id + 1)]))


def test_table_is_readable_without_superseded_paths(spark, table, tmp_path):
    table.replace(frame(spark, [report(4)]), [DEPARTURE_TIME.date()])
    table.replace(frame(spark, [report(5)]), [DEPARTURE_TIME.date()])
    unused = set(superseded_paths(spark, str(tmp_path)))
    assert sum("write=" in path for path in unused) == 2
    shutil.copytree(
        table.path,
        tmp_path / "copy",
        ignore=lambda src, names: [n for n in names if f"{src}/{n}" in unused],
    )
    assert ids(Table(spark, str(tmp_path / "copy"), LOCATIONS)) == [2, 3, 5]


def test_opening_table_with_wrong_layout_raises(spark, table):
    with pytest.raises(ValueError, match="holds"):
        Table(spark, table.path, SUMMARIES)


def test_folder_is_replaced_only_after_successful_write(spark, tmp_path):
    folder = str(tmp_path / "export")
    for row_count in (5, 2):
        with replacing_folder(spark, folder) as path:
            spark.range(row_count).write.parquet(path)
    with pytest.raises(KeyboardInterrupt), replacing_folder(spark, folder) as path:
        spark.range(9).write.parquet(path)
        raise KeyboardInterrupt
    assert spark.read.parquet(folder).count() == 2
    assert [
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("export.*")
    ] == [5]


def test_folder_with_unrelated_files_is_not_replaced(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(ValueError, match="in use"), replacing_folder(
        spark, str(tmp_path)
    ):
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialise(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists() and outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
        "sparkContext.master": "yarn",
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(Mock(**mock_config))


def test_database_writes_in_utc_and_partitions_reads_by_id(spark):
    # No database is needed: the URL is a placeholder and Spark's JDBC calls are mocked.
    database = Database("jdbc:example:buses", connections=3)
    df = frame(spark, [report(1, 0.25), report(9, timestamp=None)])
    with patch.object(DataFrameWriter, "jdbc", autospec=True) as mock_write:
        database.append(df, "bus_location")
    stored_df = to_database_types(df)
    assert mock_write.call_args.args[1:4] == (database.url, "bus_location", "append")
    assert stored_df.first().timestamp == DEPARTURE_TIME + timedelta(seconds=0.25)

    jdbc_results = [
        stored_df.selectExpr("min(id)", "max(id)"),
        stored_df.withColumn("id", stored_df.id.cast("int")),
    ]
    with patch.object(DataFrameReader, "jdbc", side_effect=jdbc_results) as mock_read:
        assert_same_rows(database.read(spark, "bus_location", LOCATION), df)
    assert mock_read.call_args.args == (database.url, "bus_location", "id", 1, 9, 3)
