"""Test polls that land as Parquet bundles. All polls and file corruption are synthetic."""

from datetime import timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from kerbside.schemas import POLL
from kerbside.sources import landing
from kerbside.sources.arrivals import ArrivalStore
from kerbside.sources.bundles import pack_bundle, unpack_bundle
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import Table
from kerbside.streaming.collector import FeedCollector
from kerbside.streaming.sweeping import follow_and_sweep
from tests.comparing import assert_same_rows
from tests.made_up import make_poll, write_parquet
from tests.plain_feed import read_polls
from tests.test_collector import expected_status
from tests.test_landing import VALID_PAYLOAD, list_logged_paths, save_polls


def test_save_polls_writes_one_bundle_per_feed_and_day(spark, tmp_path):
    rows = [
        make_poll(1, VALID_PAYLOAD),
        make_poll(2, None),
        make_poll(3, ""),
        make_poll(-4, "é", "a/b c"),
        make_poll(5, VALID_PAYLOAD, seconds=86_400.25),
    ]
    for _ in range(2):
        ArrivalStore(str(tmp_path)).save_polls(rows)
    assert (
        len(list_logged_paths(tmp_path)) == len(list(tmp_path.rglob("*.parquet"))) == 3
    )
    assert_same_rows(
        landing.read_poll_files(spark, str(tmp_path)).drop("path"),
        [row.values() for row in rows],
    )
    assert landing.sweep_poll_files(spark, str(tmp_path), grace=timedelta()) == 0


def test_reads_spark_written_table_as_bundles(spark, awkward_dir, tmp_path, configure):
    configure("spark.sql.parquet.outputTimestampType", "INT96")
    polls_df = Inputs(spark, awkward_dir).polls
    table_dir = str(tmp_path / "table")
    polls_df.selectExpr("'unrelated' AS path", "*").repartition(3).write.parquet(
        table_dir
    )
    selected_feed = polls_df.first().feed
    actual_df = landing.read_poll_files(spark, table_dir, [selected_feed]).drop("path")
    assert_same_rows(actual_df, polls_df.where(polls_df.feed == selected_feed))


def test_unpacking_corrupt_bundle_does_not_raise_or_silently_drop_polls():
    content = pack_bundle(
        make_poll(poll_id, VALID_PAYLOAD * (poll_id % 5)) for poll_id in range(200)
    )
    rng = Random(0)
    assert list(unpack_bundle(content[:-1])) == list(unpack_bundle(b"")) == [None]
    for offset in range(0, len(content), 5):
        unpacked = list(
            unpack_bundle(content[:offset] + rng.randbytes(1) + content[offset + 1 :])
        )
        assert len(unpacked) == 200 or None in unpacked


def test_collector_deduplicates_overlapping_files_and_bundles(
    spark, awkward, awkward_dir, tmp_path
):
    rows = awkward["feed_polls"]
    landing_dir = tmp_path / "in"
    collector = FeedCollector(
        str(tmp_path / "out"), store=True, publish=True, pause_seconds=None
    )
    save_polls(landing_dir, rows[:20])
    ArrivalStore(str(landing_dir)).save_polls(rows[10:50])
    follow_and_sweep(spark, str(landing_dir), collector.start, least_seconds=600)
    write_parquet(landing_dir / "unannounced.parquet", rows[40:], POLL)
    follow_and_sweep(spark, str(landing_dir), collector.start, least_seconds=600)
    assert_same_rows(collector.status(spark), expected_status(read_polls(awkward_dir)))
