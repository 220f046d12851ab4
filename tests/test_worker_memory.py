"""Python worker memory usage does not grow with the number or size of polls. All test polls are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from kerbside.functions import siri
from kerbside.queries import feed, streams
from kerbside.scale.frames import BATCH_BYTES_SETTING, with_small_arrow_batches
from kerbside.sources import landing
from kerbside.sources.arrivals import ArrivalStore
from kerbside.sources.bundles import pack_bundle
from kerbside.sources.inputs import Inputs
from tests.made_up import make_activity_xml, payload, make_poll, report, write_inputs

MB = 1 << 20
PADDED_POLLS = [
    make_poll(number, payload(make_activity_xml() + " " * (MB // 4)))
    for number in range(48)
]


@pytest.fixture
def default_batches(spark, configure):
    """Reset the session's Arrow batch size limit to its default."""
    configure(BATCH_BYTES_SETTING, MB)
    spark.conf.unset(BATCH_BYTES_SETTING)


def measure_peak_parse_memory(payloads: list[str]) -> int:
    column = pa.array(payloads, pa.binary())
    tracemalloc.start()
    try:
        assert siri._activity_texts(column).null_count == 0
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_parse_memory_does_not_scale_with_poll_count():
    document = payload(make_activity_xml() * 10)
    assert measure_peak_parse_memory([document] * 500) < 2 * measure_peak_parse_memory(
        [document] * 50
    )


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ingest_polls,
        feed.ingest_polls,
        feed.check_column_widths,
        feed.feed_health,
        streams.run_live_reporting,
        feed.snapshot_changes,
    ],
)
def test_queries_limit_parser_batch_size(
    spark, tmp_path, monkeypatch, default_batches, query
):
    parse = siri._activity_texts

    def parse_with_batch_limit(payloads: pa.Array) -> pa.Array:
        if payloads.nbytes > 3 * MB:
            raise MemoryError(f"a batch of {payloads.nbytes} bytes")
        return parse(payloads)

    monkeypatch.setattr(siri, "_activity_texts", parse_with_batch_limit)
    query(spark, write_inputs(tmp_path, feed_polls=PADDED_POLLS)).collect()


@pytest.fixture
def large_poll_dir(tmp_path, monkeypatch) -> str:
    """Write one poll of 4,000 buses and patch the parser to fail if its peak memory exceeds the payload size."""
    document = payload(
        "".join(make_activity_xml(vehicle_ref=str(number)) for number in range(4000))
    )
    parse, limit = siri._activity_texts, len(document)

    def parse_with_memory_limit(payloads: pa.Array) -> pa.Array:
        # Warm up first to exclude PyArrow's lazy imports from the measurement.
        parse(payloads[:0])
        tracemalloc.start()
        texts = parse(payloads)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak > limit:
            raise MemoryError(f"{peak} bytes of objects for a poll of {limit}")
        return texts

    monkeypatch.setattr(siri, "_activity_texts", parse_with_memory_limit)
    return write_inputs(tmp_path, feed_polls=[make_poll(1, document)])


def test_feed_health_parses_large_poll_within_memory_limit(spark, large_poll_dir):
    (health,) = feed.feed_health(spark, large_poll_dir).collect()
    assert (
        health.polls,
        health.valid_activities,
        health.vehicles,
        health.new_reports,
    ) == (1, 4000, 4000, 4000)


def test_snapshot_changes_parses_large_poll_within_memory_limit(spark, large_poll_dir):
    changes = feed.snapshot_changes(spark, large_poll_dir).collect()
    assert sorted((int(row.vehicle_ref), row.change) for row in changes) == [
        (n, "appeared") for n in range(4000)
    ]


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure(BATCH_BYTES_SETTING, "32m")
    with_small_arrow_batches(spark.range(1))
    assert spark.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_bundle_is_loaded_in_small_batches(tmp_path):
    (tmp_path / "polls.parquet").write_bytes(pack_bundle(PADDED_POLLS))
    batches = list(ArrivalStore(str(tmp_path)).load(["polls.parquet"]))
    assert max(batch.nbytes for batch in batches) < 2 * MB
    assert pa.Table.from_batches(batches)["payload"].to_pylist() == [
        row["payload"].encode() for row in PADDED_POLLS
    ]


def test_bundle_of_large_polls_is_decompressed_incrementally(tmp_path):
    polls = [make_poll(number, f"{number:<{MB}}") for number in range(32)]
    (tmp_path / "polls.parquet").write_bytes(pack_bundle(polls))
    tracemalloc.start()
    try:
        assert sum(
            map(len, ArrivalStore(str(tmp_path)).load(["polls.parquet"]))
        ) == len(polls)
        assert tracemalloc.get_traced_memory()[1] < 8 * MB
    finally:
        tracemalloc.stop()


def test_large_poll_is_parsed_without_building_full_xml_tree():
    large_payload = payload(make_activity_xml() * 4000)
    assert measure_peak_parse_memory([large_payload]) < 3 * len(large_payload)


def test_peak_parse_memory_does_not_scale_with_poll_size():
    assert measure_peak_parse_memory(
        [payload(make_activity_xml() * 6000)]
    ) < 1.5 * measure_peak_parse_memory([payload(make_activity_xml() * 1000)])


def test_parser_preserves_order_of_mixed_size_polls():
    def make_payload(count: int) -> str:
        return payload(
            "".join(make_activity_xml(entry_id=str(number)) for number in range(count))
        )

    documents = [
        make_payload(2),
        make_payload(700),
        make_payload(600)[:-3],
        make_payload(512),
        None,
        "",
        make_payload(1),
    ]
    parsed_polls = siri._activity_texts(pa.array(documents, pa.binary())).to_pylist()
    entry_ids = [
        activities and [int(texts[0]) for texts in activities]
        for activities in parsed_polls
    ]
    assert entry_ids == [
        count and list(range(count)) for count in (2, 700, None, 512, None, None, 1)
    ]


@pytest.mark.parametrize(
    "describe", [siri._activity_texts, siri._parse_activity_leaves]
)
def test_large_and_small_polls_parse_identically(describe):
    first = make_activity_xml(report(1), extra=make_activity_xml())
    second = make_activity_xml(report(2), line_ref="7<b/>é", origin_ref=None)
    valid_xml = payload(f"{first}<Other>{first}</Other>", "", second)
    documents = [
        valid_xml,
        valid_xml.replace(' xmlns="http://siri.example/siri"', ""),
        f'<?xml version="1.0" encoding="ISO-8859-1"?>{valid_xml}',
        valid_xml.replace("ServiceDelivery", "servicedelivery"),
        valid_xml[:-3],
        f"{valid_xml}junk",
        f"{valid_xml}<Siri/>",
    ]
    padded = [text.replace("<Other>", "<Other>" + " " * MB) for text in documents]
    small, large = (
        describe(pa.array([*texts, None], pa.binary())).to_pylist()
        for texts in (documents, padded)
    )
    assert large == small
    assert [
        None if activities is None else len(activities) for activities in large
    ] == [2, 2, 2, 0, None, None, None, None]


def test_write_poll_files_limits_arrow_batch_size(spark, tmp_path, default_batches):
    polls_df = Inputs(spark, write_inputs(tmp_path, feed_polls=PADDED_POLLS)).polls
    assert landing.write_poll_files(polls_df, str(tmp_path / "landing")) == len(
        PADDED_POLLS
    )
    assert int(spark.conf.get(BATCH_BYTES_SETTING, str(64 * MB))) <= 2 * MB
