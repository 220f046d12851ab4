"""Tests for parallel gzip reads and writes, using synthetic lines and simulated file corruption."""

import gzip
import shutil
import subprocess
import zlib
from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.sources import files, gzip_blocks
from kerbside.sources.documents import publish_lines
from kerbside.sources.files import Storage
from kerbside.sources.gzip_blocks import Checksum, read_gzip

EDGE_CASE_LINES = [
    "",
    " padded ",
    "é𝒜\x00\x02",
    "carriage\rreturn",
    "\ufeffmark",
    "x" * 70_000,
]


def generate_json_lines(count: int) -> list[str]:
    rng = Random(count)
    return [
        f'{{"n": {number}, "v": "{rng.randbytes(number % 40).hex()}"}}'
        for number in range(count)
    ]


def publish(spark, lines: list[str | None], folder: Path | str) -> str:
    table = pa.table(
        {
            "place": pa.array(range(len(lines)), pa.int64()),
            "line": pa.array(lines, pa.string()),
        }
    )
    publish_lines(
        spark.createDataFrame(table).orderBy("place").select("line"),
        str(folder),
        "report.json",
    )
    return f"{folder}/report.json"


def read_single_gzip_member(path: Path | str) -> list[str]:
    """Return the lines of the first gzip member, asserting that it is complete and has no trailing data."""
    decompressor = zlib.decompressobj(wbits=31)
    content = decompressor.decompress(Path(path).read_bytes())
    assert decompressor.eof and not decompressor.unused_data
    return content.decode().split("\n")[:-1]


@pytest.fixture
def small_blocks(monkeypatch, tiny_tasks):
    monkeypatch.setattr(gzip_blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(files, "STRETCH_BYTES", 20_000)


@given(st.lists(st.binary(max_size=300)))
def test_combined_checksums_match_checksum_of_concatenated_data(chunks):
    combined = sum((Checksum().extended(chunk) for chunk in chunks), Checksum())
    content = b"".join(chunks)
    assert combined == Checksum(zlib.crc32(content), len(content))


def test_checksums_combine_beyond_four_gigabytes():
    chunk, crc = bytes(range(256)) * (1 << 18), 0
    for _ in range(65):
        crc = zlib.crc32(chunk, crc)
    assert sum([Checksum().extended(chunk)] * 65, Checksum()) == Checksum(crc, 65 << 26)


@pytest.mark.parametrize(
    "lines", [[], [""], [None, *EDGE_CASE_LINES], generate_json_lines(4000)], ids=len
)
def test_lines_round_trip_as_single_gzip_member(spark, tmp_path, small_blocks, lines):
    with patch.object(Storage, "_concatenate_as_stream", side_effect=AssertionError):
        path = publish(spark, lines, tmp_path / "www 1")
    expected = [line or "" for line in lines]
    assert read_single_gzip_member(path) == expected
    assert sorted(row.line for row in read_gzip(spark, path).collect()) == sorted(
        expected
    )
    assert [file.name for file in (tmp_path / "www 1").iterdir()] == ["report.json"]


@pytest.mark.skipif(not shutil.which("gzip"), reason="needs the gzip program")
def test_output_is_readable_by_gzip_cli(spark, tmp_path, small_blocks):
    content = Path(publish(spark, generate_json_lines(500), tmp_path)).read_bytes()
    result = subprocess.run(
        ["gzip", "-dc"], input=content, capture_output=True, check=True
    )
    assert result.stdout.decode().splitlines() == generate_json_lines(500)


@pytest.mark.parametrize(("count", "split_bytes"), [(4000, 9000), (12, 7)])
def test_each_task_decompresses_only_its_own_split(
    spark, tmp_path, small_blocks, configure, count, split_bytes
):
    path = publish(spark, generate_json_lines(count), tmp_path)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = read_gzip(spark, path)
    assert sorted(row.line for row in lines.collect()) == sorted(
        generate_json_lines(count)
    )
    assert (
        max(size for _, size in lines.groupBy("_metadata.file_name").count().collect())
        <= count / 3
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda content: content[:-1],
        lambda content: content[: len(content) // 2],
        lambda content: content[:900] + bytes([content[900] ^ 4]) + content[901:],
        lambda content: content + content,
        lambda content: gzip.compress(gzip.decompress(content)),
        lambda content: b"",
    ],
)
def test_rejects_corrupt_or_externally_compressed_file(
    spark, tmp_path, small_blocks, damage
):
    (tmp_path / "other").write_bytes(
        damage(Path(publish(spark, generate_json_lines(200), tmp_path)).read_bytes())
    )
    with pytest.raises(ValueError, match="damaged"):
        read_gzip(spark, str(tmp_path / "other"))


def test_round_trip_on_filesystem_not_mounted_on_executors(
    spark, tmp_path, small_blocks
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./www", tmp_path.as_uri()
    )
    for lines in (["old"], generate_json_lines(300)):
        path = publish(spark, lines, "viewfs://far/www")
    assert (
        read_single_gzip_member(tmp_path / "report.json") == lines
        and read_gzip(spark, path).count() == 300
    )
    # Overwriting must not leave a stale Hadoop checksum file behind.
    assert read_gzip(spark, publish(spark, ["new"], tmp_path)).first().line == "new"


def test_uses_native_concat_when_filesystem_supports_it(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    storage._fs = storage._fs.getRawFileSystem()
    for name, content in (("a", "one "), ("b", ""), ("c", "two")):
        (tmp_path / name).write_text(content)
    with (
        patch.object(Storage, "is_mounted", False),
        patch.object(Storage, "_concatenate_as_stream", side_effect=AssertionError),
    ):
        storage.concatenate(
            [f"{tmp_path}/{name}" for name in "abc"], f"{tmp_path}/whole"
        )
    assert (tmp_path / "whole").read_text() == "one two"
