"""Parallel reads and writes of a single standard gzip file.

Some browsers stop after the first member of a gzip file, so gzipped part files cannot simply be concatenated. Instead,
tasks compress whole lines into independent, byte-aligned deflate blocks. Concatenated, these form one deflate stream,
whose checksum can be derived from theirs. Each block is followed by a marker that decompresses to zero bytes:

    header, marker, block, marker, ..., block, marker, closing block and trailer

Spark's text format treats the marker as a line separator and each block as a line. Spark can therefore split the file
by offset like any other, and a task finds the first block of its split without an index.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from kerbside.scale.frames import observe_metrics
from kerbside.scale.scratch import materialise_with_metrics
from kerbside.sources.files import Storage

BLOCK_BYTES = 1 << 20

# RFC 1952: magic number and deflate method, with no file name, timestamp or OS.
_HEADER = bytes.fromhex("1f8b 08 00 00000000 00 ff")
# RFC 1951: an empty fixed block and four empty stored blocks. The first byte is unique, so matches cannot overlap.
_BLOCK_MARKER = bytes.fromhex("02 00 0000ffff" + 3 * " 00 0000ffff")
# An empty fixed block with the final-block flag set. No data block starts with that flag.
_CLOSING_BLOCK = bytes.fromhex("03 00")
# The CRC-32 polynomial. All polynomials here are bit-reflected: the highest bit holds the coefficient of x ** 0.
_CRC32_POLYNOMIAL = 0xEDB88320

_BLOCK_READ_OPTIONS = {
    "lineSep": _BLOCK_MARKER.decode("latin-1"),
    "encoding": "ISO-8859-1",
}
_SEGMENT_DDL = "stretch STRUCT<place: BIGINT, crc: BIGINT, size: BIGINT, frame: BINARY>"
_SEGMENT_TYPE = pa.struct(
    {"place": pa.int64(), "crc": pa.int64(), "size": pa.int64(), "frame": pa.binary()}
)


@dataclass(frozen=True)
class Checksum:
    """The CRC-32 and size of a byte sequence. Adding two checksums gives the checksum of the concatenated bytes."""

    crc: int = 0
    size: int = 0

    def extended(self, content: bytes) -> "Checksum":
        """Return the checksum after appending ``content``."""
        return Checksum(zlib.crc32(content, self.crc), self.size + len(content))

    def __add__(self, other: "Checksum") -> "Checksum":
        # Appending n bytes multiplies the existing CRC by x ** (8 * n), computed here by repeated squaring.
        shifted_crc, power = self.crc, 1 << (31 - 8)
        for bit in range(other.size.bit_length()):
            if other.size >> bit & 1:
                shifted_crc = _gf2_multiply(shifted_crc, power)
            power = _gf2_multiply(power, power)
        return Checksum(shifted_crc ^ other.crc, self.size + other.size)


def write_gzip(lines: DataFrame, staging_folder: str) -> str:
    """Write the single column of ``lines``, in order, to a gzip file in the empty ``staging_folder``.

    Returns the file's path. Nulls are written as empty lines. The driver collects only one checksum per partition.
    """
    storage = Storage(lines.sparkSession, staging_folder)
    lines_df = lines.toDF("line").selectExpr(
        "spark_partition_id() AS place", "binary(coalesce(line, '')) AS line"
    )
    compressed_df, get_metrics = observe_metrics(
        lines_df.mapInArrow(_deflate, f"data BINARY, {_SEGMENT_DDL}"),
        all="collect_list(stretch)",
    )
    blocks_df = compressed_df.where("data IS NOT NULL").selectExpr("string(data)")
    blocks_df.write.mode("append").options(
        **_BLOCK_READ_OPTIONS, maxRecordsPerFile=0
    ).text(staging_folder, compression="none")

    header_path, trailer_path, output_path = (
        f"{staging_folder}/{name}" for name in ("opening", "closing", "whole")
    )
    storage.write_bytes(header_path, _HEADER + _BLOCK_MARKER)
    storage.write_bytes(trailer_path, _build_trailer(get_metrics()["all"] or []))
    storage.concatenate(
        [header_path, *storage.parts(staging_folder), trailer_path], output_path
    )
    return output_path


def read_gzip(spark: SparkSession, path: str) -> DataFrame:
    """Decompress a ``write_gzip`` file in parallel into a materialised, unordered DataFrame with a ``line`` column.

    Raises ``ValueError`` if the combined block checksums do not match the trailer, e.g. when the file is corrupt, comes
    from another writer, or was replaced during the read. The file name must not have a compression extension.
    """
    raw_df = spark.read.options(**_BLOCK_READ_OPTIONS).text(path)
    records_df = raw_df.selectExpr(
        "_metadata.file_block_start AS place", "binary(value) AS record"
    )
    decompressed_df = records_df.mapInArrow(_inflate, f"data BINARY, {_SEGMENT_DDL}")
    materialised_df, metrics = materialise_with_metrics(
        decompressed_df, all="collect_list(stretch)"
    )
    segments = sorted(metrics["all"] or [])
    if b"".join(segment.frame for segment in segments) != _HEADER + _build_trailer(
        segments
    ):
        raise ValueError(f"{path} is damaged or was not written in blocks")
    return materialised_df.where("data IS NOT NULL").selectExpr("string(data) AS line")


def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition_id, rows in groupby(_rows(batches), itemgetter(0)):
        checksum = Checksum()
        for content in _group_into_blocks(line for _, line in rows):
            checksum = checksum.extended(content)
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            yield _data_batch(
                [compressor.compress(content) + compressor.flush(zlib.Z_SYNC_FLUSH)]
            )
        yield _segment_batch(partition_id, checksum)


def _inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's lines, then a segment whose ``frame`` holds the first bytes of its non-data records."""
    for split_offset, rows in groupby(_rows(batches), itemgetter(0)):
        checksum, frame = Checksum(), b""
        for _, record in rows:
            if content := _decompress_block(record):
                checksum = checksum.extended(content)
                yield _data_batch(content.split(b"\n")[:-1])
            else:
                frame = (frame + record)[:32]
        yield _segment_batch(split_offset, checksum, frame)


def _decompress_block(record: bytes) -> bytes:
    try:
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(record)
    except zlib.error:
        return b""


def _group_into_blocks(lines: Iterable[bytes]) -> Iterator[bytes]:
    block = bytearray()
    for line in lines:
        block += line + b"\n"
        if len(block) >= BLOCK_BYTES:
            yield bytes(block)
            block.clear()
    if block:
        yield bytes(block)


def _build_trailer(segments: list[Row]) -> bytes:
    total = sum(
        (Checksum(segment.crc, segment.size) for segment in sorted(segments)),
        Checksum(),
    )
    return _CLOSING_BLOCK + struct.pack("<II", total.crc, total.size % 2**32)


def _gf2_multiply(left: int, right: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ _CRC32_POLYNOMIAL * (right & 1)
    return product


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _data_batch(values: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "data": pa.array(values, pa.binary()),
            "stretch": pa.nulls(len(values), _SEGMENT_TYPE),
        }
    )


def _segment_batch(
    place: int, checksum: Checksum, frame: bytes = b""
) -> pa.RecordBatch:
    segment = pa.array([(place, checksum.crc, checksum.size, frame)], _SEGMENT_TYPE)
    return pa.record_batch({"data": pa.nulls(1, pa.binary()), "stretch": segment})
