"""Bundles store many polls in one Parquet file, so fetchers avoid writing thousands of small files a day."""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

BUNDLE_SUFFIX = ".parquet"
# A slice is addressed as a virtual file under its bundle: <bundle>/<zero-based index>-of-<slice count>.parquet.
SLICE_PATH = r"^(.*\.parquet)/([0-9]+)-of-([1-9][0-9]*)\.parquet$"

_COLUMNS = pa.schema(
    {
        "poll_id": pa.int64(),
        "feed": pa.string(),
        "polled_at": pa.timestamp("us", "UTC"),
        "payload": pa.large_binary(),
    }
)
# Payloads compress very well and can be several megabytes each, so decompress only about this much at a time.
_STEP_ROWS, _STEP_BYTES = 64, 1 << 20
_READ_BYTES = 4 << 20


class Slice(NamedTuple):
    """A contiguous range of a bundle's row groups, by default all. Each row group belongs to exactly one slice."""

    number: int = 0
    of: int = 1

    @classmethod
    def named_by(cls, path: str) -> tuple[str, "Slice"] | None:
        """Parse ``path`` into a bundle path and slice, or return ``None`` if it is not a valid slice path."""
        match = re.match(SLICE_PATH, path)
        return (
            (match[1], cls(int(match[2]), int(match[3])))
            if match and int(match[2]) < int(match[3])
            else None
        )

    def row_groups(self, num_row_groups: int) -> range:
        """Return this slice's row group indices, given the bundle's row group count. The range may be empty."""
        return range(
            self.number * num_row_groups // self.of,
            (self.number + 1) * num_row_groups // self.of,
        )


def pack_bundle(polls: Iterable[Mapping]) -> bytes:
    """Serialize polls to a bundle. Each has a ``poll_id``, ``feed``, ``polled_at`` (UTC if naive) and ``payload``."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(list(polls), _COLUMNS),
        sink,
        compression="zstd",
        write_page_checksum=True,
    )
    return sink.getvalue().to_pybytes()


def unpack_bundle(
    content: bytes | BinaryIO,
    bundle_slice: Slice = Slice(),
    default_feed: str | None = None,
) -> Iterator[dict | None]:
    """Yield the polls in a bundle or slice, with ``polled_at`` in epoch microseconds. Extra columns are ignored.

    Files are streamed page by page, so they can be any size. If there is no feed column, as in a table partitioned
    by feed, ``default_feed`` is used. Yields ``None`` for a row missing its id or feed, for the unreadable remainder
    of a corrupt row group, and for a file that is not a bundle. Storage errors are raised instead, so that the task
    is retried.
    """
    source = _ErrorTrackingFile(
        io.BytesIO(content) if isinstance(content, bytes) else content
    )

    def read_file() -> Iterator[dict | None]:
        file = pq.ParquetFile(
            source,
            buffer_size=_READ_BYTES,
            pre_buffer=False,
            page_checksum_verification=True,
        )
        row_counts = [
            file.metadata.row_group(group).num_rows
            for group in range(file.num_row_groups)
        ]
        if sum(row_counts) != file.metadata.num_rows:
            yield None
        for group in bundle_slice.row_groups(len(row_counts)):
            yield from source.until_damage(
                _read_row_group(file, group, row_counts[group], default_feed)
            )

    return source.until_damage(read_file())


def _read_row_group(
    file: pq.ParquetFile, group: int, remaining_rows: int, default_feed: str | None
) -> Iterator[dict | None]:
    batch_size = (
        remaining_rows
        * _STEP_BYTES
        // max(file.metadata.row_group(group).total_byte_size, 1)
    )
    for batch in file.iter_batches(
        min(max(batch_size, 1), _STEP_ROWS), [group], _COLUMNS.names, use_threads=False
    ):
        if "feed" not in batch.schema.names:
            batch = batch.append_column(
                "feed", pa.array([default_feed] * len(batch), pa.string())
            )
        yield from (
            None if poll["poll_id"] is None or poll["feed"] is None else poll
            for poll in _batch_to_polls(batch)
        )
        remaining_rows -= len(batch)
    if remaining_rows:
        yield None


def _batch_to_polls(batch: pa.RecordBatch) -> Iterator[dict]:
    # Allow a lossy cast only for timestamps, which are truncated if they have nanosecond precision.
    columns = {
        field.name: batch[field.name].cast(field.type, safe=field.name != "polled_at")
        for field in _COLUMNS
    }
    payloads = columns.pop("payload")
    polls = pa.record_batch(
        columns | {"polled_at": columns["polled_at"].cast(pa.int64())}
    ).to_pylist()
    return (
        poll | {"payload": payload.as_py()} for poll, payload in zip(polls, payloads)
    )


class _ErrorTrackingFile(io.RawIOBase):
    """File wrapper that records storage errors, since the Parquet reader reports them the same way as corruption."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        self._fault = None

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        # Corrupt offsets can be out of bounds. Reject them here so they are not mistaken for storage errors.
        if whence == io.SEEK_SET and not 0 <= offset <= self._size:
            raise pa.ArrowInvalid("an offset lies outside the file")
        return self._watched(self._file.seek, offset, whence)

    def read(self, size: int) -> bytes:
        return self._watched(self._file.read, min(size, self._size))

    def until_damage(self, polls: Iterator[dict | None]) -> Iterator[dict | None]:
        """Yield ``polls`` read from this file, ending with ``None`` on corrupt data. Storage errors are re-raised."""
        try:
            yield from polls
        except (
            pa.ArrowInvalid,
            NotImplementedError,
            OSError,
            KeyError,
            TypeError,
            UnicodeDecodeError,
        ):
            if self._fault:
                raise self._fault from None
            yield None

    def _watched(self, func: Callable, *args):
        try:
            return func(*args)
        except OSError as error:
            self._fault = error
            raise
