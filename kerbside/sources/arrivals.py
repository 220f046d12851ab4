"""Landing folder layout and the arrival logs that record incoming polls.

    feed=<code>/<any folders>/<poll_id>_<epoch microseconds>.xml    one fetched response
    <any folders>/<any name>.parquet                                a bundle of polls, from any feed unless under feed=
    _arrivals/<writer>/<entry // 1000>/<entry>.txt                  paths of files that have arrived, one per line

Each writer appends immutable entries, numbered consecutively from 1. A reader can therefore track its progress with one
offset per writer and discover new files without listing old ones. A feed's fetcher writes as ``feed=<code>``. Feed
codes in folder names are percent-encoded, as are the paths in an entry, which are relative to the landing folder.

Sweeps log a large bundle as multiple slices so that tasks can read it in parallel. A job without write access to the
landing folder stores its sweep log in a separate folder.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa

from kerbside.functions.times import as_utc
from kerbside.sources.bundles import BUNDLE_SUFFIX, Slice, pack_bundle, unpack_bundle
from kerbside.sources.folders import Folder, url_path

SWEEPER = "sweeper"
PRIVATE_SWEEPER = "private-sweeper"
LOADED_FILE_DDL = "path STRING, feed STRING, modified BIGINT, payload BINARY"
ENTRIES_PER_PAGE = 1000

_LOG_FOLDER_NAME = "_arrivals"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_LOADED_FILE_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "feed": pa.string(),
        "modified": pa.int64(),
        "payload": pa.binary(),
    }
)
# A worker holds several copies of each batch: as Python rows, as Arrow data, and serialized for Spark.
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 10_000
_CONCURRENT_LOOKUPS = 16


def parse_feed_code(path: str) -> str | None:
    """Return the code of the first ``feed=<code>`` folder in a percent-encoded path. Folders must end with a slash."""
    match = re.search(r"(?:^|/)feed=([^/]*)/", path)
    return match and unquote(unquote(match[1]))


def may_hold(path: str, feeds: Collection[str]) -> bool:
    """Return whether a folder or a writer's log may contain polls for ``feeds``. Empty ``feeds`` matches all."""
    return not feeds or parse_feed_code(f"{path}/") in (None, *feeds)


def matches_feeds(path: str, feeds: Collection[str]) -> bool:
    """Return whether a file should be read for ``feeds``. A bundle outside the feed folders may contain any feed."""
    return (
        may_hold(path, feeds)
        if path.endswith(BUNDLE_SUFFIX)
        else not feeds or parse_feed_code(path) in feeds
    )


def poll_path(poll_id: int, feed: str, polled_at: datetime) -> str:
    """Return a poll's path, partitioned by feed and day to keep listings small. Naive timestamps are treated as UTC."""
    polled_at_utc = as_utc(polled_at)
    micros = (polled_at_utc - _EPOCH) // timedelta.resolution
    return url_path(
        f"feed={quote(feed, safe='')}/{polled_at_utc.date()}/{poll_id}_{micros}.xml"
    )


class ArrivalStore:
    """Reads and writes the files and logs of the landing folder at ``location``, a URL or a local path.

    If ``log_folder`` is set, the ``PRIVATE_SWEEPER`` log stored there is also included.
    """

    def __init__(self, location: str, log_folder: str | None = None):
        self.location = location.rstrip("/")
        self.folder = Folder(location)
        self._private_logs = {PRIVATE_SWEEPER: Folder(log_folder)} if log_folder else {}
        self._last_seen: dict[str, int] = {}

    def save_poll(
        self, poll_id: int, feed: str, polled_at: datetime, payload: bytes
    ) -> None:
        """Save a response and log its arrival. Assumes one active fetcher per feed and needs no Spark session.

        This is idempotent. If a fetcher stops between the two steps, a sweep adds the file to the log.
        """
        self._save(poll_path(poll_id, feed, polled_at), payload)

    def save_polls(self, polls: Sequence[Mapping]) -> None:
        """Save polls as one bundle per feed and day. Each poll is a mapping of ``save_poll`` arguments.

        A stream reads each of these bundles in a single task, so limit each call to a few tens of megabytes.
        """
        polls_by_folder = {}
        for poll in sorted(polls, key=lambda poll: poll["poll_id"]):
            folder = poll_path(
                poll["poll_id"], poll["feed"], poll["polled_at"]
            ).rpartition("/")[0]
            polls_by_folder.setdefault(folder, []).append(poll)
        for folder, folder_polls in polls_by_folder.items():
            content = pack_bundle(folder_polls)
            self._save(
                f"{folder}/{folder_polls[0]['poll_id']}-{sha256(content).hexdigest()[:16]}{BUNDLE_SUFFIX}",
                content,
            )

    def positions(self) -> dict[str, int]:
        """Return the latest entry number for each writer."""
        writers = sorted(
            {
                item.name
                for item in self.folder.items(_LOG_FOLDER_NAME)
                if item.is_folder
            }
            | self._private_logs.keys()
        )
        with ThreadPoolExecutor(_CONCURRENT_LOOKUPS) as pool:
            return dict(zip(writers, pool.map(self.last_entry, writers)))

    def last_entry(self, writer: str) -> int:
        """Return a writer's latest entry number, or 0. Once cached, this costs one lookup per new entry."""
        number = self._last_seen.get(writer) or self._last_listed(writer)
        while self._home(writer).item(entry_path(writer, number + 1)):
            number += 1
        self._last_seen[writer] = number
        return number

    def first_entry(self, writer: str) -> int:
        """Return a writer's oldest unexpired entry number, or 1."""
        pages = (self._page(writer, page) for page in self._pages(writer))
        return next((entries[0][0] for entries in pages if entries), 1)

    def entry_sizes(self, writer: str, first: int, last: int) -> dict[int, int]:
        """Return the size in bytes of each existing entry from ``first`` to ``last`` inclusive, in order."""
        if last - first < _CONCURRENT_LOOKUPS:
            items = {
                number: self._home(writer).item(entry_path(writer, number))
                for number in range(first, last + 1)
            }
            return {number: item.size for number, item in items.items() if item}
        pages = range(first // ENTRIES_PER_PAGE, last // ENTRIES_PER_PAGE + 1)
        return {
            number: size
            for page in pages
            for number, size in self._page(writer, page)
            if first <= number <= last
        }

    def paths_in(self, writer: str, number: int) -> list[str]:
        """Return the file paths listed in a log entry."""
        lines = (
            self._home(writer)
            .read(entry_path(writer, number))
            .decode(errors="replace")
            .splitlines()
        )
        return [url_path(unquote(line)) for line in lines if line]

    def load(
        self, paths: Iterable[str], feeds: Collection[str] = ()
    ) -> Iterator[pa.RecordBatch]:
        """Load files as ``LOADED_FILE_DDL`` rows in batches of about 1 MB. Missing files have a null payload.

        A bundle is exposed as a virtual folder with one XML file per poll matching ``feeds``. If it contains invalid
        data, the bundle itself is also emitted with a null payload, once per affected slice.
        """
        rows, batch_bytes = [], 0
        for row in (row for path in paths for row in self._rows(path, feeds)):
            rows.append(row)
            batch_bytes += len(row.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _LOADED_FILE_ARROW_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _LOADED_FILE_ARROW_SCHEMA)
        # Release the page buffers, which this worker would otherwise hold while other workers parse the polls.
        pa.default_memory_pool().release_unused()

    def _rows(self, path: str, feeds: Collection[str]) -> Iterator[dict]:
        path, bundle_slice = self._file_and_slice(path)
        file_row = {"path": path, "feed": parse_feed_code(f"{self.location}/{path}")}
        item = self.folder.item(path)
        if not item or item.is_folder:
            yield file_row
        elif not path.endswith(BUNDLE_SUFFIX):
            yield file_row | {
                "modified": item.modified,
                "payload": self.folder.read(path),
            }
        else:
            is_valid = True
            with self.folder.open(path) as content:
                for poll in unpack_bundle(content, bundle_slice, file_row["feed"]):
                    is_valid &= poll is not None
                    if poll and (not feeds or poll["feed"] in feeds):
                        name = "_".join(
                            str(poll[key])
                            for key in ("poll_id", "polled_at")
                            if poll[key] is not None
                        )
                        yield poll | {
                            "path": f"{path}/{name}.xml",
                            "modified": item.modified,
                        }
            if not is_valid:
                yield file_row

    def _file_and_slice(self, path: str) -> tuple[str, Slice]:
        """Resolve a path to a file and slice. A real file may be named like a slice, but its parent is a folder."""
        parsed = Slice.named_by(path)
        bundle = parsed and self.folder.item(parsed[0])
        return parsed if bundle and not bundle.is_folder else (path, Slice())

    def _home(self, writer: str) -> Folder:
        return self._private_logs.get(writer, self.folder)

    def _save(self, path: str, content: bytes) -> None:
        if self.folder.item(path):
            return
        writer = path.partition("/")[0]
        # The log folder tells sweeps to give this fetcher a grace period, so it must be created before the file.
        self.folder.make_folder(f"{_LOG_FOLDER_NAME}/{writer}")
        self.folder.write(path, content)
        self.folder.write(
            entry_path(writer, self.last_entry(writer) + 1), f"{path}\n".encode()
        )

    def _last_listed(self, writer: str) -> int:
        pages = (self._page(writer, page) for page in reversed(self._pages(writer)))
        return next((entries[-1][0] for entries in pages if entries), 0)

    def _pages(self, writer: str) -> list[int]:
        return sorted(
            int(item.name)
            for item in self._home(writer).items(f"{_LOG_FOLDER_NAME}/{writer}")
            if item.name.isdigit()
        )

    def _page(self, writer: str, page: int) -> list[tuple[int, int]]:
        items = self._home(writer).items(f"{_LOG_FOLDER_NAME}/{writer}/{page}")
        return sorted(
            (int(match[1]), item.size)
            for item in items
            if (match := re.fullmatch(r"(\d+)\.txt", item.name))
        )


def entry_path(writer: str, number: int) -> str:
    """Return a log entry's path relative to the landing folder."""
    return f"{_LOG_FOLDER_NAME}/{writer}/{number // ENTRIES_PER_PAGE}/{number}.txt"
