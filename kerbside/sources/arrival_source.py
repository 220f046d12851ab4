"""Streaming source backed by a landing folder's arrival logs. Its cost scales with new files, not total history.

Spark's built-in file source lists the whole directory tree on every trigger and tracks every file name. Here, an offset
is the latest entry number for each writer. Batch planning splits the entries between two offsets into ranges, and
executors read those entries and the files they list. Entries are immutable, so a replayed batch has the same files.
"""

import json
import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from kerbside.sources.arrivals import (
    LOADED_FILE_DDL,
    ENTRIES_PER_PAGE,
    ArrivalStore,
    parse_feed_code,
    matches_feeds,
    may_hold,
)
from kerbside.sources.bundles import BUNDLE_SUFFIX

# Maximum bytes of log entries per task, equivalent to a few hundred files.
_TASK_ENTRY_BYTES = 12_000


class ArrivalSource(DataSource):
    """Data source with options ``location`` (folder URL), ``feeds`` (JSON list) and ``tasks`` (target task count).

    The optional ``log_folder`` is the URL of the folder where the job stores its private sweep log.
    """

    @classmethod
    def name(cls) -> str:
        return "kerbside_arrivals"

    def schema(self) -> str:
        return LOADED_FILE_DDL

    def streamReader(self, schema) -> "ArrivalReader":
        feeds = json.loads(self.options["feeds"])
        tasks = int(self.options["tasks"])
        return ArrivalReader(
            self.options["location"], feeds, tasks, self.options.get("log_folder")
        )


@dataclass
class ArrivalPartition(InputPartition):
    """One partition of a micro-batch, as (writer, entry number range) pairs."""

    value: list[tuple[str, range]]


class ArrivalReader(DataSourceStreamReader):
    """Reads the logged files for the given ``feeds``, or for all feeds if empty."""

    def __init__(
        self,
        location: str,
        feeds: Collection[str],
        tasks: int,
        log_folder: str | None = None,
    ):
        self._arrivals = ArrivalStore(location, log_folder)
        self._feeds = set(feeds)
        self._tasks = tasks

    def initialOffset(self) -> dict:
        return {"entries": {}}

    def latestOffset(self) -> dict:
        # Advance offsets for unsubscribed feeds too, so subscribing to one later does not replay its history.
        return {"entries": self._arrivals.positions()}

    def partitions(self, start: dict, end: dict) -> list[ArrivalPartition]:
        if "entries" not in start:
            raise ValueError(
                "this checkpoint belongs to a stream of another source; start in a new folder"
            )
        entry_ranges = [
            (writer, numbers, size)
            for writer, end_offset in end["entries"].items()
            if may_hold(writer, self._feeds)
            for numbers, size in self._new_entries(
                writer, start["entries"].get(writer, 0), end_offset
            )
        ]
        target_bytes = min(
            sum(len(numbers) * size for _, numbers, size in entry_ranges) / self._tasks,
            _TASK_ENTRY_BYTES,
        )
        partitions = [ArrivalPartition([])]
        partition_bytes = 0
        for writer, numbers, size in entry_ranges:
            while numbers:
                if partition_bytes >= target_bytes:
                    partitions.append(ArrivalPartition([]))
                    partition_bytes = 0
                chunk = numbers[: math.ceil((target_bytes - partition_bytes) / size)]
                partitions[-1].value.append((writer, chunk))
                numbers, partition_bytes = (
                    numbers[len(chunk) :],
                    partition_bytes + len(chunk) * size,
                )
        return partitions

    def read(self, partition: ArrivalPartition) -> Iterator[pa.RecordBatch]:
        entries = (
            (writer, number)
            for writer, numbers in partition.value
            for number in numbers
        )
        paths = (path for entry in entries for path in self._arrivals.paths_in(*entry))
        matching_paths = (
            path
            for path in paths
            if matches_feeds(f"{self._arrivals.location}/{path}", self._feeds)
        )
        return self._arrivals.load(matching_paths, self._feeds)

    def _new_entries(
        self, writer: str, start_offset: int, end_offset: int
    ) -> Iterator[tuple[range, int]]:
        """Yield (entry range, bytes per entry) pairs. A log not read before starts at its oldest retained entry.

        Any later gap would mean lost polls. Fetcher entries list one file each, so in a large backlog only the first
        entry of each page is sampled. A gap within such a page fails the task that reads it.
        """
        first_entry = (
            start_offset + 1
            if start_offset or not end_offset
            else min(self._arrivals.first_entry(writer), end_offset)
        )
        for page_start in range(first_entry, end_offset + 1, ENTRIES_PER_PAGE):
            page = range(page_start, min(page_start + ENTRIES_PER_PAGE, end_offset + 1))
            is_uniform = (
                len(page) == ENTRIES_PER_PAGE
                and parse_feed_code(f"{writer}/") is not None
            )
            sampled = page[:: ENTRIES_PER_PAGE if is_uniform else 1]
            sizes = self._arrivals.entry_sizes(writer, sampled[0], sampled[-1])
            if len(sizes) != len(sampled):
                raise FileNotFoundError(
                    f"the arrival log {writer} has lost entries; {start_offset} of {end_offset} had been read"
                )
            for number, size in sizes.items():
                yield range(number, number + sampled.step), self._weight(
                    writer, number, size
                )

    def _weight(self, writer: str, number: int, size: int) -> int:
        """Estimate an entry's cost from its size. A sweep entry that lists bundles counts as a full task."""
        may_underestimate = (
            size < _TASK_ENTRY_BYTES and parse_feed_code(f"{writer}/") is None
        )
        if may_underestimate and any(
            path.endswith(BUNDLE_SUFFIX)
            for path in self._arrivals.paths_in(writer, number)
        ):
            return _TASK_ENTRY_BYTES
        return max(size, 1)
