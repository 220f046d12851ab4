"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from kerbside.sources.folders import url_path

# Bytes each task writes to a concatenated file. Page-aligned, so two machines never write to the same cached page.
STRETCH_BYTES = 32 << 20


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def is_mounted(self) -> bool:
        """Whether this is a ``file://`` file system, which every executor has mounted if Spark can write to it."""
        return self._fs.getUri().getScheme() == "file"

    def url(self, path: str) -> str:
        """Return the fully qualified URL of ``path``, for code that has no access to Hadoop's defaults."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return (
            f"{uri.getScheme()}://{uri.getAuthority() or ''}{url_path(uri.getPath())}"
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` exists and is a file."""
        return self._fs.isFile(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names in a folder, or an empty list if it does not exist."""
        return [status.getPath().getName() for status in self._sorted_listing(folder)]

    def parts(self, folder: str) -> list[str]:
        """Return the paths of the part files from a single Spark write to ``folder``, in row order."""
        matches = filter(
            None,
            (re.match(r"part-(\d+)-.*c(\d+)\.", name) for name in self.names(folder)),
        )
        return [
            f"{folder}/{match.string}"
            for match in sorted(
                matches, key=lambda match: (int(match[1]), int(match[2]))
            )
        ]

    def last_name(self, folder: str) -> str | None:
        """Return the name that sorts last in a folder, without transferring the full listing to Python."""
        listing = self._sorted_listing(folder)
        return listing[len(listing) - 1].getPath().getName() if len(listing) else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str, replace: bool = False) -> None:
        """Rename a file or folder. Fails if ``target`` exists, unless it is a file and ``replace`` is set."""
        if replace and self.is_mounted and self.is_file(target):
            # LocalFileSystem replaces the file atomically and leaves no stale checksum file behind.
            local_fs = self._hadoop.LocalFileSystem()
            local_fs.initialize(self._fs.getUri(), self._fs.getConf())
            if not local_fs.rename(self._path(source), self._path(target)):
                raise OSError(f"cannot rename {source} to {target}")
            return
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        self._fs.mkdirs(self._path(target).getParent())
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(source), self._path(target), options)

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate ``parts`` into ``target``. All paths must be in the same ``temporary_folder``.

        On a mounted file system, executors write byte ranges in parallel. HDFS reassigns the parts' blocks without
        copying. Object stores support neither through Hadoop, so the data is streamed through the driver.
        """
        if self.is_mounted:
            self._concatenate_in_tasks(parts, target)
        elif self._fs.hasPathCapability(
            self._path(target), "fs.capability.paths.concat"
        ):
            non_empty_parts = [
                part
                for part in map(self._path, parts)
                if self._fs.getFileStatus(part).getLen()
            ]
            sources = self._gateway.new_array(self._path, len(non_empty_parts))
            sources[:] = non_empty_parts
            self.write_bytes(target, b"")
            self._fs.concat(self._path(target), sources)
        else:
            self._concatenate_as_stream(parts, target)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder whose path starts with ``prefix``, and delete it on exit."""
        folder = f"{prefix}-{uuid4().hex}"
        if not self._fs.mkdirs(self._path(folder)):
            raise OSError(f"cannot create {folder}")
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def _concatenate_in_tasks(self, parts: Sequence[str], target: str) -> None:
        folder = (
            self._fs.makeQualified(self._path(target)).getParent().toUri().getPath()
        )
        *parts, target = (
            os.path.join(folder, os.path.basename(path)) for path in (*parts, target)
        )
        offsets = [0, *accumulate(map(os.path.getsize, parts))]
        chunk_size = STRETCH_BYTES

        def copy_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in batch["id"].to_pylist():
                    _copy_byte_range(parts, offsets, target, start, start + chunk_size)
                yield batch

        chunk_starts_df = self._spark.range(
            0, offsets[-1] + 1, chunk_size, offsets[-1] // chunk_size + 1
        )
        chunk_starts_df.mapInArrow(copy_chunks, chunk_starts_df.schema).write.format(
            "noop"
        ).mode("overwrite").save()

    def _concatenate_as_stream(self, parts: Sequence[str], target: str) -> None:
        output = self._fs.create(self._path(target), False)
        try:
            for part in parts:
                stream = self._fs.open(self._path(part))
                try:
                    stream.transferTo(output)
                finally:
                    stream.close()
        finally:
            output.close()

    def _sorted_listing(self, folder: str):
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        return self._fs.globStatus(self._path(f"{escaped_folder}/*"))


def _copy_byte_range(
    parts: list[str], offsets: list[int], target: str, start: int, end: int
) -> None:
    """Write the byte range ``[start, end)`` of ``target`` from ``parts``. Idempotent, so task retries are safe."""
    with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as output:
        output.seek(start)
        for part, part_start, part_end in zip(parts, offsets, offsets[1:]):
            if part_start < end and part_end > start:
                with open(part, "rb") as source:
                    source.seek(max(start - part_start, 0))
                    output.write(source.read(end - max(start, part_start)))


@contextmanager
def replacing_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` when the block exits successfully.

    The previous output is kept as ``<folder>.superseded-<id>``. A non-empty folder without the
    output marker is rejected, so a mistyped path cannot cause data loss.
    """
    folder = folder.rstrip("/")
    marker = "_KERBSIDE_OUTPUT"
    storage = Storage(spark, folder)
    if storage.last_name(folder) and not storage.exists(f"{folder}/{marker}"):
        raise ValueError(f"{folder} is in use and does not hold an earlier output")
    with storage.temporary_folder(f"{folder}.incoming") as staging:
        yield f"{staging}/output"
        storage.write_text(f"{staging}/output/{marker}", "")
        if storage.exists(folder):
            storage.move(folder, f"{folder}.superseded-{uuid4().hex}")
        storage.move(f"{staging}/output", folder)
