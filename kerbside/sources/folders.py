"""File access through PyArrow for Python tasks and fetchers, which have no JVM available."""

import os
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyarrow import NativeFile, fs

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SCHEMES = {"file", "hdfs", "s3", "gs", "abfs", "abfss", *_ARROW_SCHEMES}


class FolderEntry(NamedTuple):
    """Metadata for a file or folder. ``modified`` is in epoch microseconds."""

    name: str
    is_folder: bool
    size: int
    modified: int


def url_path(path: str) -> str:
    """Percent-encode a path so that it is a single line of ASCII, whatever characters it contains."""
    return quote(os.fsencode(path), safe="/!$&'()*+,;=:@")


def is_reachable(url: str) -> bool:
    """Return whether ``Folder`` supports the URL's scheme. Some file systems are only available as JVM plugins."""
    return url.partition(":")[0] in _SCHEMES


class Folder:
    """A folder on a mounted file system, HDFS, S3, GCS or Azure. Relative paths and names use ``url_path`` encoding."""

    def __init__(self, location: str):
        """``location`` is a URL or a local path."""
        scheme, separator, rest = location.partition(":/")
        if separator:
            self._fs, self._root = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{rest}"
            )
        else:
            self._fs = fs.LocalFileSystem()
            self._root = os.path.abspath(location)

    def items(self, path: str) -> Iterator[FolderEntry]:
        """List a folder, if it exists, in arbitrary order. Names starting with a dot or underscore are skipped."""
        entries = (
            self._scan(path)
            if isinstance(self._fs, fs.LocalFileSystem)
            else self._list(path)
        )
        return (entry for entry in entries if entry.name[0] not in "._")

    def item(self, path: str) -> FolderEntry | None:
        """Return metadata for the file or folder at ``path``, or ``None`` if it does not exist."""
        info = self._fs.get_file_info(self._locate(path))
        return None if info.type == fs.FileType.NotFound else _to_folder_entry(info)

    def read(self, path: str) -> bytes:
        """Read the full contents of a file."""
        with self._fs.open_input_stream(self._locate(path), compression=None) as file:
            return file.read()

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self._fs.open_input_file(self._locate(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, unless they exist."""
        self._fs.create_dir(self._locate(path))

    def write(self, path: str, content: bytes) -> None:
        """Atomically create or replace a file."""
        parent = path.rpartition("/")[0]
        self.make_folder(parent)
        temp_path = self._locate(f"{parent}/.draft-{uuid4().hex}")
        with self._fs.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        self._fs.move(temp_path, self._locate(path))

    def _list(self, path: str) -> Iterator[FolderEntry]:
        return map(
            _to_folder_entry,
            self._fs.get_file_info(
                fs.FileSelector(self._locate(path), allow_not_found=True)
            ),
        )

    def _scan(self, path: str) -> Iterator[FolderEntry]:
        """List a local folder lazily. Unlike PyArrow, this never holds the full listing in memory."""
        with suppress(FileNotFoundError), os.scandir(self._locate(path)) as entries:
            for entry in entries:
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield FolderEntry(
                        url_path(entry.name),
                        entry.is_dir(),
                        status.st_size,
                        status.st_mtime_ns // 1000,
                    )

    def _locate(self, path: str) -> str:
        """Resolve ``path`` to a native file system path, preventing traversal outside the root folder."""
        segments = [
            segment
            for segment in unquote(path).replace("\0", "").split("/")
            if segment not in ("", "..")
        ]
        return "/".join([self._root.rstrip("/"), *segments])


def _to_folder_entry(info: fs.FileInfo) -> FolderEntry:
    is_folder = info.type == fs.FileType.Directory
    return FolderEntry(
        url_path(info.base_name),
        is_folder,
        info.size or 0,
        (info.mtime_ns or 0) // 1000,
    )
