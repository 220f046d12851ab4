"""Versioned manifest files that list the data folders of a stored table."""

import json
from contextlib import suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.files import Storage
from kerbside.sources.inputs import stream_reader

# Number of versions between updates of the pointer file, which is used to find the latest without listing them all.
POINTER_INTERVAL = 16


@dataclass(frozen=True)
class Manifest:
    """A table version: ``folders`` lists its data folders, oldest first, and ``arrived`` those with newly added rows."""

    schema: str
    version: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    highest_id: int = 0
    ranges: dict[str, dict[str, list[int | None]]] = field(default_factory=dict)
    arrived: list[str] = field(default_factory=list)


class Manifests:
    """The manifest log of the table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._storage = Storage(spark, path)
        self._table = path
        self._folder = f"{path}/_manifests"
        self._pointer = f"{path}/_recent_version"

    def latest(self) -> Manifest | None:
        """Return the latest manifest, or ``None`` if the table does not exist."""
        version = self._recent_version()
        while self._storage.exists(self._path(version + 1)):
            version += 1
        return self.get(version)

    def get(self, version: int) -> Manifest | None:
        """Return the manifest for ``version``, or ``None`` if it has expired or never existed."""
        path = self._path(version)
        return (
            Manifest(**json.loads(self._storage.read_text(path)))
            if self._storage.exists(path)
            else None
        )

    def add(self, manifest: Manifest) -> None:
        """Commit ``manifest`` as the current version. Fails if another job has already committed that version."""
        self._put(self._path(manifest.version), json.dumps(vars(manifest)))
        if manifest.version % POINTER_INTERVAL == 0:
            self._put(self._pointer, str(manifest.version), replace=True)

    def paths_before(self, version: int) -> list[str]:
        """Return the paths of the manifests older than ``version``."""
        paths = (f"{self._folder}/{name}" for name in self._storage.names(self._folder))
        return [path for path in paths if path < self._path(version)]

    def stream(self) -> DataFrame:
        """Stream the ``version``, ``folders`` and ``arrived`` fields of each manifest as it is committed."""
        schema = "version LONG, folders ARRAY<STRING>, arrived ARRAY<STRING>"
        return (
            stream_reader(self._spark).schema(schema).json(self._folder, multiLine=True)
        )

    def _recent_version(self) -> int:
        # The pointer file may be missing, in the middle of being replaced, or refer to an expired manifest.
        with suppress(Py4JJavaError):
            version = (
                int(self._storage.read_text(self._pointer))
                if self._storage.exists(self._pointer)
                else 0
            )
            if version and self._storage.exists(self._path(version)):
                return version
        return int((self._storage.last_name(self._folder) or "0").removesuffix(".json"))

    def _put(self, path: str, text: str, replace: bool = False) -> None:
        temp_path = f"{self._table}/_draft-{uuid4().hex}"
        self._storage.write_text(temp_path, text)
        self._storage.move(temp_path, path, replace)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012}.json"
