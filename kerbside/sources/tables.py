"""Partitioned Parquet tables with atomic commits.

Spark's partition overwrite deletes a partition before its replacement is in place, and its append
makes files visible one by one, so an interrupted job loses rows or leaves a partial write. Here every write goes to
a new folder, ``<table>/write=<id>/<column>=<partition>/``, and becomes visible only when a small
versioned manifest lists it. Nothing is deleted: ``superseded_paths`` lists the paths that can be expired.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, shiftright
from pyspark.sql.types import DateType, StructField, StructType

from kerbside import schemas
from kerbside.functions.times import HOUR, format_iso_timestamp, utc_date
from kerbside.scale.frames import join_null_safe
from kerbside.scale.grouped import fits_in_one_task
from kerbside.sources.files import Storage
from kerbside.sources.manifests import Manifest, Manifests

Days = Collection[date | None]
Partitions = Collection[date | str | None]

# Compaction threshold: this many folders of one partition and generation are merged into one of the next generation.
MERGED_FOLDERS = 16

_GENERATIONS = "wxy"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_KEY_RANGES = 50_000


@dataclass(frozen=True)
class Layout:
    """A table's schema and optional partitioning by ``date_column``, the UTC date of the ``dated_by`` timestamp.

    Min/max statistics are recorded per folder for the integer columns in ``ranged``. If ``id`` is one of them, the
    table also tracks its high-water mark.
    """

    schema: StructType
    dated_by: str | None = None
    date_column: str = "departure_date"
    ranged: Sequence[str] = ()

    @property
    def partition_field(self) -> StructField | None:
        """The partition column, or ``None`` if the table is unpartitioned."""
        return StructField(self.date_column, DateType()) if self.dated_by else None

    def partition(self) -> Column:
        """Return the expression for a row's partition value."""
        return utc_date(self.dated_by)

    def describe(self) -> str:
        """Return the layout signature, which must not change during the table's lifetime."""
        return self.schema.simpleString()


@dataclass(frozen=True, kw_only=True)
class BucketedLayout(Layout):
    """A layout for frequent small updates: one partition (cell) per ``dated_by`` hour and bucket of the SQL ``key``."""

    key: str
    buckets: int

    partition_field = StructField("cell", schemas.TEXT)

    def partition(self) -> Column:
        hour = [format_iso_timestamp(self.dated_by, [HOUR])] if self.dated_by else []
        return concat_ws(
            "_",
            *hour,
            F.expr(f"concat('b', pmod(xxhash64({self.key}), {self.buckets}))"),
        )

    def cells_of(self, days: Collection[date | str]) -> list[str]:
        """Return all possible partition names for the given dates."""
        return [
            f"{day}T{hour:02}_b{bucket}"
            for day in days
            for hour in range(24)
            for bucket in range(self.buckets)
        ]

    def describe(self) -> str:
        return f"{super().describe()} in {self.buckets} buckets"


LOCATIONS = Layout(
    schemas.schema_of(schemas.LOCATION, schemas.PROVENANCE),
    schemas.DEPARTURE,
    ranged=["id", "poll_id"],
)
SUMMARIES = Layout(schemas.STORED_SUMMARY, "hour", ranged=["id"])
QUARANTINE = Layout(
    schemas.schema_of(schemas.REJECT, path=schemas.TEXT),
    "polled_at",
    "poll_date",
    ranged=["poll_id"],
)


class MicroBatch(NamedTuple):
    """Identifies a micro-batch of a named stream. A table commits each micro-batch at most once."""

    stream: str
    number: int


class ConcurrentChangeError(RuntimeError):
    """Raised when another job has committed a conflicting change to a table. Rerun the job to resolve it."""


def distinct_days(df: DataFrame, date_col: Column | str) -> list[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so the result is small."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the unreferenced paths of the tables in or below ``folder``.

    A running job may still be reading one, or be about to commit it. Only expire paths that were
    already listed before the oldest running job or micro-batch started, and are still listed.
    """
    storage = Storage(spark, folder)
    manifests = Manifests(spark, folder)
    live_folders = set(latest.folders) if (latest := manifests.latest()) else set()
    live_writes = {path.split("/")[0] for path in live_folders}
    unused_paths = manifests.paths_before(latest.version) if latest else []
    for name in storage.names(folder):
        if latest and name.startswith("write=") and name not in live_writes:
            unused_paths.append(f"{folder}/{name}")
        elif name in live_writes - live_folders:
            partitions = (
                f"{name}/{child}"
                for child in storage.names(f"{folder}/{name}")
                if "=" in child
            )
            unused_paths += [
                f"{folder}/{partition}"
                for partition in partitions
                if partition not in live_folders
            ]
        elif (
            "=" not in name
            and name[0] not in "._"
            and not storage.is_file(f"{folder}/{name}")
        ):
            unused_paths += superseded_paths(spark, f"{folder}/{name}")
    return unused_paths


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2].rpartition("=")[2]


class Table:
    """A snapshot of a stored table taken when it was opened, plus the changes committed through this instance."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        """Open the table at ``path``, creating it if it does not exist."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._storage, self._manifests = Storage(spark, path), Manifests(
            spark, self.path
        )
        self._manifest = self._latest_manifest()
        if self._manifest.schema != layout.describe():
            raise ValueError(
                f"{path} holds {self._manifest.schema}, not {layout.describe()}"
            )
        if not self._manifest.version:
            self._commit([], [])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no data files."""
        return not self._manifest.folders

    @property
    def days(self) -> list[date]:
        """The sorted partition dates of a date-partitioned table, excluding the null partition."""
        partition_names = set(map(_partition_name, self._manifest.folders))
        return sorted(map(date.fromisoformat, partition_names - {_NULL_PARTITION}))

    def has(self, batch: MicroBatch | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and self.last_batch(batch.stream) >= batch.number

    def last_batch(self, stream_name: str) -> int:
        """Return the number of the last batch committed by a stream, or -1 if there is none."""
        return self._manifest.batches.get(stream_name, -1)

    @property
    def version(self) -> int:
        """The table version, incremented on every commit."""
        return self._manifest.version

    @property
    def highest_id(self) -> int:
        """The high-water mark of ``id``; 0 for a new table."""
        return self._manifest.highest_id

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions, or the whole table, with the partition column last."""
        return self._read_folders(self._folders(partitions))

    def written_since(self, version: int) -> DataFrame:
        """Read the rows added or rewritten after ``version``, or all rows if that version is unavailable."""
        base_folders = (
            set(base_manifest.folders)
            if (base_manifest := self._manifests.get(version))
            else set()
        )
        return self._read_folders(
            [folder for folder in self._manifest.folders if folder not in base_folders]
        )

    def changed_since(self, version: int) -> list[str] | None:
        """Return the partitions changed after ``version``, or ``None`` (meaning all) if that version is unavailable."""
        base_manifest = self._manifests.get(version)
        return base_manifest and sorted(
            set(
                map(
                    _partition_name,
                    set(base_manifest.folders) ^ set(self._manifest.folders),
                )
            )
        )

    def partitions_of(self, df: DataFrame) -> Partitions | None:
        """Collect the distinct partition values of ``df``. The date range and bucket count bound their number."""
        return (
            distinct_days(df, self.layout.partition())
            if self.layout.partition_field
            else None
        )

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` (a ``ranged`` column) is not stored, pruning folders by min/max."""
        if self.is_empty:
            return df
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return df
        shift = ((max_key - min_key) // _MAX_KEY_RANGES).bit_length()
        key_bins = sorted(
            row[0]
            for row in df.select(shiftright(key, shift)).dropna().distinct().collect()
        )

        def may_contain_keys(folder: str) -> bool:
            folder_min, folder_max = self._manifest.ranges.get(folder, {}).get(
                key, (min_key, max_key)
            )
            if folder_min is None or folder_min > max_key:
                return False
            return (
                key_bins[bisect_left(key_bins, folder_min >> shift)]
                <= folder_max >> shift
            )

        if not (folders := list(filter(may_contain_keys, self._manifest.folders))):
            return df
        existing_keys_df = (
            self._read_folders(folders)
            .select(key)
            .where(col(key).between(min_key, max_key))
        )
        return df.join(
            existing_keys_df.join(df.select(key), key, "left_semi"), key, "left_anti"
        )

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``df`` atomically.

        Small folders left by repeated appends go through at most two levels of compaction. A row is therefore
        rewritten at most twice, and no compaction covers more than ``MERGED_FOLDERS ** 2`` appends.
        """
        self.replace(df, [], batch)
        for generation, next_generation in zip(_GENERATIONS, _GENERATIONS[1:]):
            folders_by_partition = defaultdict(list)
            for folder in self._manifest.folders:
                if folder.startswith(f"write={generation}"):
                    folders_by_partition[_partition_name(folder)].append(folder)
            # A partition's first folder may hold its whole history, so exclude it from compaction.
            first_folders = {
                _partition_name(folder): folder
                for folder in reversed(self._manifest.folders)
            }
            groups = (
                [folder for folder in group if folder != first_folders[name]]
                for name, group in folders_by_partition.items()
            )
            if folders_to_compact := [
                folder
                for group in groups
                if len(group) >= MERGED_FOLDERS
                for folder in group
            ]:
                # Skip compaction if another job has just rewritten one of these partitions; the next append retries.
                with suppress(ConcurrentChangeError):
                    self._commit(
                        self._write_folders(
                            self._read_folders(folders_to_compact), next_generation
                        ),
                        folders_to_compact,
                        moved=True,
                    )

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``."""
        if not self.has(batch):
            self._commit(self._write_folders(df), self._folders(partitions), batch)

    def thin_out(
        self, retained_df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Overwrite partitions with a subset of their rows, without re-emitting them to consumers of ``commits``."""
        self._commit(
            self._write_folders(retained_df), self._folders(partitions), moved=True
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        scope_df: DataFrame | None = None,
        batch: MicroBatch | None = None,
    ) -> None:
        """Upsert ``df``, replacing the stored rows that match ``scope_df`` (default: ``df``) on ``keys``.

        Only the partitions present in ``scope_df`` are read and rewritten.
        """
        scope_df = df if scope_df is None else scope_df
        if self.is_empty or self.has(batch):
            self.append(df, batch)
            return
        partitions = self.partitions_of(scope_df)
        retained_df = join_null_safe(
            self.read(partitions), scope_df.select(*keys), keys, "left_anti"
        )
        self.replace(
            retained_df.to(self.layout.schema).unionByName(df.to(self.layout.schema)),
            partitions,
            batch,
        )

    def commits(self) -> DataFrame:
        """Stream one row per table commit. Pass a micro-batch of it to ``arrivals`` to read the added rows."""
        return self._manifests.stream()

    def arrivals(self, commits_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Read the rows added by a batch of commits. The first batch reads the full snapshot at its latest commit."""
        folders_sql = (
            "max_by(folders, version)"
            if batch.number == 0
            else "flatten(collect_list(arrived))"
        )
        return self._read_folders(
            commits_df.selectExpr(folders_sql).first()[0] or []
        ).select(*self.layout.schema.names)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        schema = StructType(
            [*self.layout.schema, *filter(None, [self.layout.partition_field])]
        )
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).drop(
            "write"
        )

    def _write_folders(
        self, df: DataFrame, generation: str = _GENERATIONS[0]
    ) -> list[str]:
        write_folder = f"write={generation}{uuid4().hex}"
        df = df.to(self.layout.schema)
        if not self.layout.partition_field:
            df.write.parquet(f"{self.path}/{write_folder}")
            return [write_folder]
        partition_col = self.layout.partition_field.name
        partitioned_df = df.withColumn(partition_col, self.layout.partition())
        if isinstance(self.layout, BucketedLayout) and fits_in_one_task(df):
            # Write cost depends on file count rather than data size, so Spark must not coalesce these partitions.
            partitioned_df = partitioned_df.repartition(
                self.spark.sparkContext.defaultParallelism, partition_col
            )
        else:
            # Rebalancing writes one file for a small partition and splits a skewed one across many tasks.
            partitioned_df = partitioned_df.hint("rebalance", partition_col)
        partitioned_df.write.partitionBy(partition_col).parquet(
            f"{self.path}/{write_folder}"
        )
        return [
            f"{write_folder}/{child}"
            for child in self._storage.names(f"{self.path}/{write_folder}")
            if "=" in child
        ]

    def _folders(self, partitions: Partitions | None) -> list[str]:
        if partitions is None:
            return self._manifest.folders
        partition_names = {
            str(partition or _NULL_PARTITION) for partition in partitions
        }
        return [
            folder
            for folder in self._manifest.folders
            if _partition_name(folder) in partition_names
        ]

    def _latest_manifest(self) -> Manifest:
        return self._manifests.latest() or Manifest(self.layout.describe())

    def _measure(self, folders: list[str]) -> tuple[dict[str, dict], range]:
        """Compute per-folder min/max statistics for one write, and the range of its ids above the high-water mark."""
        if not (folders and self.layout.ranged):
            return {}, range(0)
        field = self.layout.partition_field
        partition_name = F.expr(
            f"coalesce(string({field.name}), '{_NULL_PARTITION}')" if field else "''"
        ).alias("name")
        column_exprs = {key: key for key in self.layout.ranged}
        column_exprs["new_id"] = (
            f"if(id > {self.highest_id}, id, NULL)"
            if "id" in column_exprs
            else "bigint(NULL)"
        )
        agg_exprs = [
            F.expr(f"array(min({expr}), max({expr})) AS {key}")
            for key, expr in column_exprs.items()
        ]
        partition_stats = {
            row.name: row
            for row in self._read_folders(folders)
            .groupBy(partition_name)
            .agg(*agg_exprs)
            .collect()
        }
        ranges = {
            folder: {key: row[key] for key in self.layout.ranged}
            for folder in folders
            if (row := partition_stats.get(_partition_name(folder)))
        }
        new_id_bounds = [
            bound
            for row in partition_stats.values()
            for bound in row.new_id
            if bound is not None
        ]
        return ranges, (
            range(min(new_id_bounds), max(new_id_bounds) + 1)
            if new_id_bounds
            else range(0)
        )

    def _commit(
        self,
        added_folders: list[str],
        removed_folders: list[str],
        batch: MicroBatch | None = None,
        moved: bool = False,
    ) -> None:
        """Commit a change on top of the latest manifest, failing if it conflicts with a concurrent commit."""
        ranges, new_ids = self._measure(added_folders)
        latest = self._latest_manifest()
        removed = set(removed_folders)
        if (new_ids and new_ids[0] <= latest.highest_id) or not removed <= set(
            latest.folders
        ):
            raise ConcurrentChangeError(f"{self.path} was changed by another job")
        manifest = Manifest(
            schema=latest.schema,
            version=latest.version + 1,
            folders=[folder for folder in latest.folders if folder not in removed]
            + added_folders,
            batches=latest.batches | ({batch.stream: batch.number} if batch else {}),
            highest_id=new_ids[-1] if new_ids else latest.highest_id,
            ranges={
                folder: stats
                for folder, stats in latest.ranges.items()
                if folder not in removed
            }
            | ranges,
            arrived=[] if moved else added_folders,
        )
        self._manifests.add(manifest)
        self._manifest = manifest
