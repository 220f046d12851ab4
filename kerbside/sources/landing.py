"""Polls stored in a landing folder as XML files or Parquet bundles. See ``kerbside.sources.arrivals`` for the layout.

Files are listed, read and written on executors, so the folder can hold any number of them.
"""

import json
import math
import re
from collections.abc import Collection, Iterator
from datetime import date, timedelta
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    row_number,
    timestamp_micros,
    when,
)

from kerbside.functions.times import utc_date
from kerbside.scale.frames import with_small_arrow_batches, union_all
from kerbside.scale.scratch import materialise, materialise_with_metrics
from kerbside.schemas import POLL
from kerbside.sources.arrival_source import ArrivalSource
from kerbside.sources.arrivals import (
    LOADED_FILE_DDL,
    ENTRIES_PER_PAGE,
    PRIVATE_SWEEPER,
    SWEEPER,
    ArrivalStore,
    entry_path,
    parse_feed_code,
    matches_feeds,
    may_hold,
    poll_path,
)
from kerbside.sources.bundles import BUNDLE_SUFFIX, SLICE_PATH
from kerbside.sources.files import Storage
from kerbside.sources.folders import Folder

# How long a fetcher with its own log has to register a file before a sweep picks it up.
GRACE_PERIOD = timedelta(minutes=10)
ENTRY_FILES = 250
# Larger bundles are read in slices of about this size, subject to row group boundaries.
SLICE_BYTES = 16 << 20

_POLL_FILE_NAME = r"(?:^|/)(-?\d+)(?:_(-?\d{1,17}))?\.xml$"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LISTING_SCHEMA = (
    "path STRING, feed STRING, modified BIGINT, size BIGINT, is_folder BOOLEAN"
)
_LISTING_ARROW_TYPES = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
_TASK_BYTES = 64 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10
_TASKS_PER_CORE = 4
_MAX_ENTRIES_PER_CORE = 32


def read_poll_files(
    spark: SparkSession, folder: str, feeds: Collection[str] = ()
) -> DataFrame:
    """Read the polls of the given ``feeds`` (default: all), registered or not, with the file's URL as ``path``.

    If a file name has no timestamp, the modification time is used as the fetch time. An empty file yields a poll with
    an empty payload. A misnamed or misplaced XML file yields a row with null ``poll_id`` and ``payload``. So does a
    bundle that is corrupt or has rows without an id or feed, in addition to its readable polls.
    """
    return load_poll_files(list_poll_files(spark, folder, feeds), folder, feeds)


def list_poll_files(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] = (),
    dates: Collection[date] = (),
) -> DataFrame:
    """List each XML file's ``poll_id``, ``feed``, ``polled_at``, ``size``, ``modified`` time and relative ``path``.

    No file is opened. The tree is traversed breadth-first, listing each level in parallel. If ``feeds`` or ``dates``
    are given, other folders are pruned; a file outside any date folder is filtered by its fetch time.
    Bundles are also listed, with a null ``poll_id``, and are filtered only by folder.
    The result is materialised, so files that arrive later do not change it.
    """
    location, feeds, days = (
        _require_folder_url(spark, folder),
        set(feeds),
        set(map(str, dates)),
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _list_children(
            location, _iter_column_values(batches, "path"), feeds, days
        )
        while chunk := list(islice(rows, 10_000)):
            columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*chunk), _LISTING_ARROW_TYPES)
            ]
            yield pa.record_batch(
                columns, ["path", "feed", "modified", "size", "is_folder"]
            )

    file_dfs = []
    folders_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    while True:
        level_df, metrics = materialise_with_metrics(
            folders_df.mapInArrow(list_folders, _LISTING_SCHEMA),
            folders="count_if(is_folder)",
        )
        file_dfs.append(level_df.where("NOT is_folder"))
        if not metrics["folders"]:
            break
        num_tasks = min(
            metrics["folders"], _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        folders_df = (
            level_df.where("is_folder").select("path").repartition(num_tasks, "path")
        )
    modified = timestamp_micros("modified").alias("modified")
    files = union_all(file_dfs).select(
        *_poll_metadata_columns(), "size", modified, "path"
    )
    matches_dates = col("path").rlike(f"(^|/){_DATE}/") | utc_date("polled_at").cast(
        "string"
    ).isin(days)
    return files.where(matches_dates | is_bundle()) if days else files


def is_bundle() -> Column:
    """Return a predicate that is true for listed files that are poll bundles."""
    return col("path").endswith(BUNDLE_SUFFIX)


def deduplicate_poll_files(files: DataFrame) -> DataFrame:
    """Deduplicate listed or loaded polls that were saved or registered twice, keeping the path that sorts first."""
    poll_window = Window.partitionBy(
        "poll_id", expr("if(poll_id IS NULL, path, NULL)")
    ).orderBy("path")
    return (
        files.withColumn("copy", row_number().over(poll_window))
        .where("copy = 1")
        .drop("copy")
    )


def load_poll_files(
    files: DataFrame, folder: str, feeds: Collection[str] = ()
) -> DataFrame:
    """Load selected rows of a ``list_poll_files`` result, with the same output as ``read_poll_files``.

    Files are repartitioned by path, so reads stay evenly distributed even if one feed has most of the files.
    Large bundles are also split across tasks.
    """
    spark = files.sparkSession
    files = _split_large_bundles(files)
    location = Storage(spark, folder).url(folder)
    file_count, total_bytes = files.agg(F.count("*"), F.sum("size")).first()
    tasks_by_size = math.ceil(
        ((total_bytes or 0) + file_count * _FILE_OPEN_COST_BYTES) / _TASK_BYTES
    )
    num_tasks = max(
        tasks_by_size, min(file_count, spark.sparkContext.defaultParallelism), 1
    )

    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return ArrivalStore(location).load(_iter_column_values(batches, "path"), feeds)

    return _files_to_polls(
        files.select("path")
        .repartition(num_tasks, "path")
        .mapInArrow(load_partition, LOADED_FILE_DDL),
        location,
    )


def stream_poll_files(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] = (),
    log_folder: str | None = None,
) -> DataFrame:
    """Streaming version of ``read_poll_files``. A file is read once registered, however old its name or timestamp.

    A registered file that is missing yields a poll with a null payload. Unregistered files are not read until
    ``sweep_poll_files`` registers them; the sweep and the stream must use the same ``log_folder``.
    """
    spark.dataSource.register(ArrivalSource)
    # Without this, an availableNow run would stop after one batch, even if that only replays an uncommitted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    location = _require_folder_url(spark, folder)
    num_tasks = spark.sparkContext.defaultParallelism
    reader = spark.readStream.format(ArrivalSource.name()).option(
        "log_folder", _resolve_url(spark, log_folder) or ""
    )
    return _files_to_polls(
        reader.load(location=location, feeds=json.dumps(list(feeds)), tasks=num_tasks),
        location,
    )


def sweep_poll_files(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] = (),
    grace: timedelta = GRACE_PERIOD,
    log_folder: str | None = None,
) -> int:
    """Register the files that are not in any log, in poll id order. Returns their number, counting each slice.

    This covers fetchers without a log, manually copied files and interrupted fetchers. For a feed with its own log,
    files newer than ``grace`` are left for its fetcher to register. A sweep lists every file and reads every log, so
    run it far less often than the stream's trigger. It is safe to interrupt or rerun at any point.

    If ``log_folder`` is set, the sweep's log is stored there and nothing is written to ``folder``, which can then be
    externally owned, as a Parquet poll table often is.
    """
    files = list_poll_files(spark, folder, feeds)
    # Read positions after listing, so that the log of a fetcher whose first file was listed cannot be missed.
    positions = ArrivalStore(
        _resolve_url(spark, folder), _resolve_url(spark, log_folder)
    ).positions()
    has_log = col("feed").isin(
        [
            code
            for writer in positions
            if (code := parse_feed_code(f"{writer}/")) is not None
        ]
    )
    in_grace_period = (
        has_log & (col("modified") > current_timestamp() - lit(grace))
    ).eqNullSafe(True)
    feed_positions = {
        writer: position
        for writer, position in positions.items()
        if may_hold(writer, feeds)
    }
    return _register_files(
        files.where(~in_grace_period), folder, feed_positions, log_folder
    )


def write_poll_files(polls: DataFrame, folder: str) -> int:
    """Write ``polls`` as files and register them for replay into a running job. Returns the number of new files.

    A null payload is written as an empty file. Existing polls are neither overwritten nor registered again.
    """
    location = Storage(polls.sparkSession, folder).url(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landing_folder = Folder(location)
        for batch in batches:
            paths = [
                poll_path(**poll) for poll in batch.drop_columns("payload").to_pylist()
            ]
            for path, payload in zip(paths, batch["payload"].cast(pa.binary())):
                if not landing_folder.item(path):
                    landing_folder.write(path, payload.as_py() or b"")
            yield pa.record_batch(
                {"poll_id": batch["poll_id"], "path": pa.array(paths, pa.string())}
            )

    Folder(location).make_folder("")
    written_df = materialise(
        with_small_arrow_batches(polls)
        .select(*POLL.names)
        .mapInArrow(write_partition, "poll_id BIGINT, path STRING")
    )
    return _register_files(
        written_df.distinct().withColumn("size", lit(0)),
        folder,
        ArrivalStore(location).positions(),
    )


def _register_files(
    files: DataFrame,
    folder: str,
    positions: dict[str, int],
    log_folder: str | None = None,
) -> int:
    """Append to the sweeper's log any ``files`` or slices that are not registered as of the given log ``positions``."""
    spark, (log_root, writer) = files.sparkSession, (
        (log_folder, PRIVATE_SWEEPER) if log_folder else (folder, SWEEPER)
    )
    storage = Storage(spark, log_root)
    registered_df = _read_registered_paths(spark, folder, positions, log_folder)
    bundle_size = when(is_bundle(), col("size"))
    metric_exprs = {
        "files": "count(*)",
        "bundles": F.count(bundle_size),
        "largest": F.max(bundle_size),
    }
    unregistered_df, metrics = materialise_with_metrics(
        _find_unregistered_files(files, registered_df), **metric_exprs
    )
    if not metrics["files"]:
        return 0
    file_groups = (
        [(unregistered_df.where(~is_bundle()), ENTRY_FILES)]
        if metrics["files"] > metrics["bundles"]
        else []
    )
    if metrics["bundles"]:
        file_groups.insert(
            0,
            (
                unregistered_df.where(is_bundle()),
                _bundles_per_entry(spark, metrics["bundles"], metrics["largest"]),
            ),
        )
    with storage.temporary_folder(f"{log_root}/_staging") as staging_folder:
        part_paths = []
        for group_index, (group_df, files_per_entry) in enumerate(file_groups):
            sorted_df = group_df.orderBy("poll_id", "path").select("path")
            sorted_df.write.option("maxRecordsPerFile", files_per_entry).text(
                f"{staging_folder}/{group_index}", compression="none"
            )
            part_paths += storage.parts(f"{staging_folder}/{group_index}")
        for entry_number, part_path in enumerate(
            part_paths, positions.get(writer, 0) + 1
        ):
            target_path = f"{log_root}/{entry_path(writer, entry_number)}"
            try:
                storage.move(part_path, target_path)
            except Py4JJavaError:
                if not storage.exists(target_path):
                    raise
                # A concurrent job wrote this entry number and may have registered some of the same files, so retry.
                _register_files(
                    files,
                    folder,
                    ArrivalStore(
                        _resolve_url(spark, folder), _resolve_url(spark, log_folder)
                    ).positions(),
                    log_folder,
                )
                break
    return metrics["files"]


def _bundles_per_entry(spark: SparkSession, count: int, largest: int) -> int:
    """Size log entries at about one slice, while giving each core an entry and capping entries for a large backlog."""
    bundles_per_core = count / spark.sparkContext.defaultParallelism
    return math.ceil(
        min(
            max(
                SLICE_BYTES // (largest + _FILE_OPEN_COST_BYTES),
                bundles_per_core / _MAX_ENTRIES_PER_CORE,
            ),
            bundles_per_core,
        )
    )


def _find_unregistered_files(files: DataFrame, registered_df: DataFrame) -> DataFrame:
    """Return files and slices not in ``registered_df``. An interrupted sweep may have registered only some slices."""
    # A real file may be named like a slice, so match such a path against both itself and its parent bundle.
    bundle_path = nullif(regexp_extract("path", SLICE_PATH, 1), lit(""))
    names_df = registered_df.select(
        col("path").alias("name"), explode(array_compact(array("path", bundle_path)))
    )
    names_by_file_df = (
        names_df.toDF("name", "path")
        .groupBy("path")
        .agg(collect_set("name").alias("names"))
    )
    # Force a sort-merge join: Spark would estimate size from the list of log pages, not their content, and broadcast.
    joined_df = files.select("poll_id", "path", "size").join(
        names_by_file_df.hint("merge"), "path", "left"
    )
    is_unregistered = "names IS NULL OR NOT array_contains(names, path)"
    return (
        _split_large_bundles(joined_df.where(is_unregistered))
        .where(is_unregistered)
        .drop("names")
    )


def _split_large_bundles(files: DataFrame) -> DataFrame:
    """Explode each large bundle into one row per slice, with the slice's ``path`` and ``size``."""
    slice_counts_df = files.withColumn(
        "slices", when(is_bundle(), ceil(col("size") / SLICE_BYTES)).otherwise(1)
    )
    slice_paths_sql = f"transform(sequence(0, slices - 1), n -> concat(path, '/', n, '-of-', slices, '{BUNDLE_SUFFIX}'))"
    slices_df = slice_counts_df.withColumn(
        "path", expr(f"explode(if(slices > 1, {slice_paths_sql}, array(path)))")
    )
    return slices_df.withColumn("size", expr("size DIV greatest(slices, 1)")).drop(
        "slices"
    )


def _read_registered_paths(
    spark: SparkSession,
    folder: str,
    positions: dict[str, int],
    log_folder: str | None = None,
) -> DataFrame:
    """Read the ``path`` of every file registered up to the given log ``positions``. Each task reads whole log pages."""
    location = _resolve_url(spark, folder)
    log_location = _resolve_url(spark, log_folder)

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ArrivalStore(location, log_location)
        for page in (page for batch in batches for page in batch.to_pylist()):
            entry_sizes = store.entry_sizes(**page)
            paths = [
                path
                for entry_number in entry_sizes
                for path in store.paths_in(page["writer"], entry_number)
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    columns = [
        pa.array(positions, pa.string()),
        pa.array(positions.values(), pa.int64()),
    ]
    logs_df = spark.createDataFrame(pa.table(columns, ["writer", "last"]))
    page_starts_df = logs_df.selectExpr(
        "*", f"explode(sequence(0L, last, {ENTRIES_PER_PAGE})) AS first"
    )
    pages_df = page_starts_df.withColumn(
        "last", expr(f"least(last, first + {ENTRIES_PER_PAGE - 1})")
    )
    page_count = sum(
        position // ENTRIES_PER_PAGE + 1 for position in positions.values()
    )
    num_tasks = max(
        min(page_count, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism), 1
    )
    return pages_df.repartition(num_tasks, "writer", "first").mapInArrow(
        read_pages, "path STRING"
    )


def _list_children(
    location: str, parents: Iterator[str], feeds: set[str], days: set[str]
) -> Iterator[tuple]:
    """Yield ``_LISTING_SCHEMA`` rows for the poll files of ``feeds`` in ``parents``, and for unpruned subfolders."""
    landing_folder = Folder(location)
    for parent in parents:
        feed = parse_feed_code(f"{location}/{parent}")
        for name, is_folder, size, modified in landing_folder.items(parent):
            if is_folder:
                is_excluded_date = (
                    days and re.fullmatch(_DATE, name) and name not in days
                )
                if (
                    may_hold(f"{location}/{parent}{name}", feeds)
                    and not is_excluded_date
                ):
                    yield f"{parent}{name}/", feed, modified, size, True
            elif name.endswith((".xml", BUNDLE_SUFFIX)) and matches_feeds(
                f"{location}/{parent}{name}", feeds
            ):
                yield f"{parent}{name}", feed, modified, size, False


def _iter_column_values(batches: Iterator[pa.RecordBatch], column: str) -> Iterator:
    return (value for batch in batches for value in batch[column].to_pylist())


def _resolve_url(spark: SparkSession, folder: str | None) -> str | None:
    return folder and Storage(spark, folder).url(folder)


def _require_folder_url(spark: SparkSession, folder: str) -> str:
    storage = Storage(spark, folder)
    if not storage.exists(folder) or storage.is_file(folder):
        raise FileNotFoundError(f"{folder} is not a folder")
    return storage.url(folder)


def _poll_metadata_columns() -> list[Column]:
    """Derive a poll's id, feed and fetch time from its file's ``path``, ``feed`` and ``modified`` columns."""
    poll_id, fetch_micros = (
        regexp_extract("path", _POLL_FILE_NAME, group).try_cast("long")
        for group in (1, 2)
    )
    polled_at = timestamp_micros(coalesce(fetch_micros, "modified"))
    return [
        when(isnotnull("feed"), poll_id).alias("poll_id"),
        col("feed"),
        polled_at.alias("polled_at"),
    ]


def _files_to_polls(loaded_df: DataFrame, location: str) -> DataFrame:
    polls = loaded_df.select(
        *_poll_metadata_columns(),
        "payload",
        concat(lit(f"{location}/"), "path").alias("path"),
    )
    return polls.withColumn(
        "payload", expr("if(poll_id IS NULL, NULL, string(payload))")
    )
