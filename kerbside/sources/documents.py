"""Publish JSON documents under fixed file names for web front ends.

Executors write each document to a staging folder, and a rename then replaces the previous version,
so readers see either the old or the new document, never a partial write.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kerbside.sources.files import Storage
from kerbside.sources.gzip_blocks import write_gzip

SNAPSHOT_NAME = "snapshot.json"

_CONCURRENT_RENAMES = 8


def check_file_name(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is a plain file name that Spark does not treat as hidden."""
    if not name or "/" in name or name[0] in "._":
        raise ValueError(f"{name!r} is not a usable file name")


def publish_lines(lines_df: DataFrame, folder: str, name: str) -> None:
    """Publish sorted text rows, preserving order, as the gzip file ``<folder>/<name>``, readable by ``read_gzip``."""
    check_file_name(name)
    storage = Storage(lines_df.sparkSession, folder)
    with storage.temporary_folder(f"{folder}/_staging") as staging:
        storage.move(write_gzip(lines_df, staging), f"{folder}/{name}", replace=True)


def publish_per_feed(
    documents_df: DataFrame, folder: str, name: str, gzipped: bool = False
) -> None:
    """Publish one ``document`` per feed as ``<folder>/feed=<code>/<name>``. Feeds not in the input are unchanged."""
    check_file_name(name)
    storage = Storage(documents_df.sparkSession, folder)
    with storage.temporary_folder(f"{folder}/_staging") as staging:
        # Cost depends on file count rather than data size, so Spark must not coalesce these partitions.
        repartitioned_df = documents_df.repartition(
            documents_df.sparkSession.sparkContext.defaultParallelism, "feed"
        )
        writer = (
            repartitioned_df.select("feed", "document")
            .write.mode("append")
            .partitionBy("feed")
        )
        writer.text(staging, compression="gzip" if gzipped else "none")
        with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
            futures = [
                pool.submit(
                    _promote,
                    storage,
                    f"{staging}/{feed_folder}",
                    f"{folder}/{feed_folder}/{name}",
                )
                for feed_folder in _feed_folders(storage, staging)
            ]
        for future in futures:
            future.result()


def _feed_folders(storage: Storage, folder: str) -> list[str]:
    return [name for name in storage.names(folder) if name.startswith("feed=")]


def _promote(storage: Storage, staged: str, target: str) -> None:
    (part_file,) = (name for name in storage.names(staged) if name.startswith("part-"))
    storage.move(f"{staged}/{part_file}", target, replace=True)


def read_per_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the uncompressed files written by ``publish_per_feed`` into ``feed`` and ``document`` columns."""
    if not _feed_folders(Storage(spark, folder), folder):
        return spark.createDataFrame([], "feed STRING, document STRING")
    files_df = spark.read.schema("value STRING, feed STRING").text(
        folder, wholetext=True, pathGlobFilter=name
    )
    # Partition paths do not distinguish empty strings from nulls, and feed codes are never null.
    return files_df.select(
        coalesce("feed", lit("")).alias("feed"), col("value").alias("document")
    )
