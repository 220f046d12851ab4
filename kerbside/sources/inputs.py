"""Batch and streaming readers for polls, reports and summaries, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.sources.files import Storage
from kerbside.sources.folders import is_reachable
from kerbside.sources.landing import (
    read_poll_files,
    stream_poll_files,
    sweep_poll_files,
)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with the given schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files that arrive in a folder."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    if Storage(spark, path).is_file(path):
        # The file stream source requires a folder or a glob, so pass a single file as a glob.
        path = f"{parent}{separator}{{{name}}}"
    return stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that accepts files of any age."""
    # By default Spark ignores files a week older than the newest, but data can arrive later than that.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_poll_table(spark: SparkSession, path: str, log_folder: str) -> DataFrame:
    """Stream the polls currently in a read-only table of ``.parquet`` files. Call again to pick up newer files.

    Executors list the table and register new files in a log in ``log_folder``, which the stream reads. A corrupt file
    fails the stream. Falls back to Spark's file stream source for a single file, which needs no listing, and for a
    table that only the JVM can access.
    """
    urls = [Storage(spark, folder).url(folder) for folder in (path, log_folder)]
    if Storage(spark, path).is_file(path) or not all(map(is_reachable, urls)):
        return stream_parquet(spark, path, schemas.POLL)
    sweep_poll_files(spark, path, log_folder=log_folder)
    poll_id = expr(
        "coalesce(poll_id, raise_error(concat(path, ' is not a sound file of polls')))"
    )
    return (
        stream_poll_files(spark, path, log_folder=log_folder)
        .withColumn("poll_id", poll_id)
        .drop("path")
    )


@dataclass(frozen=True)
class Inputs:
    """The four input tables in a folder, each stored as a file or folder named ``<name>.parquet``.

    If ``log_folder`` is set, streaming reads of the poll table use ``stream_poll_table``.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False
    log_folder: str | None = None

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    @property
    def polls(self) -> DataFrame:
        """``feed_polls``: one row per feed fetch. If the table is missing, reads the landing folder of that name."""
        landing_folder = f"{self.folder}/feed_polls"
        storage = Storage(self.spark, self.folder)
        if storage.exists(self.path("feed_polls")) or not storage.exists(
            landing_folder
        ):
            if self.streaming and self.log_folder:
                return stream_poll_table(
                    self.spark, self.path("feed_polls"), self.log_folder
                )
            return self._open("feed_polls", schemas.POLL)
        polls_df = (stream_poll_files if self.streaming else read_poll_files)(
            self.spark, landing_folder
        )
        return polls_df.where("poll_id IS NOT NULL")

    @property
    def locations(self) -> DataFrame:
        """``bus_location``: one row per stored position report."""
        return self._open("bus_location", schemas.LOCATION)

    @property
    def late_locations(self) -> DataFrame:
        """``late_location``: late-arriving reports, delivered at least once."""
        return self._open("late_location", schemas.LOCATION)

    @property
    def summaries(self) -> DataFrame:
        """``journey_summary``: one row per summarised journey."""
        return self._open("journey_summary", schemas.STORED_SUMMARY)

    def _open(self, table_name: str, schema: StructType) -> DataFrame:
        return (stream_parquet if self.streaming else read_parquet)(
            self.spark, self.path(table_name), schema
        )
