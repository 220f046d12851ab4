"""Base class for streaming jobs that incrementally maintain a result table."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.sources.tables import LOCATIONS, MicroBatch, BucketedLayout, Table
from kerbside.streaming.runner import start_stream


@dataclass(frozen=True)
class LiveTable(ABC):
    """A table in ``<folder>/result`` maintained from a stream, with its checkpoint and state tables alongside.

    Reports can arrive days late and must not be dropped, so these jobs use no watermark, and Spark's state store
    would grow without bound. State is kept in tables instead, partitioned by hour and split into ``buckets`` by line
    or vehicle. Each batch reads and rewrites only the affected partitions (the ``cell`` column). Choose ``buckets``
    so that a partition is a few megabytes; it cannot be changed later.
    """

    folder: str
    buckets: int = field(default=2, kw_only=True)

    def start(
        self, source: DataFrame | Table, pause_seconds: float | None = None
    ) -> StreamingQuery:
        """Start consuming a stream, or the reports appended to a location table, resuming from the checkpoint.

        If ``pause_seconds`` is ``None``, stop once caught up. Other tables are rejected because their rows can be
        updated, and an updated row would be counted once per version.
        """
        if isinstance(source, Table) and source.layout != LOCATIONS:
            raise ValueError(
                f"{source.path} is not a location table, and its rows can be revised"
            )

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            batch_df = (
                source.arrivals(batch_df, batch)
                if isinstance(source, Table)
                else batch_df
            )
            self.update(batch_df, self.result(batch_df.sparkSession), batch)

        return start_stream(
            source.commits() if isinstance(source, Table) else source,
            self.folder,
            process_batch,
            pause_seconds,
        )

    def catch_up(self, source: DataFrame | Table) -> DataFrame:
        """Process all available data and return the result."""
        self.start(source).awaitTermination()
        return self.read(
            source.spark if isinstance(source, Table) else source.sparkSession
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the result as of the last completed batch."""
        return self.result(spark).read().drop("cell")

    @abstractmethod
    def result(self, spark: SparkSession) -> Table:
        """Return the result table."""

    @abstractmethod
    def update(self, batch_df: DataFrame, result: Table, batch: MicroBatch) -> None:
        """Apply a micro-batch. It may be replayed on restart, so every write must pass ``batch`` to be idempotent."""

    def _table(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        time_column: str | None,
        bucket_key: str,
    ) -> Table:
        return Table(
            spark,
            f"{self.folder}/{name}",
            BucketedLayout(schema, time_column, key=bucket_key, buckets=self.buckets),
        )
