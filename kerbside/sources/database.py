"""JDBC access to reports and summaries, for importing historical data and exporting results."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, timestamp_add, unix_micros
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``properties`` holds ``user``, ``password`` and any other JDBC options."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table in parallel, partitioned by ``id`` range, and cast it to ``schema``."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        bounds_query = f"(SELECT min(id) AS low, max(id) AS high FROM {table}) bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            table,
            "id",
            min_id or 0,
            max_id or 0,
            self.connections,
            properties=properties,
        )
        return from_database_types(df, schema)

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table. Task retries can insert duplicates, so the table should have a unique key."""
        properties = {"numPartitions": str(self.connections), **self.properties}
        to_database_types(df).write.jdbc(self.url, table, "append", properties)


def from_database_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast database rows to ``schema``, interpreting ``TIMESTAMP_NTZ`` columns as UTC."""
    ntz_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, TimestampNTZType)
    ]
    utc_columns = {
        name: concat(col(name).cast("string"), lit("Z")).cast("timestamp")
        for name in ntz_columns
    }
    return df.withColumns(utc_columns).select(*schema.names).to(schema)


def to_database_types(df: DataFrame) -> DataFrame:
    """Convert timestamp columns to ``TIMESTAMP_NTZ`` in UTC."""
    timestamp_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, TimestampType)
    ]
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return df.withColumns(
        {
            name: timestamp_add("MICROSECOND", unix_micros(name), epoch)
            for name in timestamp_columns
        }
    )
