"""Temporary tables in the scratch directory, for queries that must not modify their inputs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.scale.scratch import scratch_path
from kerbside.sources.tables import Layout, Table


def create_empty_table(spark: SparkSession, layout: Layout) -> Table:
    """Create an empty scratch table with the given layout."""
    return Table(spark, scratch_path(spark, "table"), layout)


def create_table_from(df: DataFrame, layout: Layout) -> Table:
    """Create a scratch table populated from ``df``."""
    table = create_empty_table(df.sparkSession, layout)
    table.append(df)
    return table
