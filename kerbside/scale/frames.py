"""Common DataFrame helpers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

_SMALL_BATCH_BYTES = 2 << 20
_SMALL_SPLIT_BYTES = 32 << 20
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 32 << 10


def as_column(expression: Column | str) -> Column:
    """Parse a SQL expression into a Column, or return an existing Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def alias_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Alias each Column or SQL expression with its key in the mapping."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics. Key columns come from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def observe_metrics(
    rows: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed DataFrame and a callable that fetches ``aggregates`` without running another job.

    The metrics are available only after the DataFrame has been written.
    """
    observation = Observation()
    return (
        rows.observe(observation, *alias_columns(aggregates)),
        lambda: observation.get,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` in bytes from file sizes and plan statistics, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_small_arrow_batches(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python workers to about 2 MB (default 64 MB) and return ``rows``.

    Spark reads the limit at execution time, so it stays set for the session. An existing setting is not overridden.
    """
    return _with_size_limit(rows, BATCH_BYTES_SETTING, _SMALL_BATCH_BYTES)


def with_small_file_splits(rows: DataFrame) -> DataFrame:
    """Limit file splits to 32 MB (default 128 MB) and return ``rows``.

    As in ``with_small_arrow_batches``, the limit is session-wide and does not override an existing setting.
    """
    return _with_size_limit(rows, SPLIT_BYTES_SETTING, _SMALL_SPLIT_BYTES)


def _with_size_limit(rows: DataFrame, conf_key: str, max_bytes: int) -> DataFrame:
    conf = rows.sparkSession.conf
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, str(max_bytes))
    return rows


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input to increase parallelism for expensive per-row processing.

    Larger inputs already have enough file splits and are not shuffled.
    """
    if rows.isStreaming:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )
