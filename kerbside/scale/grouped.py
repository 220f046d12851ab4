"""Skew-aware ordered windows and exact quantiles over groups of any size.

Spark evaluates both with a whole group in one task, which fails when one feed, line, vehicle or
journey holds a large share of the data. ``SkewAwareGroups`` estimates group sizes first. Groups that
fit in a task use Spark's standard single-shuffle plan. Oversized groups are range-partitioned into
consecutive chunks that are processed in parallel and then combined, with the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)

from kerbside.scale.frames import (
    estimate_size_bytes,
    with_small_file_splits,
    join_null_safe,
    alias_columns,
    union_all,
)
from kerbside.scale.scans import Scan, group_sum, sum_before
from kerbside.scale.scratch import materialise

MAX_GROUP_ROWS_SETTING = "spark.kerbside.maxGroupRows"
TASK_ROWS_SETTING = "spark.kerbside.taskRows"
CHUNK_ID = "_piece"

_DEFAULT_MAX_GROUP_ROWS = 500_000
_DEFAULT_TASK_ROWS = 250_000
# Above this many shuffle partitions, Spark by default buffers each map task's entire output uncompressed.
_MAX_UNBUFFERED_TASKS = 200
_SAMPLED_ROWS_AT_LIMIT = 200
_MAX_LISTED_GROUPS = 2_000
_SMALL_INPUT_BYTES_PER_ROW = 32


class Quantile(NamedTuple):
    """The exact quantile ``p`` of a column's non-null values, interpolated linearly."""

    column: str
    p: float


def median(column: str) -> Quantile:
    """Return a measure for the exact median, which averages the two middle values of an even count."""
    return Quantile(column, 0.5)


Measures = Mapping[str, Column | str | Quantile]


def max_group_rows(spark: SparkSession) -> int:
    """Return the approximate limit on the rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough (16 MB by default) to skip skew detection."""
    return (
        estimate_size_bytes(df)
        <= max_group_rows(df.sparkSession) * _SMALL_INPUT_BYTES_PER_ROW
    )


def find_oversized_groups(df: DataFrame, keys: Sequence[str], limit: int) -> list[int]:
    """Return the ``xxhash64`` key hashes of up to ``limit`` oversized groups, largest first.

    Sizes are estimated from a sample of the key columns that reliably detects groups of twice ``max_group_rows``.
    """
    if fits_in_one_task(df):
        return []
    return [
        row.group
        for row in _estimate_group_sizes(df, keys)
        .where("is_large")
        .orderBy(desc("size"))
        .take(limit)
    ]


def _estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each sampled ``group`` hash with its estimated ``size`` and an ``is_large`` flag."""
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    sampled = df.sample(fraction, seed=0).groupBy(xxhash64(*keys).alias("group"))
    return sampled.agg(
        (count("*") / fraction).alias("size"),
        (count("*") > max_rows * fraction).alias("is_large"),
    )


def build_large_group_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of oversized groups, or ``None`` if there are none.

    If there are too many oversized groups to list, the predicate matches every row.
    """
    return _group_membership_filter(
        keys, find_oversized_groups(df, keys, _MAX_LISTED_GROUPS + 1)
    )


def _group_membership_filter(
    keys: Sequence[str], key_hashes: list[int]
) -> Column | None:
    if not key_hashes:
        return None
    return (
        xxhash64(*keys).isin(key_hashes)
        if len(key_hashes) <= _MAX_LISTED_GROUPS
        else lit(True)
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by ``keys`` for about ``row_count`` rows, rounding partitions up to a multiple of the core count."""
    spark = df.sparkSession
    min_partitions = row_count / int(
        spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
    )
    if min_partitions <= 1:
        return df.repartition(*keys)
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(min_partitions / num_cores)
    return (
        with_small_file_splits(df) if num_partitions > _MAX_UNBUFFERED_TASKS else df
    ).repartition(num_partitions, *keys)


def split_into_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` into evenly sized, consecutive chunks, numbered in the ``CHUNK_ID`` column.

    Range boundaries are sampled, so the result is materialised to give every reader the same chunks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialise(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            CHUNK_ID, spark_partition_id()
        )
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, split into ``small`` groups that fit in a task and ``large`` groups that don't."""

    keys: list[str]
    small: list[DataFrame]
    large: list[DataFrame]

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *,
        costly: bool = False,
        sized_like: DataFrame | None = None,
    ) -> SkewAwareGroups:
        """Estimate the group sizes of ``df`` and isolate the oversized groups.

        Estimating takes an extra scan of ``df``. Set ``costly`` to materialise an expensive input first,
        or pass a cheaper DataFrame whose groups are at least as large as ``sized_like`` to sample instead.
        """
        if costly and not fits_in_one_task(df):
            df = materialise(df)
        return cls.divide(
            df,
            keys,
            build_large_group_filter(df if sized_like is None else sized_like, keys),
        )

    @classmethod
    def dealt(cls, df: DataFrame, keys: Sequence[str]) -> SkewAwareGroups:
        """Like ``by``, but also repartition the small groups so that partition size does not grow with the input.

        By default Spark caps partitions at ``spark.sql.shuffle.partitions`` and coalesces them by compressed size,
        which is a poor predictor of sort memory. The sample that detects large groups also estimates the row count
        of the small ones.
        """
        group_sizes = {}
        if not fits_in_one_task(df):
            # Sum the sizes of all small groups under a null key.
            sizes_df = (
                _estimate_group_sizes(df, keys)
                .groupBy(expr("if(is_large, `group`, NULL)").alias("name"))
                .sum("size")
            )
            group_sizes = dict(
                sizes_df.orderBy(asc_nulls_first("name")).take(_MAX_LISTED_GROUPS + 2)
            )
        small_row_count = group_sizes.pop(None, 0)
        groups = cls.divide(df, keys, _group_membership_filter(keys, list(group_sizes)))
        return cls(
            groups.keys,
            [
                _repartition_by_row_count(small_df, keys, small_row_count)
                for small_df in groups.small
            ],
            groups.large,
        )

    @classmethod
    def divide(
        cls, df: DataFrame, keys: Sequence[str], is_large: Column | None
    ) -> SkewAwareGroups:
        """Split ``df`` into small and large groups using a predicate from ``build_large_group_filter``."""
        if is_large is None:
            return cls(list(keys), [df], [])
        return cls(list(keys), [df.where(~is_large)], [df.where(is_large)])

    @classmethod
    def as_one(cls, df: DataFrame, *, costly: bool = False) -> SkewAwareGroups:
        """Treat all of ``df`` as a single group, which is chunked like any other if it is oversized."""
        # Spark would constant-fold a plain literal key and then warn about an unpartitioned window.
        return cls.by(
            df.withColumn("_everything", explode(array(lit(0)))),
            ["_everything"],
            costly=costly,
        )

    @property
    def rows(self) -> DataFrame:
        """The union of all groups as one DataFrame."""
        return union_all(self.small + self.large)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewAwareGroups:
        """Apply a row-wise transformation that preserves the key columns."""
        return SkewAwareGroups(
            self.keys, [func(df) for df in self.small], [func(df) for df in self.large]
        )

    def where(self, condition: Column | str) -> SkewAwareGroups:
        """Filter rows by ``condition``."""
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column | str) -> SkewAwareGroups:
        """Add columns computed from row-wise expressions."""
        return self.transform(lambda df: df.select("*", *alias_columns(columns)))

    def scan(self, order_by: Sequence[str], **scans: Scan) -> SkewAwareGroups:
        """Add window columns. ``order_by`` must have no ties within a group."""
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        columns = {name: scan.over(scan.value, window) for name, scan in scans.items()}
        return SkewAwareGroups(
            self.keys,
            [df.withColumns(columns) for df in self.small],
            [_scan_in_chunks(df, self.keys, order_by, scans) for df in self.large],
        )

    def aggregate(self, **measures: Column | str | Quantile) -> DataFrame:
        """Return one row per group with its keys and ``measures`` (aggregate expressions or exact quantiles)."""
        return union_all(
            [_aggregate_small_groups(df, self.keys, measures) for df in self.small]
            + [_aggregate_large_groups(df, self.keys, measures) for df in self.large]
        )


def with_global_scans(
    df: DataFrame, order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add window columns computed over all of ``df`` as a single ordered group."""
    return (
        SkewAwareGroups.as_one(df, costly=True)
        .scan(order_by, **scans)
        .rows.select(*df.columns, *scans)
    )


def _scan_in_chunks(
    df: DataFrame, keys: list[str], order_by: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    chunks = split_into_chunks(df, [*keys, *order_by])
    chunk_window = Window.partitionBy(*keys, CHUNK_ID).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(CHUNK_ID)
    summaries = chunks.groupBy(*keys, CHUNK_ID).agg(
        *[
            scan.summarise(scan.value, struct(*order_by)).alias(name)
            for name, scan in scans.items()
        ]
    )
    carry_over = summaries.select(
        *keys,
        CHUNK_ID,
        struct(
            *[
                scan.over(col(name), group_window).alias(name)
                for name, scan in scans.items()
            ]
        ).alias("_carried"),
    )
    chunk_results = chunks.withColumns(
        {name: scan.over(scan.value, chunk_window) for name, scan in scans.items()}
    )
    combined = {
        name: scan.combine(col(name), col("_carried")[name])
        for name, scan in scans.items()
    }
    return (
        join_null_safe(chunk_results, carry_over, [*keys, CHUNK_ID])
        .withColumns(combined)
        .drop(CHUNK_ID, "_carried")
    )


def _split_measures(
    measures: Measures,
) -> tuple[dict[str, Column | str], dict[str, Quantile], list[str]]:
    """Return the aggregate expressions, the quantiles, and the distinct columns that the quantiles read."""
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    agg_exprs = {
        name: measure for name, measure in measures.items() if name not in quantiles
    }
    return (
        agg_exprs,
        quantiles,
        sorted({quantile.column for quantile in quantiles.values()}),
    )


def _interpolate(rank: str, low: str, high: str) -> str:
    return f"if({low} = {high}, {low}, (ceil({rank}) - {rank}) * {low} + ({rank} - floor({rank})) * {high})"


def _aggregate_small_groups(
    df: DataFrame, keys: list[str], measures: Measures
) -> DataFrame:
    """Aggregate, reading quantiles from sorted arrays, which are far cheaper than ``percentile``'s per-group hash maps."""
    agg_exprs, quantiles, columns = _split_measures(measures)
    sorted_arrays = {
        f"_sorted_{column}": f"sort_array(collect_list(double({column})))"
        for column in columns
    }
    output_exprs = {name: name for name in measures}
    for name, (column, p) in quantiles.items():
        array_col = f"_sorted_{column}"
        rank = f"({p}D * (size({array_col}) - 1))"
        output_exprs[name] = _interpolate(
            rank,
            f"get({array_col}, int(floor({rank})))",
            f"get({array_col}, int(ceil({rank})))",
        )
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(agg_exprs | sorted_arrays))
        .select(*keys, *alias_columns(output_exprs))
    )


def _aggregate_large_groups(
    df: DataFrame, keys: list[str], measures: Measures
) -> DataFrame:
    """Aggregate, deriving quantiles from cumulative counts of distinct values computed across chunks."""
    agg_exprs, quantiles, columns = _split_measures(measures)
    if not quantiles:
        return df.groupBy(*keys).agg(*alias_columns(agg_exprs))
    values = posexplode(array(*[col(column).cast("double") for column in columns]))
    unpivoted = df.select(*keys, values.alias("_column", "_value")).where(
        "_value IS NOT NULL"
    )
    value_counts = unpivoted.groupBy(*keys, "_column", "_value").agg(
        count("*").alias("_count")
    )
    rank_scans = {"_below": sum_before("_count"), "_size": group_sum("_count")}
    ranked = _scan_in_chunks(value_counts, [*keys, "_column"], ["_value"], rank_scans)

    quantile_exprs = {}
    for name, (column, p) in quantiles.items():
        column_filter = f"_column = {columns.index(column)}"
        rank = f"{p}D * (_size - 1)"
        low, high = (
            f"max(_value) FILTER (WHERE {column_filter} AND _below <= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        quantile_exprs[name] = _interpolate(
            f"max({rank}) FILTER (WHERE {column_filter})", low, high
        )
    quantiles_df = ranked.groupBy(*keys).agg(*alias_columns(quantile_exprs))
    aggregates_df = (
        df.groupBy(*keys).agg(*alias_columns(agg_exprs))
        if agg_exprs
        else df.select(*keys).distinct()
    )
    return join_null_safe(aggregates_df, quantiles_df, keys, "left").select(
        *keys, *measures
    )
