"""Skew-aware equi-joins that broadcast or salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.scale.frames import alias_columns
from kerbside.scale.grouped import (
    fits_in_one_task,
    max_group_rows,
    find_oversized_groups,
)
from kerbside.scale.scratch import materialise

BLOCK_ROWS = 2_000
PAIRS_PER_SALT_BUCKET = 10_000
HOT_OWNER_ROWS = 50
BROADCAST_KEYS = 2_000


@dataclass(frozen=True)
class CommonKeys:
    """The ``hashes`` of hot keys: values of ``keys`` with more rows than one task should process.

    Only the ``BROADCAST_KEYS`` largest are listed, so a hot key left out has at most ``1 / BROADCAST_KEYS`` of the rows.
    """

    keys: list[str]
    hashes: list[int]

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str]) -> "CommonKeys":
        """Detect hot keys by sampling ``rows``, which takes an extra scan."""
        return cls(list(keys), find_oversized_groups(rows, keys, BROADCAST_KEYS))

    @classmethod
    def counted(cls, groups: DataFrame, keys: Sequence[str], size: str) -> "CommonKeys":
        """Detect hot keys from ``groups``, which has one row per group with its row count in the column ``size``."""
        oversized = groups.where(
            col(size) > max_group_rows(groups.sparkSession)
        ).orderBy(desc(size))
        return cls(
            list(keys),
            [row[0] for row in oversized.select(xxhash64(*keys)).take(BROADCAST_KEYS)],
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join ``rows`` to a ``lookup`` table of any size with at most one narrow row per key.

        Hot keys use a broadcast join, which unlike salting also works when rows are identical. All other keys
        use a shuffle join. Both inputs are scanned once for each of the two joins.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join cannot be split")
        if not self.hashes:
            return rows.join(lookup, self.keys, how)
        # Cast the keys first, because equal values of different numeric types hash differently.
        is_hot_key = xxhash64(
            *[col(key).try_cast(rows.schema[key].dataType) for key in self.keys]
        ).isin(self.hashes)
        broadcast_joined = rows.where(is_hot_key).join(
            broadcast(lookup.where(is_hot_key)), self.keys, how
        )
        return (
            rows.where(~is_hot_key).join(lookup, self.keys, how).union(broadcast_joined)
        )


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Left join using ``CommonKeys.join``. ``sized_like`` is a cheaper input to sample, with keys at least as frequent."""
    hot_keys = CommonKeys.sampled(
        rows if sized_like is None else sized_like,
        [keys] if isinstance(keys, str) else keys,
    )
    return hot_keys.join(
        rows, materialise(lookup) if hot_keys.hashes else lookup, "left"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **measures: Column | str
) -> DataFrame:
    """Add small per-group aggregates to each row. Rows with a null key are dropped.

    Unlike a window or a plain join to the aggregates, this never shuffles an oversized group into one task.
    """
    groups = rows.groupBy(*keys).agg(*alias_columns(measures | {"_rows": "count(*)"}))
    if fits_in_one_task(rows):
        return rows.join(groups.drop("_rows"), list(keys))
    groups = materialise(groups)
    return CommonKeys.counted(groups, keys, "_rows").join(rows, groups.drop("_rows"))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join, spreading a hot key's ``left`` rows over salt buckets by a hash of the ``salt_by`` column.

    Adaptive query execution splits a skewed join by input size, which underestimates the work of a
    many-to-many join. Only keys that need several buckets have their ``right`` rows replicated.
    """
    hot_keys = _find_hot_keys(BLOCK_ROWS, left, list(keys))
    return _join_with_salt(
        left,
        right,
        list(keys),
        salt_by,
        hot_keys.selectExpr(*keys, f"ceil(_rows / {BLOCK_ROWS})"),
    )


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Like ``salted_join``, but salt each key by its output row count. This takes an extra scan of both inputs."""
    keys = list(keys)
    left_counts, right_counts = (
        rows.groupBy(*keys).agg(count("*").alias(name))
        for rows, name in ((left, "m"), (right, "n"))
    )
    # Once all tasks are evenly loaded, more buckets would only replicate the right side further.
    max_buckets = 32 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_count_expr = f"least(m, {max_buckets}, ceil(double(m) * n / {PAIRS_PER_SALT_BUCKET})) AS blocks"
    bucket_counts = left_counts.join(right_counts, keys).selectExpr(
        *keys, bucket_count_expr
    )
    return _join_with_salt(
        left, right, keys, salt_by, materialise(bucket_counts.where("blocks > 1"))
    )


def _join_with_salt(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_by: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Run a salted inner join. ``hot_keys`` holds the keys to salt, each with its number of buckets."""
    hot_key_count = len(hot_keys.select(lit(0)).take(BROADCAST_KEYS + 1))
    if not hot_key_count:
        return left.join(right, keys)
    hot_keys, num_buckets = hot_keys.toDF(*keys, "_blocks"), coalesce("_blocks", lit(1))

    def with_bucket_count(rows: DataFrame) -> DataFrame:
        # A plain shuffle join to fetch the bucket count would itself be skewed, as the keys are not salted yet.
        return (
            look_up(rows, hot_keys, keys)
            if hot_key_count > BROADCAST_KEYS
            else rows.join(broadcast(hot_keys), keys, "left")
        )

    salted_left = with_bucket_count(left).withColumn(
        "_block", pmod(xxhash64(salt_by), num_buckets)
    )
    replicated_right = with_bucket_count(right).withColumn(
        "_block", explode(sequence(lit(0), num_buckets - 1))
    )
    # An explicit partition count stops Spark from coalescing the buckets, which are small in bytes.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_left = salted_left.drop("_blocks").repartition(
        num_partitions, *keys, "_block"
    )
    # Force a sort-merge join, or Spark might broadcast the repartitioned side and lose its even distribution.
    return repartitioned_left.join(
        replicated_right.drop("_blocks").hint("merge"), [*keys, "_block"]
    ).drop("_block")


def join_different_owners(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Like ``salted_join``, but keep only pairs whose ``owner`` values differ, and drop the ``owner`` columns.

    An owner with many rows for one key is joined separately, with its own ``right`` rows filtered out
    beforehand. This avoids generating a large number of same-owner pairs only to discard them.
    """
    keys, owner_keys = list(keys), [*keys, "owner"]
    right = right.withColumnRenamed("owner", "_visitor")
    if _find_hot_keys(HOT_OWNER_ROWS, left, keys).isEmpty():
        pairs = left.join(right, keys)
    else:
        hot_owners = _find_hot_keys(HOT_OWNER_ROWS, left, owner_keys).drop("_rows")
        other_owner_rows = right.join(hot_owners, keys).where("_visitor != owner")
        hot_owner_pairs = salted_join(
            left.join(hot_owners, owner_keys, "left_semi"),
            other_owner_rows,
            owner_keys,
            salt_by,
        )
        pairs = salted_join(
            left.join(hot_owners, owner_keys, "left_anti"), right, keys, salt_by
        ).unionByName(hot_owner_pairs)
    return pairs.where("_visitor != owner").drop("owner", "_visitor")


def _find_hot_keys(threshold: int, rows: DataFrame, keys: list[str]) -> DataFrame:
    return materialise(
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .where(col("_rows") > threshold)
    )
