"""Skew-resistant joins to a lookup table of any size, so that a hot key does not overload a single task.

Adaptive query execution alone is not enough. It detects skew by partition size rather than processing cost, and by
default does not split a skewed join if a downstream aggregation can reuse its partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbside.llm.frames import get_shuffle_partitions
from kerbside.scale.joins import BROADCAST_KEYS, look_up

# Salt buckets are hash-partitioned, so each must be much smaller than an average partition to balance the load.
_SALTS_PER_SHARE = 8


@dataclass(frozen=True)
class Crowds:
    """Salt bucket counts for hot keys, by key hash. A key is hot if it has more rows than an average partition.

    There are always fewer hot keys than shuffle partitions, regardless of data size.
    """

    parts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: str, weight_col: str | None = None) -> "Crowds":
        """Detect hot keys by counting rows per ``key``, including null. Sum ``weight_col`` instead if given."""
        size = F.sum(weight_col) if weight_col else F.count("*")
        rows_per_partition = max(
            (df.agg(size).first()[0] or 0) / get_shuffle_partitions(df), 1
        )
        hot_keys = (
            df.groupBy(xxhash64(key))
            .agg(size.alias("size"))
            .where(col("size") > rows_per_partition)
        )
        return cls(
            {
                key_hash: math.ceil(_SALTS_PER_SHARE * count / rows_per_partition)
                for key_hash, count in hot_keys.collect()
            }
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on ``key``, salting hot keys by ``salt_by``, which should vary within each key.

        Lookup rows are replicated for each salt. Salts are hash-based, so task retries are deterministic.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join cannot be split")
        if not self.parts:
            return df.join(lookup_df, key, how)
        key_hash = xxhash64(key)
        salt_counts = expr(
            f"map({', '.join(f'{k}L, {n}' for k, n in self.parts.items())})"
        )
        num_salts = when(key_hash.isin(*self.parts), salt_counts[key_hash]).otherwise(1)
        salted_df = df.withColumn(
            "_part", pmod(xxhash64(salt_by), num_salts).cast("int")
        )
        replicated_df = lookup_df.withColumn(
            "_part", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [key, "_part"], how).drop("_part")


def join_per_group(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], sizing_df: DataFrame
) -> DataFrame:
    """Null-safe left join to ``lookup_df``, which has one small row per combination of ``keys``.

    Lookups of up to ``BROADCAST_KEYS`` rows are broadcast. For larger ones, only the rows for hot keys are broadcast,
    so a skewed group is never shuffled, even if all its rows are duplicates. ``sizing_df`` has the same keys as ``df``
    but is cheaper to compute.
    """
    group_key = struct(*keys).alias("_group")
    keyed_df = df.select("*", group_key)
    lookup_df = lookup_df.select("*", group_key).drop(*keys)
    if lookup_df.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS:
        return keyed_df.join(broadcast(lookup_df), "_group", "left").drop("_group")
    return look_up(keyed_df, lookup_df, "_group", sizing_df.select(group_key)).drop(
        "_group"
    )
