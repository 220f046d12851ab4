"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), built by Spark and probed in Arrow batches."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    bit_or,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kerbside.llm.words import mix64

# Each block is one cache line of eight 64-bit lanes. A key sets one bit per lane.
_LANES = [f"lane_{lane}" for lane in range(8)]
_BLOCK_BYTES = 8 * len(_LANES)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set with false positives but no false negatives. Each lookup reads one block of ``bits``."""

    bits: np.ndarray

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: float = 12, max_bytes: int = 32 << 20
    ) -> "BlockedBloomFilter":
        """Build a filter from column ``key``. At the ``max_bytes`` cap, more keys raise the false positive rate."""
        return cls.of_hashes(keys.select(xxhash64("key")), bits_per_key, max_bytes)

    @classmethod
    def of_hashes(
        cls, hashes: DataFrame, bits_per_key: float = 12, max_bytes: int = 32 << 20
    ) -> "BlockedBloomFilter":
        """Build a filter from a single column of 64-bit hashes. See ``of`` for sizing."""
        num_blocks = max(
            1,
            math.ceil(min(hashes.count() * bits_per_key / 8, max_bytes) / _BLOCK_BYTES),
        )

        def compute_block_masks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids, masks = _locate_bits(batch.column(0).to_numpy(), num_blocks)
                yield pa.record_batch(
                    [block_ids, *masks.view(np.int64).T.copy()], ["block", *_LANES]
                )

        schema = ", ".join(f"{name} long" for name in ["block", *_LANES])
        block_masks = hashes.mapInArrow(compute_block_masks, schema)
        merged = (
            block_masks.groupBy("block")
            .agg(*[bit_or(lane).alias(lane) for lane in _LANES])
            .toArrow()
        )
        bits = np.zeros((num_blocks, len(_LANES)), np.int64)
        bits[merged["block"].to_numpy()] = np.column_stack(
            [merged[lane].to_numpy() for lane in _LANES]
        )
        return cls(bits.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that the filter might contain."""
        block_ids, masks = _locate_bits(hashes, len(self.bits))
        return (self.bits[block_ids] & masks == masks).all(axis=1)

    def possible(self, keys: Column) -> Column:
        """Filter an array column to the keys that might be in the set, with no false negatives."""

        def probe(hashes: pa.Array) -> pa.Array:
            offsets = hashes.offsets.to_numpy()
            return pa.ListArray.from_arrays(
                offsets - offsets[0], self.may_hold(hashes.flatten().to_numpy())
            )

        hit_mask = arrow_udf(probe, "array<boolean>")(
            transform(keys, lambda key: xxhash64(key))
        )
        return array_compact(
            zip_with(keys, hit_mask, lambda key, is_hit: when(is_hit, key))
        )


def _locate_bits(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and per-lane bit masks for each hash."""
    values = hashes.view(np.uint64)
    positions = (
        mix64(values)[:, None] >> 6 * np.arange(len(_LANES), dtype=np.uint64) & 63
    )
    return (values % num_blocks).view(np.int64), 1 << positions
