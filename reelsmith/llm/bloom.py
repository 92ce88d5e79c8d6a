"""A blocked Bloom filter, and a join that uses it to avoid shuffling most rows.

All bits for a key are in one 64-bit block, so a probe is a single memory access (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter size is capped. Exceeding
its capacity sends more false positives to the exact join but never changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelsmith.functions.basics import let

MAX_FILTER_BYTES = 32 << 20

_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 5


def _block_index(hashed: Column, n_blocks: int) -> Column:
    return (shiftrightunsigned(hashed, 32) % n_blocks).cast("int")


def _bit_mask(hashed: Column) -> Column:
    mask = lit(0).cast("long")
    for index in range(_BITS_PER_KEY):
        position = shiftrightunsigned(hashed, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return mask


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter probed in the JVM. ``blocks`` holds a single array, sent to every task as a scalar subquery."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> BloomFilter:
        """Build a filter from every row of ``keys``. Only the aggregated blocks are collected to the driver."""
        n_blocks = max(1, min(keys.count() // _KEYS_PER_BLOCK, max_bytes // 8))
        hashed = xxhash64(*keys.columns)
        block_masks = (
            keys.groupBy(_block_index(hashed, n_blocks))
            .agg(bit_or(_bit_mask(hashed)))
            .toDF("block", "bits")
            .toArrow()
        )
        blocks = np.zeros(n_blocks, np.int64)
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(
            keys.sparkSession.createDataFrame(pa.table({"blocks": [blocks]})), n_blocks
        )

    def might_hold(self, *keys: Column) -> Column:
        """Test membership (no false negatives, ~0.5% false positives). Key types must match those used at build time."""
        hashed = xxhash64(*keys)
        unset_bits = bitwise_not(
            self.blocks.scalar()[_block_index(hashed, self.n_blocks)]
        )
        return unset_bits.bitwiseAND(let(hashed, _bit_mask)) == 0


def bloom_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: dict[str, Column],
    output_col: str,
    max_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Left join optimized for rare matches. Adds the matching ``lookup_df`` row as struct ``output_col``, or null.

    ``join_keys`` maps key columns of ``lookup_df``, which should be materialized, to expressions over ``df``.
    Rows rejected by the Bloom filter skip the shuffle, at the cost of scanning ``df`` twice.
    """
    might_match = BloomFilter.of(lookup_df.select(*join_keys), max_bytes).might_hold(
        *join_keys.values()
    )
    right_df = lookup_df.select(struct(*lookup_df.columns).alias(output_col))
    join_conditions = [key == col(output_col)[name] for name, key in join_keys.items()]
    joined_df = df.filter(might_match).join(
        right_df.hint("shuffle_hash"), join_conditions, "left"
    )
    return joined_df.union(
        df.filter(~might_match).withColumn(
            output_col, lit(None).cast(right_df.schema[0].dataType)
        )
    )
