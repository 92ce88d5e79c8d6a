"""Skew-tolerant equi-joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle. A side just aggregated by the join key does not, which would leave a hot key in one
task. A null-safe comparison partitions by a derived key, keeping both sides splittable. Jobs that
join the same large table repeatedly salt it once with :class:`SaltedKey` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelsmith.functions.basics import all_of, literal_map, named
from reelsmith.operators.columns import rename_columns, require_columns
from reelsmith.operators.sketches import find_frequent_values

SALT_COL = "_salt"

# Approximate cap on the number of hot keys, since they are embedded in the query plan.
_MAX_SALT_BUCKETS = 1_000

# Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance the load.
_PARTS_PER_PARTITION = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        named(key).eqNullSafe(named(alias)) for key, alias in key_aliases.items()
    )
    return left.join(rename_columns(right, key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    match_nulls: bool = True,
) -> DataFrame:
    """Inner join on ``on``, adding each side's suffix to overlapping non-key column names."""
    require_columns(left, [on], "the left side of the join")
    require_columns(right, [on], "the right side of the join")
    shared_cols = {col.lower() for col in left.columns} & {
        col.lower() for col in right.columns
    }
    left, right = (
        rename_columns(
            side,
            {
                col: col + suffix
                for col in side.columns
                if col != on and col.lower() in shared_cols
            },
        )
        for side, suffix in zip((left, right), suffixes, strict=True)
    )
    if not match_nulls:
        left, right = (side.filter(named(on).isNotNull()) for side in (left, right))
    return join_null_safe(left, right, [on])


def left_join_lookup(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str | None = None
) -> DataFrame:
    """Left join the non-key columns of ``right`` onto ``left``. Null keys never match."""
    right_on = right_on or left_on
    lookup_df = rename_columns(
        right.filter(named(right_on).isNotNull()), {right_on: left_on}
    )
    return join_null_safe(left, lookup_df, [left_on], "left")


@dataclass(frozen=True)
class SaltedKey:
    """A join key salted to distribute its hot values across multiple partitions.

    Apply :meth:`spread` to the side with many rows per key and :meth:`replicate` to the side with
    one row per key, then join on :attr:`columns`.
    """

    key: str
    parts: dict[Any, int]

    @classmethod
    def measure(cls, df: DataFrame, key: str, n_partitions: int) -> SaltedKey:
        """Detect hot keys that would overload one of ``n_partitions`` and allocate their salt buckets, in one pass."""
        hot_keys = find_frequent_values(
            df, key, min_share=1 / min(2 * n_partitions, _MAX_SALT_BUCKETS)
        ).collect()
        n_buckets = _PARTS_PER_PARTITION * n_partitions
        return cls(
            key,
            {
                row[key]: 1 + n_buckets * row.approx_count // row.n_total
                for row in hot_keys
            },
        )

    @property
    def columns(self) -> list[str]:
        return [self.key, SALT_COL] if self.parts else [self.key]

    def _n_parts(self) -> Column:
        return coalesce(literal_map(self.parts)[named(self.key)], lit(1))

    def spread(self, df: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets.

        The salt hashes the row's content and partition ID, so duplicate rows also spread out and retries are deterministic.
        """
        row_hash = xxhash64(spark_partition_id(), *map(named, df.columns))
        return (
            df.withColumn(SALT_COL, pmod(row_hash, self._n_parts()).cast("int"))
            if self.parts
            else df
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt bucket."""
        return (
            df.withColumn(SALT_COL, explode(sequence(lit(0), self._n_parts() - 1)))
            if self.parts
            else df
        )
