"""Row indexes, running totals, slices and samples that avoid a single-partition sort.

Indexes and totals are computed in two phases. The data is range-partitioned and processed per
partition, then offset using one subtotal per partition. Range boundaries come from random
sampling, so the partitioned data is materialized before anything depends on them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.partitions import limit_fan_in
from reelsmith.scratch import materialize

# Slices ending at or before this index use a top-k query; deeper slices index the whole DataFrame.
SHALLOW_SLICE_END = 10_000

_OFFSET_COL = "_carry"
_GLOBAL_GROUP_COL = "_one_group"
_ORIGIN_COL = "_origin"
_POSITION_COL = "_position"
_RANGE_COL = "_range"

# The low 33 bits of monotonically_increasing_id() hold the row index within the partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str = "index"
) -> DataFrame:
    """Prepend a gapless, 0-based row index column. Tied rows get consecutive indexes."""
    # Break ties by source partition ID so large runs of equal rows still spread across partitions.
    partitioned_df = df.withColumn(
        _ORIGIN_COL, spark_partition_id()
    ).repartitionByRange(*order_by, _ORIGIN_COL)
    return number_sorted_rows(
        partitioned_df.sortWithinPartitions(*order_by).select(*map(named, df.columns)),
        index_col,
    )


def number_sorted_rows(df: DataFrame, index_col: str, dense: bool = False) -> DataFrame:
    """Like :func:`with_row_index`, but skips the shuffle. ``df`` must be range-partitioned and sorted within partitions."""
    indexed_df = materialize(
        df.select(
            spark_partition_id().alias(_RANGE_COL),
            monotonically_increasing_id()
            .bitwiseAND(_ROW_IN_PARTITION_MASK)
            .alias(_POSITION_COL),
            *map(named, df.columns),
        ),
        "ranges",
        dense=dense,
    )
    # Only one row count per partition is collected to the driver.
    partition_sizes = dict(indexed_df.groupBy(_RANGE_COL).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = lit(list(offsets))[F.col(_RANGE_COL)]
    return indexed_df.select(
        (offset + F.col(_POSITION_COL)).alias(index_col), *map(named, df.columns)
    )


def _exclusive_prefix_sum(
    weight: Column | str,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight).over(window), lit(0))


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each entry in ``weights`` with its sum over the preceding rows of the group.

    ``order_by`` must be unique within each group. Groups can be arbitrarily large.
    """
    keys = list(group_by) or [_GLOBAL_GROUP_COL]
    group_cols = [named(key) for key in keys]
    partitioned_df = df.repartitionByRange(*map(named, group_by), *order_by)
    helper_cols = {_RANGE_COL: spark_partition_id(), _GLOBAL_GROUP_COL: lit(0)}
    staged_df = materialize(
        partitioned_df.withColumns({**helper_cols, **weights}), "ranges"
    )
    local_sums_df = staged_df.withColumns(
        {
            name: _exclusive_prefix_sum(name, [_RANGE_COL, *group_cols], order_by)
            for name in weights
        }
    )

    subtotals_df = staged_df.groupBy(_RANGE_COL, *group_cols).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    preceding_sums = struct(
        *(
            _exclusive_prefix_sum(name, group_cols, [_RANGE_COL]).alias(name)
            for name in weights
        )
    )
    needs_offset = _exclusive_prefix_sum(lit(1), group_cols, [_RANGE_COL]) > 0
    offsets_df = subtotals_df.select(
        _RANGE_COL, *group_cols, when(needs_offset, preceding_sums).alias(_OFFSET_COL)
    )
    # Only a partition's first group can continue from an earlier one, so at most one offset per partition is broadcast.
    joined_df = join_null_safe(
        local_sums_df,
        broadcast(offsets_df.dropna(subset=_OFFSET_COL)),
        [_RANGE_COL, *keys],
        "left",
    )
    totals = [
        (F.col(name) + coalesce(F.col(_OFFSET_COL)[name], lit(0))).alias(name)
        for name in weights
    ]
    return joined_df.select(*map(named, df.columns), *totals)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, in ascending order."""
    return df.orderBy(*map(named, order_by)).limit(n)


def last_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return (
        df.orderBy(*(named(col).desc() for col in order_by))
        .limit(n)
        .orderBy(*map(named, order_by))
    )


def slice_rows(
    df: DataFrame, start: int, stop: int, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows with a 0-based index in ``[start, stop)`` when sorted by ``order_by``."""
    if not 0 <= start <= stop:
        raise ValueError(f"not a slice: {start} to {stop}")
    if stop <= SHALLOW_SLICE_END:
        return first_rows(limit_fan_in(df), stop, order_by).offset(start)
    indexed_df = with_row_index(df, [named(col) for col in order_by], _POSITION_COL)
    return (
        indexed_df.filter(F.col(_POSITION_COL).between(start, stop - 1))
        .orderBy(_POSITION_COL)
        .drop(_POSITION_COL)
    )


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    The sample depends only on ``seed`` and the unique ``key``, so it is deterministic across task retries.
    """
    return df.orderBy(xxhash64(lit(seed), named(key)), named(key)).limit(n)
