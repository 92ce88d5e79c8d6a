"""Approximate profiling. Each task builds a fixed-size sketch, so raw values are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.functions.casts import is_finite
from reelsmith.operators.partitions import limit_fan_in

# 2**13 registers estimate a distinct count with a standard error of about 1.2%.
_DISTINCT_SKETCH_BITS = 13

# A frequency sketch with m entries has an error of at most 3.5 / m of the row count.
_MIN_TRACKED_VALUES = 10_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch. Merge sketches with ``hll_union_agg``."""
    # Hash first to support every data type, and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), _DISTINCT_SKETCH_BITS
    )


def estimate_distinct_count(sketch: Column, n_values: Column) -> Column:
    """Estimate the distinct count from a sketch, capped at its input count ``n_values``."""
    return least(hll_sketch_estimate(sketch), n_values)


def approx_quartiles(
    df: DataFrame, cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of each column's finite values."""
    column_stats = []
    for col in cols:
        number = named(col).cast("double")
        value = when(is_finite(number), number)
        quartiles = percentile_approx(
            value, [0.25, 0.5, 0.75], math.ceil(1 / rank_error)
        )
        column_stats.append(
            struct(
                lit(col).alias("column_name"),
                count(value).alias("n_values"),
                F.min(value).alias("min_value"),
                *(
                    quartiles[i].alias(name)
                    for i, name in enumerate(("q25", "q50", "q75"))
                ),
                F.max(value).alias("max_value"),
            )
        )
    return (
        limit_fan_in(df)
        .agg(array(*column_stats).alias("findings"))
        .select(inline("findings"))
    )


def find_frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Find the heavy hitters among the non-null values of ``col``, with ``approx_count`` and ``n_total``.

    Every value with a relative frequency of at least ``min_share`` is reported, and none below 80% of that.
    """
    threshold = 0.9 * min_share
    n_reported = math.ceil(1 / (0.8 * min_share))
    n_tracked = max(_MIN_TRACKED_VALUES, math.ceil(3.5 / (0.1 * min_share)))
    top = call_function("approx_top_k", named(col), lit(n_reported), lit(n_tracked))
    totals = limit_fan_in(df.filter(named(col).isNotNull())).agg(
        top.alias("top"), count("*").alias("n_total")
    )
    estimates = totals.select(inline("top").alias(col, "approx_count"), "n_total")
    return estimates.filter(F.col("approx_count") >= threshold * F.col("n_total"))
