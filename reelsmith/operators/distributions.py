"""Exact summary statistics, quantiles and histograms for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    count_if,
    floor,
    inline,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import DateType

from reelsmith.functions.basics import named
from reelsmith.functions.casts import is_finite
from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.ordering import with_exclusive_prefix_sums
from reelsmith.scratch import materialize_with_count

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Spark's exact percentile holds a group's distinct values in one task. If any group exceeds this
# limit, fall back to distributed ranking.
MAX_VALUES_PER_TASK = 1_000_000

_GLOBAL_GROUP_COL = "_all"


def _interpolate_quantile(quantile: float) -> Column:
    """Build an aggregate that interpolates a quantile from value counts and their exclusive prefix sums."""
    position = (F.col("n_values") - 1) * quantile
    lower_rank = floor(position)
    fraction = position - floor(position)

    def get_value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("_before"), F.col("_before") + F.col("_n") - 1
        )
        return F.max(when(contains_rank, F.col("_value")))

    lower = get_value_at(lower_rank)
    upper = get_value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        (1 - F.max(fraction)) * lower + F.max(fraction) * upper
    )


def describe_numeric(
    df: DataFrame,
    col: str,
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    max_values_in_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute summary statistics for the finite values of ``col``, per group or globally.

    Returns ``n_values``, ``mean``, the sample standard deviation ``std``, ``min``, the exact, linearly
    interpolated ``quantiles``, and ``max``. The input is scanned once to build value counts.
    """
    keys = list(group_by) or [_GLOBAL_GROUP_COL]
    value, n = F.col("_value"), F.col("_n")
    values_df = df.withColumns(
        {_GLOBAL_GROUP_COL: lit(0), "_value": named(col).cast("double")}
    ).filter(is_finite(value))
    counts_df, n_distinct = materialize_with_count(
        values_df.groupBy(*map(named, keys), value).agg(count("*").alias("_n")),
        "value-counts",
    )
    means_df = counts_df.groupBy(*map(named, keys)).agg(
        F.sum(n).alias("n_values"), (F.sum(n * value) / F.sum(n)).alias("mean")
    )
    cardinality_df = counts_df.groupBy(*map(named, keys)).agg(count("*").alias("_n"))
    if (
        n_distinct <= max_values_in_task
        or cardinality_df.filter(n > max_values_in_task).isEmpty()
    ):
        quantile_exprs = [
            percentile(value, quantile, n).alias(name)
            for name, quantile in quantiles.items()
        ]
    else:
        counts_df = with_exclusive_prefix_sums(counts_df, [value], {"_before": n}, keys)
        quantile_exprs = [
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]

    return (
        join_null_safe(counts_df, means_df, keys)
        .groupBy(*map(named, group_by))
        .agg(
            coalesce(F.sum(n), lit(0)).alias("n_values"),
            F.max("mean").alias("mean"),
            sqrt(
                try_divide(F.sum(n * (value - F.col("mean")) ** 2), F.sum(n) - 1)
            ).alias("std"),
            F.min(value).alias("min"),
            *quantile_exprs,
            F.max(value).alias("max"),
        )
    )


def median_per_group(
    df: DataFrame, col: str, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact median of ``col`` as ``output_col`` for each group with at least one finite value."""
    return describe_numeric(df, col, group_by, {output_col: 0.5}).select(
        *map(named, group_by), output_col
    )


def compute_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Count the finite values in equal-width bins between their minimum and maximum.

    Returns ``bin_no``, ``bin_low``, ``bin_high`` and ``n_values``, including empty bins. Each bin includes
    its lower edge, and the last also includes its upper edge. A constant column is centred in a range of width 1.
    The result is empty if there are no finite values.
    """
    value = F.col("value")
    values_df = df.select(named(col).cast("double").alias("value")).filter(
        is_finite(value)
    )
    low, high = values_df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return df.sparkSession.createDataFrame(
            [], "bin_no int, bin_low double, bin_high double, n_values long"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + i * (high - low) / bins for i in range(bins)] + [high]

    # Compare values directly with the reported edges so rounding cannot put one in the wrong bin.
    counts_at_or_above = [count_if(value >= edge) for edge in edges[:-1]] + [lit(0)]
    bin_structs = [
        struct(
            lit(i).alias("bin_no"),
            lit(edges[i]).alias("bin_low"),
            lit(edges[i + 1]).alias("bin_high"),
            (counts_at_or_above[i] - counts_at_or_above[i + 1]).alias("n_values"),
        )
        for i in range(bins)
    ]
    return values_df.agg(array(*bin_structs).alias("bins")).select(inline("bins"))


def compute_histogram_2d(
    df: DataFrame,
    x: str,
    y: str,
    width: Column | float = 1,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute binned scatter plot data: ``n_pairs`` per ``x_bin`` and ``y_bin`` of the given width.

    Null numbers are treated as 0. Dates are binned by year, and rows with null dates are dropped.
    """

    def get_bin_index(col: str) -> Column:
        is_date = isinstance(df.schema[col].dataType, DateType)
        return floor(
            (year(named(col)) if is_date else coalesce(named(col), lit(0))) / width
        )

    binned_df = df.select(
        *map(named, group_by),
        get_bin_index(x).alias("x_bin"),
        get_bin_index(y).alias("y_bin"),
    )
    counts_df = binned_df.groupBy(*map(named, binned_df.columns)).agg(
        count("*").alias("n_pairs")
    )
    return counts_df.dropna(subset=["x_bin", "y_bin"])
