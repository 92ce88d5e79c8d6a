"""Outlier detection by iterative sigma clipping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    lit,
    stddev_pop,
    transform,
)

from reelsmith.functions.basics import literal_map, named
from reelsmith.scratch import materialize


def _first_exceeded_limit(value: Column, limits: Column) -> Column:
    """Return the 1-based index of the first ``[mean, max_deviation]`` limit that ``value`` exceeds, or 0 if none."""
    exceeded = transform(limits, lambda limit: F.abs(value - limit[0]) > limit[1])
    return coalesce(array_position(exceeded, True).cast("int"), lit(0))


def clip_outliers(
    df: DataFrame,
    col: str,
    group_col: str,
    groups: Sequence[str],
    sigmas: float = 4.0,
    max_passes: int = 10,
) -> DataFrame:
    """Return the outlier rows in each of ``groups``, with the ``pass_no`` in which they were clipped.

    Each pass removes all values more than ``sigmas`` population standard deviations from the mean of the
    remaining values, which can expose milder outliers in the next pass. Clipping stops when a pass removes
    nothing. Passes never rewrite the data: each is one aggregation that collects a few statistics per group.
    """
    filtered_df = materialize(df.filter(named(group_col).isin(*groups)), "clipped")
    value = named(col)
    limits: dict[str, list[list[float]]] = defaultdict(list)
    pass_no = lit(0)
    for _ in range(max_passes):
        grouped_inliers = filtered_df.filter(pass_no == 0).groupBy(named(group_col))
        stats_df = grouped_inliers.agg(
            avg(value), stddev_pop(value) * sigmas, F.min(value), F.max(value)
        )
        new_limits = {
            group: [mean, max_deviation]
            for group, mean, max_deviation, low, high in stats_df.collect()
            if low < high and max(high - mean, mean - low) > max_deviation
        }
        if not new_limits:
            break
        for group, limit in new_limits.items():
            limits[group].append(limit)
        pass_no = _first_exceeded_limit(value, literal_map(limits)[named(group_col)])
    return filtered_df.withColumn("pass_no", pass_no).filter("pass_no > 0")
