"""Partition sizing for the few steps that adaptive query execution (AQE) cannot size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

_TASKS_PER_CORE = 4

# A task is not worth its scheduling overhead for less than 1 / _MIN_SHARE of a full partition.
_MIN_SHARE = 50


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def partitions_for(df: DataFrame, n_rows: int, max_rows: int = 4_000_000) -> int:
    """Return the partition count for at most ``max_rows`` each, raised up to one per core if there are enough rows."""
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(_get_default_parallelism(df), n_rows * _MIN_SHARE // max_rows),
    )


def limit_fan_in(df: DataFrame) -> DataFrame:
    """Coalesce input splits ahead of a step in which one task merges the partial results of all others.

    With one sketch or top-k list per split, the merge would grow with the input; with one per task it stays bounded.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.coalesce(
        max(shuffle_partitions, _TASKS_PER_CORE * _get_default_parallelism(df))
    )
