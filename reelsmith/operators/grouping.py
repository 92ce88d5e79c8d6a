"""Deduplication, top-k rows, grouped counts and crosstabs. All reduce groups map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count_if,
    lit,
    map_from_entries,
    row_number,
    struct,
    transform,
)

from reelsmith.functions.basics import all_of, pushdown_barrier, named, quoted
from reelsmith.operators.profile import has_value
from reelsmith.scratch import materialize

_RANK_COL = "_place"


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``. Null keys form a group.

    Spark optimizes the row number filter into a per-task limit before the shuffle, so a skewed
    group shuffles at most ``k`` rows per task.
    """
    window = Window.partitionBy(*map(named, keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        named(rank_col) <= k
    )


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys are treated as equal."""
    return top_k_per_group(df, keys, order_by, 1, _RANK_COL).drop(_RANK_COL)


def count_by_group(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Count the non-missing values in each of ``cols``, grouped by ``keys``. Rows with a missing key are ignored."""
    valid_df = df.filter(all_of(has_value(df, key) for key in keys))
    return valid_df.groupBy(*map(named, keys)).agg(
        *(count_if(has_value(df, col)).alias(col) for col in cols)
    )


def collect_distinct_values(df: DataFrame, col: str) -> list[Any]:
    """Return the sorted distinct non-missing values of ``col``, collected to the driver because they define a schema."""
    return sorted(
        row[0]
        for row in df.filter(has_value(df, col)).select(named(col)).distinct().collect()
    )


class CrossTab(NamedTuple):
    """A compact crosstab: one row per index value with a ``cells`` map column, plus the map's possible keys.

    It can be joined in this form, deferring the wide pivot to the last step of the query plan.
    """

    rows: DataFrame
    values: list[Any]

    def widen(
        self, df: DataFrame, prefix: str = "", absent: int | None = None
    ) -> DataFrame:
        """Expand the ``cells`` map of ``df`` into one column per value, filling missing entries with ``absent``."""
        other_cols = [col for col in df.columns if col != "cells"]
        if not self.values:
            return df.drop("cells")
        counts = transform(
            lit(self.values), lambda value: coalesce(F.col("cells")[value], lit(absent))
        )
        pivot_exprs = (
            f"cells[{i}] AS {quoted(f'{prefix}{value}')}"
            for i, value in enumerate(self.values)
        )
        return df.select(
            *map(named, other_cols), pushdown_barrier(counts).alias("cells")
        ).selectExpr(*map(quoted, other_cols), *pivot_exprs)


def build_crosstab(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[Any] | None = None,
) -> CrossTab:
    """Count the non-missing values of ``value_col``, grouped by ``index_col`` and ``pivot_col``.

    If the pivot ``values`` are omitted, they are inferred from the materialized counts, so the input is still scanned once.
    """
    counts_df = count_by_group(df, [index_col, pivot_col], [value_col])
    if values is None:
        counts_df = materialize(counts_df, "counts")
        values = collect_distinct_values(counts_df, pivot_col)
    count_map = map_from_entries(
        collect_list(struct(named(pivot_col), named(value_col)))
    )
    return CrossTab(
        counts_df.groupBy(named(index_col)).agg(count_map.alias("cells")), list(values)
    )


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[Any] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot the result of :func:`build_crosstab` to one column per value. Combinations with no rows are null."""
    crosstab = build_crosstab(df, index_col, pivot_col, value_col, values)
    return crosstab.widen(crosstab.rows, prefix)
