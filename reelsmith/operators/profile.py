"""Table profiling. Each profile takes a single pass, regardless of the number of columns or patterns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    count_if,
    desc,
    from_json,
    inline,
    isnan,
    lit,
    struct,
    to_json,
    to_variant_object,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, MapType, VariantType

from reelsmith.functions.basics import is_true, stack_rows, literal_map, named
from reelsmith.functions.cells import cell_value
from reelsmith.functions.patterns import matches_pattern


def has_value(df: DataFrame, col: str) -> Column:
    """Return whether ``col`` holds a value: not null, not NaN and not JSON null."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, DoubleType | FloatType):
        return named(col).isNotNull() & ~isnan(named(col))
    if isinstance(dtype, VariantType):
        return cell_value(named(col)).isNotNull()
    return named(col).isNotNull()


def union_with_labels(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union ``tables``, adding each row's source table name as the leading column ``label``."""
    labelled = (df.select(lit(name).alias(label), "*") for name, df in tables.items())
    return reduce(DataFrame.unionByName, labelled)


def create_report_df(
    spark: SparkSession, rows: Iterable[NamedTuple], schema: str
) -> DataFrame:
    """Create a small DataFrame with ``rows`` embedded in the query plan, so reading it starts no Python worker."""
    parsed_rows = from_json(
        lit(json.dumps([row._asdict() for row in rows])), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed_rows))


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stage`` and ``n_rows`` for each named table."""
    return union_with_labels(
        {name: df.agg(count("*").alias("n_rows")) for name, df in stages.items()},
        "stage",
    )


def _aggregate_per_column(df: DataFrame, **metrics: Iterable[Column]) -> DataFrame:
    """Return ``column_name``, the table's ``n_rows`` and the named ``metrics``, each given as one aggregate per column."""
    totals = df.agg(
        count("*").alias("n_rows"),
        lit(df.columns).alias("column_name"),
        *(array(*aggregates).alias(name) for name, aggregates in metrics.items()),
    )
    return totals.select(inline(arrays_zip("column_name", *metrics)), "n_rows")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_filled`` and ``n_null`` for every column."""
    counts = _aggregate_per_column(
        df, n_filled=(count_if(has_value(df, col)) for col in df.columns)
    )
    return counts.selectExpr("column_name", "n_filled", "n_rows - n_filled AS n_null")


def profile_schema(df: DataFrame) -> DataFrame:
    """Return the result of :func:`count_nulls` with each column's ``data_type``."""
    data_type = literal_map(dict(df.dtypes))[F.col("column_name")]
    return count_nulls(df).select(
        "column_name", data_type.alias("data_type"), "n_filled", "n_null"
    )


def _to_comparable(df: DataFrame, col: str) -> Column:
    """Convert ``col`` to a type that can be grouped and sorted, with missing values as null."""
    dtype = df.schema[col].dataType
    value = named(col)
    if isinstance(dtype, MapType):
        value = to_variant_object(value)
    if isinstance(dtype, MapType | VariantType):
        value = to_json(value)
    return when(has_value(df, col), value)


def value_counts(df: DataFrame, col: str, drop_null: bool = True) -> DataFrame:
    """Return each distinct value of ``col`` with its ``n_rows``, most frequent first.

    String-or-list cells are counted and returned as JSON strings: a list is one value, its order
    matters, and a string is distinct from a list containing only that string.
    """
    values = df.select(_to_comparable(df, col).alias(col))
    if drop_null:
        values = values.filter(named(col).isNotNull())
    return (
        values.groupBy(named(col))
        .agg(count("*").alias("n_rows"))
        .orderBy(desc("n_rows"), named(col))
    )


def profile_constant_columns(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``is_constant`` and ``n_null`` for every column.

    A column is constant if it has exactly one distinct value, counting null as a value. Comparing
    the min and max detects this without shuffling the values.
    """
    values = [_to_comparable(df, col) for col in df.columns]
    return _aggregate_per_column(
        df,
        n_filled=map(count, values),
        one_value=(F.min(value) == F.max(value) for value in values),
    ).selectExpr(
        "column_name",
        "n_rows > 0 AND (n_filled = 0 OR (n_filled = n_rows AND one_value)) AS is_constant",
        "n_rows - n_filled AS n_null",
    )


def compute_pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values that match each format. ``patterns`` maps a column to its named regexes.

    Returns one row per ``field`` and ``format_name``, with the column's non-null count (``n_values``)
    and the number of values that contain a case-insensitive match (``n_matched``).
    """
    coverage_stats = [
        struct(
            lit(col).alias("field"),
            lit(name).alias("format_name"),
            count(named(col)).alias("n_values"),
            count_if(matches_pattern(named(col), pattern)).alias("n_matched"),
        )
        for col, formats in patterns.items()
        for name, pattern in formats.items()
    ]
    return df.agg(array(*coverage_stats).alias("findings")).select(inline("findings"))


def count_by_condition(
    df: DataFrame, conditions: Mapping[str, Column], label: str
) -> DataFrame:
    """Return one row per named condition, with the number of matching rows as ``n_rows``."""
    totals = df.agg(
        *(
            count_if(is_true(condition)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return totals.select(
        stack_rows(label, ["n_rows"], {name: [named(name)] for name in conditions})
    )
