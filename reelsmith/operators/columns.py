"""Select, rename, derive and drop DataFrame columns.

Column names are treated literally, including dots and spaces. Referencing a missing column is an
error rather than a silent no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import NumericType

from reelsmith.functions.basics import named, quoted
from reelsmith.functions.cells import flatten_text
from reelsmith.functions.money import find_dollars
from reelsmith.operators.profile import count_nulls


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def require_columns(
    df: DataFrame, cols: Iterable[str], label: str = "the table"
) -> None:
    present = set(df.columns)
    missing = [col for col in cols if col not in present]
    if missing:
        raise MissingColumnError(f"{label} lacks the column {', '.join(missing)}")


def select_ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in the given order."""
    require_columns(df, cols)
    return df.selectExpr(*map(quoted, cols))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that two columns can swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(col, col) for col in df.columns))


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``exclude``."""
    return rename_columns(
        df, {col: prefix + col for col in df.columns if col not in exclude}
    )


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop ``cols``, raising an error if any are missing."""
    require_columns(df, cols)
    return df.drop(*cols)


def is_dense(n_null: Column, n_rows: Column, max_null_ratio: float = 0.9) -> Column:
    """Check whether the null ratio is strictly below ``max_null_ratio``, using exact arithmetic."""
    threshold = Fraction(max_null_ratio).limit_denominator(10_000)
    return n_null * threshold.denominator < n_rows * threshold.numerator


def drop_sparse_columns(
    df: DataFrame, max_null_ratio: float = 0.9, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop columns that fail :func:`is_dense`, except those in ``keep``. Scans the data once."""
    n_null = F.col("n_null")
    counts_df = count_nulls(df).filter(
        is_dense(n_null, n_null + F.col("n_filled"), max_null_ratio)
    )
    dense_cols = {row.column_name for row in counts_df.collect()}
    return select_ordered(
        df, [col for col in df.columns if col in dense_cols or col in keep]
    )


def derive_if_not_null(
    df: DataFrame,
    output_col: str,
    source_col: str,
    transform: Callable[[Column], Column],
    drop: bool = False,
) -> DataFrame:
    """Add ``output_col`` by applying ``transform`` to ``source_col``, propagating nulls.

    If ``drop`` is set, the source is dropped in the same projection, so the two names may differ only by case.
    """
    require_columns(df, [source_col])
    replaced_cols = {output_col, source_col} if drop else {output_col}
    derived = when(named(source_col).isNotNull(), transform(named(source_col)))
    return df.select(
        *(named(col) for col in df.columns if col not in replaced_cols),
        derived.alias(output_col),
    )


def clean_money_column(
    df: DataFrame, source_col: str, output_col: str, citations: bool = False
) -> DataFrame:
    """Extract dollar amounts from the string or list values of ``source_col`` into ``output_col``, dropping the source."""
    return derive_if_not_null(
        df,
        output_col,
        source_col,
        lambda cell: find_dollars(flatten_text(cell), citations),
        drop=True,
    )


def fill_nulls(
    df: DataFrame, value: Any, cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls with ``value`` in ``cols``, defaulting to all columns of a compatible type."""
    if cols is None:
        return df.fillna(value)
    require_columns(df, cols)
    return df.fillna(value, [quoted(col) for col in cols])


def replace_zero(primary: Column, fallback: Column) -> Column:
    """Use ``fallback`` where ``primary`` is 0, the sentinel for unknown. Nulls in ``primary`` are preserved."""
    return when(primary == 0, fallback).otherwise(primary)


def fallback_on_zero(df: DataFrame, primary_col: str, fallback_col: str) -> DataFrame:
    """Replace zeros in ``primary_col`` with ``fallback_col`` and drop the latter. A non-numeric primary is unchanged."""
    require_columns(df, [primary_col, fallback_col])
    if isinstance(df.schema[primary_col].dataType, NumericType):
        df = df.withColumn(
            primary_col, replace_zero(named(primary_col), named(fallback_col))
        )
    return df.drop(fallback_col)
