"""Row filters for cleaning and inspection.

Comparisons with null are treated as false rather than unknown. Negated filters therefore return
rows with nulls, which SQL's three-valued logic would exclude.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from reelsmith.functions.basics import all_of, any_of, is_true, named
from reelsmith.functions.patterns import matches_pattern


def filter_equals(df: DataFrame, col: str, value: Any, drop: bool = False) -> DataFrame:
    """Return rows where ``col`` equals ``value``. If ``drop`` is set, also drop the now-constant column."""
    filtered_df = df.filter(named(col) == value)
    return filtered_df.drop(col) if drop else filtered_df


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where ``condition`` is true, keeping those where it is null."""
    return df.filter(~is_true(condition))


def filter_not_in(df: DataFrame, col: str, allowed: Iterable[Any]) -> DataFrame:
    """Return rows where ``col`` is null or not in ``allowed``."""
    return drop_where(df, named(col).isin(*allowed))


def drop_nulls(df: DataFrame, col: str) -> DataFrame:
    """Drop rows where ``col`` is null."""
    return df.filter(named(col).isNotNull())


def is_missing(df: DataFrame, col: str, blank: bool = True) -> Column:
    """Check whether ``col`` is null. If ``blank`` is set, empty strings also count as missing."""
    if blank and isinstance(df.schema[col].dataType, StringType):
        return named(col).isNull() | (named(col) == "")
    return named(col).isNull()


def filter_missing(df: DataFrame, col: str, blank: bool = True) -> DataFrame:
    """Return rows where ``col`` is missing, as defined by :func:`is_missing`."""
    return df.filter(is_missing(df, col, blank))


def filter_not_matching(df: DataFrame, col: str, patterns: Iterable[str]) -> DataFrame:
    """Return rows where ``col`` contains no case-insensitive match for any of the ``patterns``."""
    return drop_where(
        df, any_of(matches_pattern(named(col), pattern) for pattern in patterns)
    )


def filter_column_mismatches(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return rows where two columns differ. A null in either or both columns counts as a mismatch."""
    return drop_where(df, named(left_col) == named(right_col))


def within_bounds(above: Mapping[str, Any], below: Mapping[str, Any]) -> Column:
    """Check columns against the exclusive lower bounds in ``above`` and exclusive upper bounds in ``below``."""
    lower_checks = [named(col) > bound for col, bound in above.items()]
    upper_checks = [named(col) < bound for col, bound in below.items()]
    return all_of(lower_checks + upper_checks)


def filter_bounds(
    df: DataFrame, above: Mapping[str, Any], below: Mapping[str, Any]
) -> DataFrame:
    """Return rows that satisfy :func:`within_bounds`."""
    return df.filter(within_bounds(above, below))
