"""Infer types for string columns and cast them after validating every value."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, when

from reelsmith.functions.basics import any_of, built_once, stack_rows, named
from reelsmith.functions.casts import (
    coerce_integer,
    coerce_numeric,
    coerce_whole,
    is_missing_marker,
)
from reelsmith.functions.dates import parse_iso_date

logger = logging.getLogger(__name__)

ConversionKind = Literal["number", "whole", "date"]

CONVERTERS = {"number": coerce_numeric, "whole": coerce_whole, "date": parse_iso_date}
_RESULT_TYPES = {"number": "double", "whole": "bigint", "date": "date"}


class ConversionResult(NamedTuple):
    """The result of a conversion check on one column. ``result_type`` is the narrowest lossless type."""

    column_name: str
    n_values: int
    n_failed: int
    first_failed: str | None
    result_type: str


CONVERSION_SCHEMA = "column_name string, n_values long, n_failed long, first_failed string, result_type string"


@built_once
def _is_convertible() -> Column:
    """Check whether column ``text`` can be converted to the kind given in column ``kind``."""
    return any_of(
        (F.col("kind") == kind) & convert(F.col("text")).isNotNull()
        for kind, convert in CONVERTERS.items()
    )


def _build_conversion_result(
    col: str,
    kind: ConversionKind,
    n_values: int,
    n_integers: int,
    n_failed: int,
    first_failed: str | None,
) -> ConversionResult:
    narrowest_type = (
        "bigint" if kind == "number" and n_integers == n_values else _RESULT_TYPES[kind]
    )
    return ConversionResult(
        col, n_values, n_failed, first_failed, "string" if n_failed else narrowest_type
    )


def check_conversions(
    df: DataFrame, kinds: Mapping[str, ConversionKind], order_by: str | None = None
) -> list[ConversionResult]:
    """Check each column's conversion to its target kind in a single pass. Missing-value markers are not failures.

    ``first_failed`` is the first invalid value by ``order_by``, or the smallest if no ordering is given.
    """
    if not kinds:
        return []
    text = F.col("text")
    unpivot_expr = stack_rows(
        "column_name",
        ["kind", "text"],
        {col: [lit(kinds[col]), named(col)] for col in kinds},
    )
    unpivoted_df = df.select(
        (named(order_by) if order_by else lit(0)).alias("place"), unpivot_expr
    )
    failure = when(~_is_convertible(), struct("place", text))
    stats_df = (
        unpivoted_df.filter(~is_missing_marker(text))
        .select(
            "column_name",
            failure.alias("failure"),
            coerce_integer(text).alias("integer"),
        )
        .groupBy("column_name")
        .agg(count("*"), count("integer"), count("failure"), F.min("failure")["text"])
    )
    stats_by_col = {col: stats for col, *stats in stats_df.collect()}
    return [
        _build_conversion_result(
            col, kinds[col], *stats_by_col.get(col, (0, 0, 0, None))
        )
        for col in kinds
    ]


def log_conversion_failures(
    results: Iterable[ConversionResult], consequence: str
) -> None:
    for result in results:
        if result.n_failed:
            logger.warning(
                "%d of %d values in column %s do not convert, such as %r; %s",
                result.n_failed,
                result.n_values,
                result.column_name,
                result.first_failed,
                consequence,
            )


def cast_if_lossless(
    df: DataFrame, kinds: Mapping[str, ConversionKind], order_by: str | None = None
) -> tuple[DataFrame, list[ConversionResult]]:
    """Cast each column only if all its values convert; otherwise log a warning and leave it unchanged.

    Numeric columns become ``bigint`` if every value is an integer literal. Returns the DataFrame and the check results.
    """
    results = check_conversions(df, kinds, order_by)
    log_conversion_failures(results, "the column stays text")
    cast_exprs = {}
    for col, _, n_failed, _, result_type in results:
        if not n_failed:
            integers_only = kinds[col] == "number" and result_type == "bigint"
            cast_exprs[col] = (
                coerce_integer if integers_only else CONVERTERS[kinds[col]]
            )(named(col))
    return df.withColumns(cast_exprs), results
