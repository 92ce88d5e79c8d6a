"""Casts for exported string data. Results are the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

from reelsmith.functions.basics import built_once, let

# Strings that represent missing values in spreadsheets and CSV exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"

# Java parses "12d" and "12f" as numbers, which is never the intent in exported data.
_JAVA_NUMBER_SUFFIX = r"[\d.][dDfF]\s*\z"


@built_once
def _missing_markers_array() -> Column:
    return lit(list(MISSING_MARKERS))


def is_missing_marker(text: Column) -> Column:
    return array_contains(_missing_markers_array(), text)


def null_if_missing(text: Column) -> Column:
    """Replace any of the :data:`MISSING_MARKERS` with null."""
    return when(~is_missing_marker(text), text)


def flag_to_boolean(text: Column, true_text: str = "True") -> Column:
    """Return true if ``text`` equals ``true_text`` and false otherwise, including for null."""
    return text.eqNullSafe(true_text)


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def coerce_numeric(text: Column) -> Column:
    """Cast a finite decimal string to double. Invalid values such as ``12d`` or ``1,500`` become null."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def coerce_integer(text: Column) -> Column:
    """Cast an integer string with no decimal point or exponent to bigint. Other values become null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))


def _parse_integral_decimal(text: Column) -> Column:
    digits = _significant_digits(text)
    in_range = F.abs(text.try_cast("double")).between(1, 1e19)
    rounded = text.try_cast("decimal(38,0)").try_cast("bigint")
    # Rounding preserves the significant digits only if the fractional part is exactly zero.
    is_lossless = in_range & (_significant_digits(rounded.cast("string")) == digits)
    return when(
        text.rlike(_DECIMAL_PATTERN), when(digits == "", 0).when(is_lossless, rounded)
    )


def coerce_whole(text: Column) -> Column:
    """Cast a decimal string with an exact integer value, such as ``12.0`` or ``1e3``, to bigint."""
    return coalesce(coerce_integer(text), let(text, _parse_integral_decimal))


def cast_strict(text: Column, dtype: str, label: str = "value") -> Column:
    """Cast ``text`` to ``dtype``, or fail and report the bad value. Missing markers become null unless parsed as NaN."""
    converted = text.try_cast(dtype)
    if dtype in ("double", "float"):
        converted = when(~text.rlike(_JAVA_NUMBER_SUFFIX), converted)
    elif dtype in ("bigint", "int"):
        # Integer columns with missing values are exported as floats, e.g. "12.0".
        converted = coalesce(
            converted, regexp_replace(text, r"\.0*\z", "").try_cast(dtype)
        )
    cast_error = raise_error(concat(lit(f"{label} is no {dtype}: "), text))
    return coalesce(converted, when(null_if_missing(text).isNotNull(), cast_error))
