"""Convert the all-string metadata export to typed rows, with three policies for conversion failures.

:func:`clean_metadata` sets invalid values to null, unless told to keep the column as text;
:func:`clean_metadata_lossless` keeps columns with invalid values as text and casts the rest to their
narrowest types; and :func:`convert_exports_strictly` rejects the entire export.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, when

from reelsmith.functions.basics import built_once
from reelsmith.functions.casts import (
    coerce_integer,
    coerce_numeric,
    flag_to_boolean,
    null_if_missing,
)
from reelsmith.functions.dates import parse_iso_date
from reelsmith.operators.conversion import (
    CONVERTERS,
    ConversionResult,
    ConversionKind,
    cast_if_lossless,
    check_conversions,
    log_conversion_failures,
)
from reelsmith.operators.filters import filter_equals
from reelsmith.operators.joins import join_null_safe
from reelsmith.scratch import materialize
from reelsmith.sources.tables import METADATA_FIELDS
from reelsmith.sources.targets import Target

FLAG_VALUES = ("True", "False")

FIELD_KINDS: dict[str, ConversionKind] = {
    "id": "whole",
    "budget": "number",
    "popularity": "number",
    "revenue": "number",
    "runtime": "number",
    "vote_average": "number",
    "vote_count": "whole",
    "release_date": "date",
}

ACCEPTED_EXPORTS = "metadata_exports"


def is_catalog_eligible() -> Column:
    """Check whether a raw row belongs in the catalog. Malformed rows with free text in ``adult`` also fail."""
    return F.col("adult").eqNullSafe("False")


def filter_eligible_rows(metadata: DataFrame) -> DataFrame:
    """Filter to raw rows that satisfy :func:`is_catalog_eligible` and drop the ``adult`` column."""
    return filter_equals(metadata, "adult", "False", drop=True)


def _get_string_fields(metadata: DataFrame) -> list[str]:
    return [
        col
        for col, dtype in metadata.dtypes
        if dtype == "string" and col in METADATA_FIELDS
    ]


def _get_conversion_kinds(metadata: DataFrame) -> dict[str, ConversionKind]:
    return {
        col: FIELD_KINDS[col]
        for col in _get_string_fields(metadata)
        if col in FIELD_KINDS
    }


@built_once
def _convert_field(field: str) -> Column:
    if field == "video":
        return flag_to_boolean(F.col(field))
    return CONVERTERS.get(FIELD_KINDS.get(field), null_if_missing)(F.col(field))


def convert_fields(metadata: DataFrame, text_cols: Collection[str] = ()) -> DataFrame:
    """Cast string metadata fields, except ``text_cols``. Missing-value markers and invalid values become null."""
    converted = {field: _convert_field(field) for field in _get_string_fields(metadata)}
    return metadata.withColumns(
        {**converted, **{field: null_if_missing(F.col(field)) for field in text_cols}}
    )


def clean_metadata(metadata: DataFrame, text_cols: Collection[str] = ()) -> DataFrame:
    """Filter to eligible rows and cast their fields to fixed types, except ``text_cols``.

    Duplicate films are kept. Supports batch and streaming input.
    """
    return convert_fields(filter_eligible_rows(metadata), text_cols)


def _find_unconvertible_columns(metadata: DataFrame, impact_message: str) -> list[str]:
    results = check_conversions(
        filter_eligible_rows(metadata), _get_conversion_kinds(metadata)
    )
    log_conversion_failures(results, impact_message)
    return [result.column_name for result in results if result.n_failed]


def log_lossy_conversions(metadata: DataFrame) -> None:
    """Log a warning for each column in which :func:`clean_metadata` nulls a value. Scans the data once."""
    _find_unconvertible_columns(metadata, "they become null")


def find_columns_to_keep_as_text(metadata: DataFrame) -> list[str]:
    """Return columns in which :func:`clean_metadata` would null a value, warning for each. Scans the data once."""
    return _find_unconvertible_columns(metadata, "the column stays text")


def clean_metadata_lossless(
    metadata: DataFrame, order_by: str | None = None
) -> tuple[DataFrame, list[ConversionResult]]:
    """Return eligible rows with each column cast to its narrowest lossless type, plus the conversion results."""
    kinds = {
        col: "date" if kind == "date" else "number"
        for col, kind in _get_conversion_kinds(metadata).items()
    }
    return cast_if_lossless(
        filter_eligible_rows(metadata).withColumn("video", _convert_field("video")),
        kinds,
        order_by,
    )


def convert_exports_strictly(updates: DataFrame, target: Target) -> DataFrame:
    """Write exports whose budget, popularity and release date values all convert, and reject the others entirely.

    ``budget`` must be a non-null integer. Returns one validation result per ``exported_at``, including
    the first invalid row and column of each rejected export.
    """
    typed_cols = {
        "budget": coerce_integer(F.col("budget")),
        "popularity": coerce_numeric(F.col("popularity")),
        "release_date": parse_iso_date(F.col("release_date")),
    }
    invalid_field = when(typed_cols["budget"].isNull(), "budget")
    for col in ("popularity", "release_date"):
        invalid_field = invalid_field.when(
            typed_cols[col].isNull() & null_if_missing(F.col(col)).isNotNull(), col
        )

    eligible = filter_eligible_rows(updates)
    invalid_row_pos = when(F.col("offence").isNotNull(), F.col("row_pos"))
    results = materialize(
        eligible.withColumn("offence", invalid_field)
        .groupBy("exported_at")
        .agg(
            count("*").alias("n_rows"),
            count("offence").alias("n_offending"),
            (count("offence") == 0).alias("accepted"),
            F.min(invalid_row_pos).alias("first_row_pos"),
            min_by("offence", invalid_row_pos).alias("first_column"),
        ),
        "verdicts",
    )
    accepted = join_null_safe(
        eligible,
        results.filter("accepted").select("exported_at"),
        ["exported_at"],
        "left_semi",
    )
    target.replace(ACCEPTED_EXPORTS, accepted.withColumns(typed_cols))
    return results
