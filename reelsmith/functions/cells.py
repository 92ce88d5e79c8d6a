"""Helpers for the variant cells of semi-structured records, which may be a string in one row and a list in another."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    forall,
    is_variant_null,
    schema_of_variant,
    substring_index,
    when,
)

from reelsmith.functions.basics import let, literal_map

_KIND_BY_VARIANT_TYPE = {
    "STRING": "string",
    "ARRAY": "list",
    "OBJECT": "object",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def cell_kind(cell: Column) -> Column:
    """Return the type: ``string``, ``list``, ``number``, ``boolean``, ``object`` or ``null``; SQL null if absent."""
    outer_type = substring_index(schema_of_variant(cell), "<", 1)
    return coalesce(
        literal_map(_KIND_BY_VARIANT_TYPE)[outer_type], when(cell.isNotNull(), "number")
    )


def cell_value(cell: Column) -> Column:
    """Return the cell, converting JSON null to SQL null."""
    return when(~is_variant_null(cell), cell)


def _is_string(cell: Column) -> Column:
    return schema_of_variant(cell) == "STRING"


def as_string(cell: Column) -> Column:
    """Return the cell's value if it is a string, otherwise null."""
    return when(_is_string(cell), cell.cast("string"))


def _to_string_array(cell: Column) -> Column:
    is_string_array = forall(cell.try_cast("array<variant>"), _is_string)
    return when(is_string_array, cell.cast("array<string>")).when(
        _is_string(cell), array(cell.cast("string"))
    )


def as_list(cell: Column) -> Column:
    """Convert a single string or a list of strings to a string array. Other values become null."""
    return let(cell, _to_string_array)


def flatten_text(cell: Column, sep: str = " ") -> Column:
    """Return a string unchanged, or join a list of strings with ``sep``. Other values become null."""
    return array_join(as_list(cell), sep)
