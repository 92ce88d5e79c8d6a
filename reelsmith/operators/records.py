"""Operators for semi-structured records, where every row has its own set of keys.

Each record is stored in a single ``map<string, variant>`` column, ``record``. Keys therefore match
exactly, including case and whitespace, and a key whose value is JSON null counts as present.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    is_variant_null,
    map_contains_key,
    map_filter,
    map_keys,
    size,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from reelsmith.functions import basics
from reelsmith.functions.basics import built_once, pushdown_barrier, let, named
from reelsmith.functions.cells import cell_kind
from reelsmith.functions.json_text import parse_json_object
from reelsmith.operators.grouping import collect_distinct_values

RECORD_COL = "record"


@built_once
def _parse_record(col: str) -> Column:
    return parse_json_object(named(col))


def parse_records(df: DataFrame, col: str) -> DataFrame:
    """Parse the JSON string in ``col`` into a ``record`` column, which is null if it is not a JSON object."""
    return df.select("*", pushdown_barrier(_parse_record(col)).alias(RECORD_COL))


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Return whether the record has at least one of ``any_of`` (if given), all of ``all_of`` and none of ``none_of``."""
    conditions = [map_contains_key(RECORD_COL, key) for key in all_of]
    conditions += [~map_contains_key(RECORD_COL, key) for key in none_of]
    if any_of:
        conditions.append(
            basics.any_of(map_contains_key(RECORD_COL, key) for key in any_of)
        )
    return basics.all_of(conditions)


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows whose record satisfies :func:`has_keys`."""
    return df.filter(has_keys(any_of, all_of, none_of))


def move_keys_to_map(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Move ``keys`` from the record into the map column ``output_col``, which is null if none are present."""
    moved = map_filter(RECORD_COL, lambda key, _: key.isin(*keys))
    remaining = map_filter(RECORD_COL, lambda key, _: ~key.isin(*keys))
    return df.withColumns(
        {
            output_col: let(moved, lambda entries: when(size(entries) > 0, entries)),
            RECORD_COL: remaining,
        }
    )


def explode_records(
    df: DataFrame, key_col: str = "field", value_col: str = "cell"
) -> DataFrame:
    """Explode each record into one row per entry, keeping the other columns."""
    return df.select("*", explode(RECORD_COL).alias(key_col, value_col)).drop(
        RECORD_COL
    )


def filter_non_strings(df: DataFrame, col: str) -> DataFrame:
    """Keep the rows where the variant in ``col`` is neither a string nor null."""
    return df.filter(~cell_kind(named(col)).isin("string", "null"))


def collect_record_keys(df: DataFrame) -> list[str]:
    """Collect the distinct record keys in ascending order."""
    return collect_distinct_values(
        df.select(explode(map_keys(RECORD_COL)).alias("key")), "key"
    )


def map_keys_to_column_names(
    keys: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map keys to sanitized column names, avoiding case-insensitive collisions with each other and with ``taken``."""
    used = {name.upper() for name in taken}
    names = {}
    for key in keys:
        base_name = re.sub(r"[\W_]+", "_", key.lower()).strip("_") or "key"
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[key] = next(name for name in candidates if name.upper() not in used)
        used.add(names[key].upper())
    return names


def records_to_table(
    df: DataFrame, keys: Sequence[str] | None = None, as_json: bool = False
) -> DataFrame:
    """Flatten the record into one column per key, named by :func:`map_keys_to_column_names`.

    Missing keys and JSON nulls become null. If ``keys`` is omitted, an extra pass infers them. Values are
    variants, or JSON strings with ``as_json``; both preserve the distinction between strings and lists.
    """
    keys = collect_record_keys(df) if keys is None else list(keys)
    other_cols = [col for col in df.columns if col != RECORD_COL]
    cells = map_filter(RECORD_COL, lambda _, cell: ~is_variant_null(cell))
    if as_json:
        cells = transform_values(cells, lambda _, cell: to_json(cell))
    # Parsing into a struct visits each entry once; a lookup per column would scan the map for every key.
    schema = StructType(
        [StructField(key, StringType() if as_json else VariantType()) for key in keys]
    )
    json_options = {
        "columnNameOfCorruptRecord": "_" * (max(map(len, keys), default=0) + 1)
    }
    flattened_cols = (
        [inline(array(from_json(to_json(cells), schema, json_options)))] if keys else []
    )
    return df.select(*map(named, other_cols), *flattened_cols).toDF(
        *other_cols, *map_keys_to_column_names(keys, other_cols).values()
    )
