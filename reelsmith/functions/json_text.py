"""Strict parsing of JSON strings into semi-structured records.

Spark's parser accepts single quotes, ignores trailing content after the first value and retains
duplicate keys. This module requires the entire input to be well-formed and keeps only the last
value of a duplicate key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

from reelsmith.functions.basics import let

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Appended to each input to verify that the parser consumes all of it. Must not occur in source data.
_SENTINEL = "end-of-text-7c41d9"
_SENTINEL_OBJECT = f'{{"{_SENTINEL}":""}}'

# Detects a leading brace, literal or escaped, that makes a string look like an object.
_BRACE_LOOKAHEAD = r"(?= *(?:\{|\\u007[bB]))"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = rf"{_STRING}|[\[\]{{}}]|[^\s,:\[\]{{}}]++"

# Captures the text before the next unquoted number with a fraction or exponent, then the number itself.
_UP_TO_DECIMAL = rf'\G((?:[^"\d-]++|{_STRING}|-?\d++(?![.eE]))*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)'


def _parse_with_sentinel(
    text: Column, dtype: str, sentinel: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` and apply ``postprocess``. Return null unless the next value is the appended ``sentinel``."""
    parsed = from_json(
        concat(lit("["), text, lit(f",{sentinel}]")),
        f"array<{dtype}>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda values: when(
            to_json(get(values, 1)) == sentinel, postprocess(values[0])
        ),
    )


def _is_last_occurrence(keys: Column, key: Column, index: Column) -> Column:
    return ~array_contains(F.slice(keys, index + 2, size(keys)), key)


def _deduplicate_map_keys(record: Column) -> Column:
    keys = map_keys(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, index: _is_last_occurrence(keys, entry["key"], index),
    )
    all_distinct = size(array_distinct(keys)) == size(keys)
    return when(all_distinct, record).otherwise(map_from_entries(last_entries))


def _build_json_object(items: Column) -> Column:
    """Build a JSON object string from alternating serialized keys and values, keeping the last value per key."""
    keys = transform(
        F.filter(items, lambda _, index: index % 2 == 0),
        lambda key: to_json(parse_json(key)),
    )

    def format_members(normalized_keys: Column) -> Column:
        def format_member(key: Column, index: Column) -> Column:
            return when(
                _is_last_occurrence(normalized_keys, key, index),
                concat(key, lit(":"), items[2 * index + 1]),
            )

        return transform(normalized_keys, format_member)

    return concat(lit("{"), array_join(let(keys, format_members), ","), lit("}"))


def _deduplicate_json_keys(text: Column) -> Column:
    """Keep the last value per key at every depth of well-formed JSON, since variants reject duplicate keys.

    Tokens are folded into a stack holding the items of each open array and object, innermost first.
    """

    def append_item(stack: Column, level: int, item: Column) -> Column:
        return array_prepend(
            F.slice(stack, level + 2, size(stack)), array_append(stack[level], item)
        )

    def consume_token(stack: Column, token: Column) -> Column:
        array_json = concat(lit("["), array_join(stack[0], ","), lit("]"))
        container_json = when(token == "]", array_json).otherwise(
            _build_json_object(stack[0])
        )
        return (
            when(token.isin("[", "{"), concat(empty_frame, stack))
            .when(token.isin("]", "}"), append_item(stack, 1, container_json))
            .otherwise(append_item(stack, 0, token))
        )

    empty_frame = array(array()).cast("array<array<string>>")
    return aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0), empty_frame, consume_token
    )[0][0]


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of variant cells. Return null for any other input."""
    # The slow path runs only for records with duplicate keys nested inside a cell.
    fallback = from_json(_deduplicate_json_keys(text), RECORD_TYPE)
    record = coalesce(
        _parse_with_sentinel(text, RECORD_TYPE, _SENTINEL_OBJECT, lambda cells: cells),
        _parse_with_sentinel(
            text,
            "map<string,string>",
            _SENTINEL_OBJECT,
            lambda raw: when(raw.isNotNull(), fallback),
        ),
    )
    return let(record, _deduplicate_map_keys)


def split_json_array(text: Column) -> Column:
    """Split a JSON array into object strings, with null for non-object elements. Return null for any other input."""
    # The parser unquotes string elements. Pad strings that start with a brace with a space so they
    # are not mistaken for objects, then strip the padding from actual objects afterwards.
    padded = regexp_replace(text, '"' + _BRACE_LOOKAHEAD, '" ')
    # Encode decimals as sentinel-tagged strings inside arrays so the parser does not round them to doubles.
    wrapped = regexp_replace(padded, _UP_TO_DECIMAL, f'$1["{_SENTINEL}$2"]')

    def restore_object(element: Column) -> Column:
        unwrapped = regexp_replace(element, rf'\["{_SENTINEL}([^"]++)"\]', "$1")
        return when(
            element.startswith("{"),
            regexp_replace(unwrapped, '" ' + _BRACE_LOOKAHEAD, '"'),
        )

    return _parse_with_sentinel(
        wrapped,
        "array<string>",
        f'["{_SENTINEL}"]',
        lambda items: transform(items, restore_object),
    )
