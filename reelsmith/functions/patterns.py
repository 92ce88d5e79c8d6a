"""Regex helpers for string columns.

All patterns use the same dialect: ``\\s`` matches any Unicode whitespace, including non-breaking
spaces, ``\\d`` matches 0-9, and LF is the only line terminator. Scraped text often contains
characters that Java's defaults would treat differently.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, struct, when

from reelsmith.functions.basics import let

_UNICODE_CLASSES = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}


def to_java_regex(pattern: str, ignore_case: bool = False) -> str:
    """Translate ``pattern`` from this module's dialect to an equivalent Java regex."""
    body = re.sub(
        r"\\.", lambda escape: _UNICODE_CLASSES.get(escape[0], escape[0]), pattern
    )
    return ("(?diu)" if ignore_case else "(?d)") + body


def matches_pattern(text: Column, pattern: str, anchored: bool = False) -> Column:
    """Check for a case-insensitive match anywhere in ``text``, or only at the start if ``anchored``."""
    return text.rlike(
        to_java_regex(f"^(?:{pattern})" if anchored else pattern, ignore_case=True)
    )


def _null_if_empty(value: Column) -> Column:
    return let(value, lambda text: when(text != "", text))


def first_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Return the first match, or null if there is none."""
    return _null_if_empty(regexp_extract(text, to_java_regex(pattern, ignore_case), 0))


def replace_matches(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match with the literal ``replacement``."""
    return regexp_replace(
        text, to_java_regex(pattern), re.sub(r"[\\$]", r"\\\g<0>", replacement)
    )


def extract_groups(text: Column, pattern: str, names: Sequence[str]) -> Column:
    """Return the first match's capture groups as a struct (null for null input). Empty or unmatched groups are null."""

    def build_struct(value: Column) -> Column:
        groups = {
            name: regexp_extract(value, to_java_regex(pattern), index)
            for index, name in enumerate(names, start=1)
        }
        return when(
            value.isNotNull(),
            struct(
                *(_null_if_empty(group).alias(name) for name, group in groups.items())
            ),
        )

    return let(text, build_struct)


def text_shape(text: Column) -> Column:
    """Build a format mask by replacing each run of digits with ``9`` and each run of ASCII letters with ``a``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")
