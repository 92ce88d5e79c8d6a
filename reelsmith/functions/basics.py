"""Shared helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce, wraps
from operator import and_, or_
from typing import Any, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    stack,
    transform,
)

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions returned by ``build`` for the lifetime of the JVM.

    Each expression node requires a Py4J call, which adds up to seconds for wide projections.
    """
    cached_build = cache(lambda _gateway, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext._gateway, *args))


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, so a dot (as in ``rating_0.5``) is not parsed as field access."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that its negation keeps rows with nulls."""
    return coalesce(condition, lit(False))


def literal_map(mapping: Mapping[Any, Any]) -> Column:
    return create_map(*(lit(part) for entry in mapping.items() for part in entry))


def literal_strings(values: Iterable[str]) -> Column:
    """Build a string array from a single literal, avoiding a Py4J call per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it.

    This also keeps ``body`` out of the whole-stage codegen method. A few inlined parsers would make
    that method too large to JIT-compile, and therefore several times slower.
    """
    return transform(array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression at every reference, which would parse
    a string once per condition. Filters on a generator's output are never pushed below it.
    """
    return explode(array(value))


def stack_rows(
    label: str, names: Iterable[str], rows: Mapping[str, Iterable[Column | str]]
) -> Column:
    """Generate one row per entry of ``rows``, with the key in column ``label`` and the values in ``names``."""
    cells = [cell for key, values in rows.items() for cell in (lit(key), *values)]
    return stack(lit(len(rows)), *cells).alias(label, *names)
