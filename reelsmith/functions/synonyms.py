"""Resolve synonymous record keys to canonical field names.

``Synonyms`` maps a field to its alternative keys, highest priority first; the canonical name has the
lowest priority. Resolution is by key presence: a key holding JSON null still overrides a lower-priority key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, map_filter, transform_keys

from reelsmith.functions.basics import literal_map

Synonyms = Mapping[str, Sequence[str]]


def get_field_cell(record: Column, field: str, synonyms: Synonyms) -> Column:
    """Look up the cell for ``field`` without rebuilding the record."""
    return coalesce(*(record[key] for key in (*synonyms.get(field, ()), field)))


def canonical_field_name(key: Column, synonyms: Synonyms) -> Column:
    """Return the canonical field name for ``key``, or the key itself if it is not a synonym."""
    field_by_synonym = literal_map(
        {synonym: field for field, keys in synonyms.items() for synonym in keys}
    )
    return coalesce(field_by_synonym[key], key)


def overriding_key(record: Column, key: Column, synonyms: Synonyms) -> Column:
    """Return the highest-priority key in ``record`` that overrides ``key``, or null if there is none."""
    rankings = [[*keys, field] for field, keys in synonyms.items()]
    higher_priority_keys = {
        ranking[index]: ranking[:index]
        for ranking in rankings
        for index in range(1, len(ranking))
    }
    return get(
        F.filter(
            literal_map(higher_priority_keys)[key],
            lambda candidate: record[candidate].isNotNull(),
        ),
        0,
    )


def merge_key_synonyms(record: Column, synonyms: Synonyms) -> Column:
    """Merge synonymous keys into one entry per canonical field. Keys without synonyms are unchanged."""
    deduped_record = map_filter(
        record, lambda key, _: overriding_key(record, key, synonyms).isNull()
    )
    return transform_keys(
        deduped_record, lambda key, _: canonical_field_name(key, synonyms)
    )
