"""Transform semi-structured infobox records into one typed row per film.

Input records have a ``record`` map column and a ``record_pos`` column of any orderable type that
defines the crawl order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, min_by, struct

from reelsmith.functions.basics import built_once
from reelsmith.functions.cells import as_list, as_string, cell_kind, flatten_text
from reelsmith.functions.dates import extract_date, parse_minutes, parse_mixed_date
from reelsmith.functions.money import find_dollars
from reelsmith.functions.patterns import first_match
from reelsmith.functions.synonyms import get_field_cell, merge_key_synonyms
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.operators.records import (
    RECORD_COL,
    filter_by_keys,
    move_keys_to_map,
    explode_records,
)
from reelsmith.plans import vocabulary
from reelsmith.plans.vocabulary import LIST_FIELDS, PARSED_FIELDS, SYNONYMS

ALT_TITLES = "alt_titles"

PARSERS: dict[str, Callable[[Column], Column]] = {
    "box_office": find_dollars,
    "budget": partial(find_dollars, citations=True),
    "release_date": lambda text: parse_mixed_date(extract_date(text)),
    "running_time": parse_minutes,
}


def resolve_field_cell(field: str) -> Column:
    """Return a field's cell, resolving synonymous keys by precedence."""
    return get_field_cell(F.col(RECORD_COL), field, SYNONYMS)


@built_once
def string_of(field: str) -> Column:
    """Return a field's cell if it is a string, aliased to the field name."""
    return as_string(resolve_field_cell(field)).alias(field)


@built_once
def text_of(field: str) -> Column:
    """Flatten a field's string or list cell into a single string."""
    return flatten_text(resolve_field_cell(field))


def extract_id(link: Column) -> Column:
    """Extract the IMDb ID from a link, or return null if there is none."""
    return first_match(link, vocabulary.IMDB_ID_PATTERN)


def filter_film_records(records: DataFrame) -> DataFrame:
    """Filter to records that describe a film and add ``imdb_id``."""
    films = filter_by_keys(
        records,
        vocabulary.DIRECTOR_KEYS,
        [vocabulary.LINK_KEY],
        [vocabulary.SERIES_KEY],
    )
    return films.withColumn("imdb_id", extract_id(string_of(vocabulary.LINK_KEY)))


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the earliest row per ``imdb_id``. All rows with a null ID are treated as one film."""
    return deduplicate_keep_first(films, ["imdb_id"], ["record_pos"])


def get_deduplicated_film_records(records: DataFrame) -> DataFrame:
    """Return the earliest record for each film."""
    return deduplicate_films(filter_film_records(records))


def get_film_identifiers(records: DataFrame) -> DataFrame:
    """Return ``record_pos``, ``imdb_id``, ``url`` and ``title`` for every film record, including duplicates."""
    return filter_film_records(records).select(
        "record_pos", "imdb_id", string_of("url"), string_of("title")
    )


def build_film_index(records: DataFrame) -> DataFrame:
    """Return the identifiers of each film's earliest record, with the film's record count in ``n_records``."""
    earliest = min_by(struct("record_pos", "url", "title"), "record_pos")
    films = (
        get_film_identifiers(records)
        .groupBy("imdb_id")
        .agg(earliest.alias("first"), count("*").alias("n_records"))
    )
    return films.select(
        "first.record_pos", "imdb_id", "first.url", "first.title", "n_records"
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Merge each record's synonymous keys and move its alternate titles into the ``alt_titles`` map."""
    with_alt_titles = move_keys_to_map(
        records, vocabulary.ALTERNATE_TITLE_KEYS, ALT_TITLES
    )
    return with_alt_titles.withColumn(
        RECORD_COL, merge_key_synonyms(F.col(RECORD_COL), SYNONYMS)
    )


def explode_field_texts(records: DataFrame) -> DataFrame:
    """Return one row per normalized record and ``field``, with the cell's ``kind`` and ``cell_text``."""
    cell = F.col("cell")
    return explode_records(normalize_records(records)).select(
        "record_pos",
        "field",
        cell_kind(cell).alias("kind"),
        flatten_text(cell).alias("cell_text"),
    )


def explode_alternate_titles(records: DataFrame) -> DataFrame:
    """Return one row per record and ``alt_key``, with that key's ``titles``."""
    entries = normalize_records(records).select(
        "record_pos", explode(ALT_TITLES).alias("alt_key", "cell")
    )
    return entries.select(
        "record_pos", "alt_key", as_list(F.col("cell")).alias("titles")
    )


@built_once
def _parse_field(col: str) -> Column:
    return PARSERS[col](F.col(col))


def with_parsed_fields(records: DataFrame, *cols: str) -> DataFrame:
    """Add the given :data:`PARSERS` columns (all four by default). Unparseable values become null."""
    cols = cols or tuple(PARSERS)
    with_raw_text = records.withColumns(
        {col: text_of(PARSED_FIELDS[col]) for col in cols}
    )
    return with_raw_text.withColumns({col: _parse_field(col) for col in cols})


@built_once
def _film_columns() -> list[Column | str]:
    string_cols = [string_of(field) for field in ("url", "title", vocabulary.LINK_KEY)]
    array_cols = [
        as_list(resolve_field_cell(field)).alias(col)
        for col, field in LIST_FIELDS.items()
    ]
    return ["record_pos", "imdb_id", *string_cols, *PARSERS, *array_cols]


def parse_film_records(records: DataFrame) -> DataFrame:
    """Parse each film record into a typed row, keeping duplicates. Supports batch and streaming input."""
    return with_parsed_fields(filter_film_records(records)).select(*_film_columns())


def clean_infobox(records: DataFrame) -> DataFrame:
    """Parse and deduplicate infobox records into one typed row per film.

    Parsing runs before deduplication so that the single shuffle includes only the columns used
    downstream, never the raw records.
    """
    return deduplicate_films(parse_film_records(records))
