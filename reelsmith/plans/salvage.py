"""Recover metadata that the catalog build does not extract: split records, nested fields and version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_date,
    when,
)

from reelsmith.functions.basics import is_true, stack_rows
from reelsmith.functions.casts import null_if_missing
from reelsmith.operators.filters import drop_nulls
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.plans.metadata import FLAG_VALUES, convert_fields, is_catalog_eligible
from reelsmith.plans.upserts import COMPARED_COLUMNS
from reelsmith.sources.tables import METADATA_FIELDS

NESTED_FIELDS = (
    "belongs_to_collection",
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# An unquoted newline in the overview splits a record across two rows.
_SPLIT_FIELD_INDEX = METADATA_FIELDS.index("overview")
_BEFORE_BREAK = METADATA_FIELDS[:_SPLIT_FIELD_INDEX]
_AFTER_BREAK = METADATA_FIELDS[_SPLIT_FIELD_INDEX + 1 :]

_QUOTED_STRING_PATTERN = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_ENTRY_PATTERN = rf"""\{{(?:[^{{}}'"]++|{_QUOTED_STRING_PATTERN})*+\}}"""


def _get_shifted_column(field: str) -> Column:
    """Return the column holding ``field`` in a split record's second fragment, which restarts at the first column."""
    return (
        col(METADATA_FIELDS[METADATA_FIELDS.index(field) - _SPLIT_FIELD_INDEX])
        .cast("string")
        .alias(field)
    )


def repair_broken_records(metadata: DataFrame) -> DataFrame:
    """Reassemble split records into raw rows with ``row_pos`` and ``second_row_pos``.

    The two fragments need not be adjacent. They are matched on the original title in the first and the
    title in the second. A match is skipped as ambiguous if any other fragment has that title. The release
    date is shifted into column ``id``, and is only recovered while that column is still a string.
    """
    has_valid_flag = is_true(col("adult").isin(*FLAG_VALUES))
    is_first = has_valid_flag & coalesce(*_AFTER_BREAK).isNull()
    is_second = ~has_valid_flag & _get_shifted_column("video").isin(*FLAG_VALUES)
    fragments = metadata.filter(is_first | is_second).select(
        null_if_missing(
            when(is_first, col("original_title")).otherwise(
                _get_shifted_column("title")
            )
        ).alias("title"),
        when(is_first, struct("row_pos", *_BEFORE_BREAK, "overview")).alias("first"),
        when(
            is_second,
            struct("row_pos", *map(_get_shifted_column, ("overview", *_AFTER_BREAK))),
        ).alias("second"),
    )
    is_unambiguous = (count("first") == 1) & (count("second") == 1)
    pairs = (
        drop_nulls(fragments, "title")
        .groupBy("title")
        .agg(
            F.max("first").alias("first"),
            F.max("second").alias("second"),
            is_unambiguous.alias("unambiguous"),
        )
    )
    return pairs.filter("unambiguous").selectExpr(
        "first.row_pos",
        "second.row_pos AS second_row_pos",
        *(f"first.{field}" for field in _BEFORE_BREAK),
        "concat_ws(char(10), first.overview, second.overview) AS overview",
        *(f"second.{field}" for field in _AFTER_BREAK),
    )


def explode_nested_fields(films: DataFrame) -> DataFrame:
    """Explode a catalog's :data:`NESTED_FIELDS` into a bridge table for joining and grouping.

    Returns one row per ``kaggle_id``, ``field`` and list position (``place``), with the entry's ``name`` and
    its id or code as ``entry_id``. The text resembles JSON but is not valid JSON, so each entry is parsed by regex.
    """

    def extract_value(key_pattern: str) -> Column:
        raw_value = regexp_extract(
            "entry",
            rf"[{{,]\s*'(?:{key_pattern})':\s*(-?\d+|{_QUOTED_STRING_PATTERN})",
            1,
        )
        return when(
            raw_value != "",
            regexp_replace(raw_value, r"""^['"]|\\(['"\\])|['"]\z""", "$1"),
        )

    unpivoted = films.select(
        "kaggle_id",
        stack_rows("field", ["text"], {field: [field] for field in NESTED_FIELDS}),
    )
    entries = unpivoted.select(
        "*",
        posexplode(regexp_extract_all("text", lit(_ENTRY_PATTERN), 0)).alias(
            "place", "entry"
        ),
    )
    return entries.select(
        "kaggle_id",
        "field",
        "place",
        extract_value(r"id|code|iso_\w+").alias("entry_id"),
        extract_value("name").alias("name"),
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film, retaining the versions that an overwrite or upsert would discard.

    Returns one row per ``id`` and date range in which the compared columns and catalog eligibility (``listed``)
    are unchanged. ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null for the current version.
    Only a film's latest row per day is used. Rows with a null id or export timestamp are ignored.
    """
    tracked_cols = ["listed", *COMPARED_COLUMNS]
    dated_updates = updates.dropna(subset=["id", "exported_at"]).withColumns(
        {"valid_from": to_date("exported_at"), "listed": is_catalog_eligible()}
    )
    daily_versions = deduplicate_keep_first(
        convert_fields(dated_updates),
        ["id", "valid_from"],
        [desc("exported_at"), desc("row_pos")],
    )
    # Each window partition has at most one row per day, regardless of how often the film is exported.
    film_window = Window.partitionBy("id").orderBy("valid_from")
    is_unchanged = struct(*tracked_cols).eqNullSafe(
        lag(struct(*tracked_cols)).over(film_window)
    )
    changes = daily_versions.withColumn("unchanged", is_unchanged).filter(
        "NOT unchanged"
    )
    return changes.select(
        "id",
        "valid_from",
        lead("valid_from").over(film_window).alias("valid_to"),
        *tracked_cols,
    )
