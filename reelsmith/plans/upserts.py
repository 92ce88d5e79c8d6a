"""Current-state tables, maintained by incremental upserts instead of full reloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from reelsmith.functions.basics import is_true
from reelsmith.operators.filters import drop_nulls
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.operators.joins import left_join_lookup
from reelsmith.plans.catalog import (
    MEASURES,
    build_deduplicated_catalog,
    join_cleaned_sources,
    reconcile,
)
from reelsmith.plans.infoboxes import clean_infobox
from reelsmith.plans.metadata import clean_metadata, convert_fields, is_catalog_eligible
from reelsmith.plans.ratings import valid_ratings
from reelsmith.sources.keyed import KeyedTable
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import METADATA_FIELDS, RATING_TYPES

CURRENT_METADATA = "current_metadata"
LATEST_RATINGS = "latest_ratings"

BASE = "base"
UPDATED = "updated"
INSERTED = "inserted"
STORED, DELIVERY = "stored", "delivery"

COMPARED_COLUMNS = ("imdb_id", "title", "runtime", "budget", "revenue", "release_date")


def _newest_first() -> list[Column]:
    """Return sort keys that order updates before the base export, then by descending export time and row position."""
    return [F.col("origin") == BASE, desc_nulls_last("exported_at"), desc("row_pos")]


def _prepare_versions(metadata: DataFrame, origin: Column) -> DataFrame:
    """Return typed film versions. Catalog-ineligible rows become ``removed`` tombstones that supersede older versions."""
    if "exported_at" not in metadata.columns:
        metadata = metadata.withColumn("exported_at", lit(None).cast("timestamp_ntz"))
    fields = [field for field in METADATA_FIELDS if field not in ("id", "adult")]
    tracking_cols = [
        origin.alias("origin"),
        "row_pos",
        (~is_catalog_eligible()).alias("removed"),
    ]
    return convert_fields(
        drop_nulls(metadata, "id").select("id", *fields, "exported_at", *tracking_cols)
    )


def metadata_table(target: ParquetTarget) -> KeyedTable:
    """Return the keyed table holding the latest version of each film, including tombstones."""
    return KeyedTable(target, CURRENT_METADATA, ["id"], _newest_first())


def merge_base_metadata(table: KeyedTable, metadata: DataFrame) -> None:
    """Initialize the table from a full export."""
    table.merge(_prepare_versions(metadata, lit(BASE)))


def merge_metadata_updates(
    table: KeyedTable, updates: DataFrame, has_base: bool = True
) -> None:
    """Upsert and soft-delete films. If ``has_base`` is set, read the table to distinguish updates from inserts."""
    origin = lit(INSERTED)
    if has_base:
        base_ids = (
            table.read()
            .filter(F.col("origin") != INSERTED)
            .select("id", lit(UPDATED).alias("known"))
        )
        updates = left_join_lookup(updates, base_ids, "id")
        origin = coalesce("known", origin)
    table.merge(_prepare_versions(updates, origin))


def drop_tombstones(versions: DataFrame) -> DataFrame:
    """Filter soft-deleted films out of the rows of :func:`metadata_table`."""
    return versions.filter(~F.col("removed")).drop("removed")


def preview_metadata_merge(metadata: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned metadata that merging ``updates`` would produce, without writing anything."""
    versions = _prepare_versions(metadata, lit(BASE)).unionByName(
        _prepare_versions(updates, lit(UPDATED))
    )
    return drop_tombstones(
        deduplicate_keep_first(versions, ["id"], _newest_first())
    ).drop("origin")


def diff_catalogs(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return the films that differ between two catalogs, each with one row per ``kaggle_id``.

    ``change`` is added, removed or changed. Changed films also have ``changed_columns`` and ``n_lost``, the
    number of values that became missing (null, or zero for measures). Measures are rounded to integers for comparison.
    """
    compared_values = struct(
        *(
            F.round(col).alias(col) if col in MEASURES else col
            for col in COMPARED_COLUMNS
        )
    )
    joined = old_catalog.select("kaggle_id", compared_values.alias("old")).join(
        new_catalog.select("kaggle_id", compared_values.alias("new")),
        "kaggle_id",
        "full",
    )
    before, after = F.col("old"), F.col("new")

    def has_value(version: Column, col: str) -> Column:
        return (
            is_true(version[col] != 0) if col in MEASURES else version[col].isNotNull()
        )

    changed_cols = [
        when(~before[col].eqNullSafe(after[col]), col) for col in COMPARED_COLUMNS
    ]
    n_lost = sum(
        (has_value(before, col) & ~has_value(after, col)).cast("int")
        for col in COMPARED_COLUMNS
    )
    is_matched = before.isNotNull() & after.isNotNull()
    return joined.select(
        "kaggle_id",
        when(is_matched, "changed")
        .when(before.isNull(), "added")
        .otherwise("removed")
        .alias("change"),
        when(is_matched, concat_ws(",", *changed_cols)).alias("changed_columns"),
        when(is_matched, n_lost).alias("n_lost"),
    ).filter(~F.col("changed_columns").eqNullSafe(""))


def preview_refresh(
    records: DataFrame, metadata: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the changes that rebuilding the catalog with ``updates`` would make. See :func:`diff_catalogs`."""
    films = clean_infobox(records)
    old_catalog = build_deduplicated_catalog(
        join_cleaned_sources(films, clean_metadata(metadata))
    )
    return diff_catalogs(
        old_catalog,
        reconcile(
            join_cleaned_sources(films, preview_metadata_merge(metadata, updates))
        ),
    )


def latest_ratings_table(target: ParquetTarget) -> KeyedTable:
    """Return the keyed table of the latest rating per user and film. Ties prefer the higher score, then the stored row."""
    latest_first = [desc("rated_at"), desc("rating"), F.col("origin") != STORED]
    return KeyedTable(target, LATEST_RATINGS, ["user_id", "movie_id"], latest_first)


def merge_ratings(table: KeyedTable, ratings: DataFrame, origin: str) -> None:
    """Upsert the valid ``ratings``, tagged with their ``origin``, and compact the table to one row per key."""
    table.merge(
        valid_ratings(ratings).select(*RATING_TYPES, lit(origin).alias("origin"))
    )
    table.fold()
