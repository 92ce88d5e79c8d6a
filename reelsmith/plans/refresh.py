"""Incrementally refresh a loaded target from a partial delivery, preserving records that are not in the delivery.

A stored page may match newly delivered metadata, and vice versa, so the catalog alone is not enough state
for a refresh. The target therefore also stores the current page per IMDb id and the current metadata row
per film, and the catalog is rebuilt from those two tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from reelsmith.operators.chunks import compute_fingerprint
from reelsmith.operators.filters import drop_nulls
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.operators.joins import join_null_safe
from reelsmith.plans.catalog import join_cleaned_sources, reconcile
from reelsmith.plans.infoboxes import clean_infobox
from reelsmith.plans.loads import (
    MOVIES,
    RATINGS,
    LoadReport,
    parse_and_quarantine_delivery,
)
from reelsmith.plans.metadata import (
    clean_metadata,
    convert_fields,
    is_catalog_eligible,
    log_lossy_conversions,
)
from reelsmith.sources.delivery import Delivery
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import METADATA_FIELDS, RATING_TYPES, Sources

CATALOG_PAGES = "catalog_pages"
CATALOG_METADATA = "catalog_metadata"

BASE, DELIVERY = "base", "delivery"


def _prepare_pages(records: DataFrame, origin: str) -> DataFrame:
    return (
        clean_infobox(records).drop("record_pos").withColumn("page_origin", lit(origin))
    )


def _get_latest_metadata(
    metadata: DataFrame, order_by: list[Column], origin: str
) -> DataFrame:
    """Return the latest typed row per id, regardless of catalog eligibility, so an ineligible row deletes its film."""
    latest = deduplicate_keep_first(
        drop_nulls(convert_fields(metadata), "id"), ["id"], order_by
    )
    return latest.select(*METADATA_FIELDS, lit(origin).alias("metadata_origin"))


def _merge_with_stored(
    target: ParquetTarget, table: str, incoming: DataFrame, key: str
) -> DataFrame:
    if not target.exists(table):
        return incoming
    combined = incoming.withColumn("age", lit(0)).unionByName(
        target.read(table).withColumn("age", lit(1))
    )
    return deduplicate_keep_first(combined, [key], ["age"]).drop("age")


def load_base(sources: Sources, target: ParquetTarget) -> LoadReport:
    """Run a full load, also storing the pages and metadata rows that later deliveries are merged into."""
    report = LoadReport()
    with report.stage("clean sources"):
        log_lossy_conversions(sources.metadata)
        pages = _prepare_pages(sources.records, BASE)
        films = _get_latest_metadata(sources.metadata, [desc("row_pos")], BASE)
    report.write(target.replace, CATALOG_PAGES, pages)
    report.write(target.replace, CATALOG_METADATA, films)
    movies = reconcile(
        join_cleaned_sources(
            target.read(CATALOG_PAGES), clean_metadata(sources.metadata)
        )
    )
    report.write(target.replace, MOVIES, movies)
    report.write(target.append, RATINGS, sources.ratings)
    return report


def apply_delivery(raw_delivery: Delivery, target: ParquetTarget) -> LoadReport:
    """Upsert the delivered pages and metadata as whole rows, rebuild ``movies``, and append the ratings.

    The target must be empty, or loaded by :func:`load_base` or this function. Every step is idempotent, so
    reapplying a delivery completes a failed run and is otherwise a no-op.
    """
    report = LoadReport()
    with report.stage("check target"):
        if target.exists(MOVIES) and not (
            target.exists(CATALOG_PAGES) and target.exists(CATALOG_METADATA)
        ):
            raise ValueError(
                f"table {MOVIES} was loaded without the sources that a refresh would rebuild it from"
            )
    incoming = parse_and_quarantine_delivery(raw_delivery, target, report, once=True)
    with report.stage("merge sources"):
        log_lossy_conversions(incoming.metadata)
        pages = _merge_with_stored(
            target, CATALOG_PAGES, _prepare_pages(incoming.records, DELIVERY), "imdb_id"
        )
        films = _get_latest_metadata(
            incoming.metadata, [desc("file_id"), desc("record_no")], DELIVERY
        )
        films = _merge_with_stored(target, CATALOG_METADATA, films, "id")
        append_idempotent = partial(
            target.append, load_id=compute_fingerprint(incoming.ratings).fingerprint
        )
    report.write(target.replace, CATALOG_PAGES, pages)
    report.write(target.replace, CATALOG_METADATA, films)
    movies = reconcile(
        join_cleaned_sources(
            target.read(CATALOG_PAGES),
            target.read(CATALOG_METADATA).filter(is_catalog_eligible()),
        )
    )
    report.write(target.replace, MOVIES, movies)
    report.write(append_idempotent, RATINGS, incoming.ratings.select(*RATING_TYPES))
    return report


def with_provenance(movies: DataFrame, target: ParquetTarget) -> DataFrame:
    """Add the origin (base or delivery) of each film's page and metadata to a refreshed catalog."""
    page_origins = target.read(CATALOG_PAGES).select("imdb_id", "page_origin")
    metadata_origins = target.read(CATALOG_METADATA).selectExpr(
        "id AS kaggle_id", "metadata_origin"
    )
    return join_null_safe(
        join_null_safe(movies, page_origins, ["imdb_id"]),
        metadata_origins,
        ["kaggle_id"],
    )
