"""Queries that clean the two film sources and reconcile them into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsmith.functions.dates import (
    parse_duration_parts,
    extract_date,
    parse_mixed_date,
    total_minutes,
)
from reelsmith.operators.conversion import CONVERSION_SCHEMA
from reelsmith.operators.profile import create_report_df, union_with_labels
from reelsmith.plans import catalog, infobox_audit, infoboxes, metadata, salvage
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import read_film_sources, read_records, read_table


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each film page, with its IMDb id and the number of records sharing that id."""
    return infoboxes.build_film_index(read_records(spark, data_dir))


def normalize_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per infobox field, with synonyms merged and string-or-list values flattened to strings."""
    return infoboxes.explode_field_texts(read_records(spark, data_dir))


def fold_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each infobox's titles in other languages and scripts, as collected under ``alt_titles``."""
    return infoboxes.explode_alternate_titles(read_records(spark, data_dir))


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each infobox's box office and budget into dollar amounts."""
    money_cols = ("box_office", "budget")
    return infoboxes.with_parsed_fields(
        read_records(spark, data_dir), *money_cols
    ).select("record_pos", *money_cols)


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each infobox's first release date, as both raw text and a parsed date."""
    date_text = extract_date(infoboxes.text_of("Release date")).alias("date_text")
    raw_dates = read_records(spark, data_dir).select("record_pos", date_text)
    return raw_dates.withColumn("release_date", parse_mixed_date(col("date_text")))


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each infobox's running time into its hour and minute components and total minutes."""
    raw_durations = read_records(spark, data_dir).withColumn(
        "text", infoboxes.text_of("Running time")
    )
    parsed_durations = raw_durations.withColumn(
        "parts", parse_duration_parts(col("text"))
    )
    return parsed_durations.select(
        "record_pos", "parts.*", total_minutes(col("parts")).alias("running_time")
    )


def clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film page, with parsed amounts, date and duration, and credits as arrays."""
    return infoboxes.clean_infobox(read_records(spark, data_dir))


def infobox_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw infoboxes with one column per key, and report each column's completeness."""
    return infobox_audit.write_wide_table(
        read_records(spark, data_dir), ParquetTarget.in_scratch(spark)
    )


def prune_sparse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the films without the fields that are at least 90% null, and report the nulls per field."""
    return infobox_audit.write_dense_fields(
        read_records(spark, data_dir), ParquetTarget.in_scratch(spark)
    )


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed metadata without adult or malformed rows, logging a warning for each column with invalid values."""
    raw_metadata = read_table(spark, data_dir, "film_metadata")
    metadata.log_lossy_conversions(raw_metadata)
    return metadata.clean_metadata(raw_metadata)


def metadata_cast_or_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both metadata tables, casting only the columns that convert losslessly, and report which were cast."""
    target = ParquetTarget.in_scratch(spark)
    conversion_reports = {}
    for source in ("film_metadata", "metadata_updates"):
        typed_metadata, conversions = metadata.clean_metadata_lossless(
            read_table(spark, data_dir, source), "row_pos"
        )
        target.replace(source, typed_metadata)
        conversion_reports[source] = create_report_df(
            spark, conversions, CONVERSION_SCHEMA
        )
    return union_with_labels(conversion_reports, "source")


def metadata_strict_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily exports that convert without errors, and report the first error in each rejected export."""
    updates = read_table(spark, data_dir, "metadata_updates")
    return metadata.convert_exports_strictly(updates, ParquetTarget.in_scratch(spark))


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two sources on IMDb id and return their overlapping fields side by side."""
    return catalog.clean_and_join_sources(
        *read_film_sources(spark, data_dir)
    ).selectExpr(
        "row_pos",
        "record_pos",
        "imdb_id",
        "id",
        "title_wiki",
        "title_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        "release_date_wiki",
        "release_date_kaggle",
        "video",
    )


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31-column film catalog from the metadata, using the infoboxes to fill zero values and add credits."""
    return catalog.build_catalog(*read_film_sources(spark, data_dir))


def repair_broken_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble metadata records split across two rows, where the title match is unambiguous."""
    return salvage.repair_broken_records(read_table(spark, data_dir, "film_metadata"))


def catalog_nested_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalog film's collection, genres, companies, countries and languages into a bridge table."""
    return salvage.explode_nested_fields(
        catalog.build_deduplicated_catalog(
            catalog.clean_and_join_sources(*read_film_sources(spark, data_dir))
        )
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each film's title, amounts and release date from the metadata updates."""
    return salvage.build_version_history(
        read_table(spark, data_dir, "metadata_updates")
    )
