"""Queries that read, validate and load a raw delivery of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, lit, map_keys, struct

from reelsmith.operators.records import RECORD_COL
from reelsmith.plans import loads, rating_files, refresh, salvage, source_audit
from reelsmith.plans.infoboxes import string_of
from reelsmith.sources import delivery
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import read_for_parsing, read_sources, read_table

# Catalog columns that are cast from strings, mapped to their target types.
_CONVERTED_COLUMNS = {
    "kaggle_id": "bigint",
    "runtime": "double",
    "budget": "double",
    "revenue": "double",
    "release_date": "date",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}


def read_infobox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all readable JSON files with their positions. Unreadable files are quarantined."""
    files = delivery.parse_infobox_files(
        read_for_parsing(spark, data_dir, "infobox_files")
    )
    ParquetTarget.in_scratch(spark).append(
        loads.REJECTED_INFOBOX_FILES, delivery.get_rejected_infobox_files(files)
    )
    identifier_cols = [string_of(key) for key in ("url", "title", "imdb_link")]
    return delivery.extract_infobox_records(files).select(
        "file_id",
        "item_no",
        array_size(map_keys(RECORD_COL)).alias("n_keys"),
        *identifier_cols,
        "infobox",
    )


def read_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all metadata CSV files into string columns, regardless of each file's column order."""
    files = delivery.parse_metadata_files(
        read_for_parsing(spark, data_dir, "metadata_files")
    )
    return delivery.extract_metadata_rows(files)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed rating lines into typed rows. Malformed lines are quarantined."""
    lines = delivery.parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    ParquetTarget.in_scratch(spark).append(
        loads.REJECTED_RATING_LINES, delivery.get_rejected_rating_lines(lines)
    )
    return delivery.extract_rating_rows(lines)


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status, record count and number of entries that appear malformed."""
    return source_audit.validate_delivery(delivery.read_delivery(spark, data_dir))


def raw_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery end to end, and return the stored films with their stored rating counts."""
    target = ParquetTarget.in_scratch(spark)
    loads.run_delivery_load(delivery.read_delivery(spark, data_dir), target)
    movies = target.read(loads.MOVIES).selectExpr(
        "imdb_id",
        "kaggle_id",
        "title",
        "wikipedia_url",
        "runtime",
        "budget",
        "revenue",
        "release_date",
        "overview",
        "director",
        "writers",
    )
    return loads.count_stored_ratings(movies, target.read(loads.RATINGS))


def keep_text_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered catalog losslessly. Columns left as strings are returned with the suffix ``_text``."""
    target = ParquetTarget.in_scratch(spark)
    report = loads.LoadReport()
    sources = loads.parse_and_quarantine_delivery(
        delivery.read_film_delivery(spark, data_dir), target, report
    )
    loads.run_catalog_load(sources, target, loads.LoadOptions(keep_text=True), report)
    movies = target.read(loads.MOVIES)
    typed_and_text_cols = [
        (F.col(col) if (col, dtype) in movies.dtypes else lit(None).cast(dtype)).alias(
            col + suffix
        )
        for col, target_type in _CONVERTED_COLUMNS.items()
        for dtype, suffix in ((target_type, ""), ("string", "_text"))
    ]
    return movies.select("imdb_id", "title", "wikipedia_url", *typed_and_text_cols)


def delivery_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the base tables, merge the delivery into them, and return the stored films with their provenance."""
    target = ParquetTarget.in_scratch(spark)
    refresh.load_base(read_sources(spark, data_dir), target)
    refresh.apply_delivery(delivery.read_delivery(spark, data_dir), target)
    movies = target.read(loads.MOVIES).select(
        "kaggle_id",
        "imdb_id",
        "title",
        "wikipedia_url",
        "runtime",
        "budget",
        "revenue",
        "release_date",
        "vote_count",
        "director",
        "writers",
    )
    return loads.count_stored_ratings(
        refresh.with_provenance(movies, target), target.read(loads.RATINGS)
    )


def repair_delivered_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble delivered metadata records split across two rows, recovering their release dates."""
    files = delivery.parse_metadata_files(
        read_for_parsing(spark, data_dir, "metadata_files")
    )
    raw_metadata = delivery.extract_metadata_rows(files.filter("has_key")).withColumn(
        "row_pos", struct("file_id", "record_no")
    )
    return salvage.repair_broken_records(raw_metadata).drop("row_pos", "second_row_pos")


def rating_files_stop_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating files in strict mode up to the first invalid file, resume in permissive mode, and return the stored rows."""
    lines = read_table(spark, data_dir, "rating_lines")
    target = ParquetTarget.in_scratch(spark)
    rating_files.append_rating_files(lines, target, run_no=1, strict=True)
    rating_files.append_rating_files(lines, target, run_no=2, strict=False)
    return target.read(loads.RATINGS)


def rating_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rating files, and return the audit log: each file's row count, reject count and row range in the table."""
    target = ParquetTarget.in_scratch(spark)
    rating_files.append_and_log(read_table(spark, data_dir, "rating_lines"), target)
    return target.read(rating_files.LOAD_LOG).drop("loaded_at", "elapsed_seconds")
