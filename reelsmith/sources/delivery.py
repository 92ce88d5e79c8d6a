"""Parsers for raw deliveries: source files that arrive as rows of text and may be malformed.

Bad input never raises, and a malformed file or line never affects the rows of another. Each source
has a parse function that validates every file or line. From its output, one function extracts the
valid rows and another returns the rejects with their reasons.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from reelsmith.functions.basics import all_of, pushdown_barrier, is_true
from reelsmith.functions.casts import is_missing_marker, null_if_missing
from reelsmith.functions.csv_text import csv_fields, split_csv_records
from reelsmith.functions.json_text import split_json_array
from reelsmith.operators.records import RECORD_COL, parse_records
from reelsmith.scratch import materialize
from reelsmith.sources.tables import (
    METADATA_FIELDS,
    RATING_HEADER,
    RATING_TYPES,
    read_for_parsing,
    read_table,
)

GOOD, BAD, SKIPPED = "good", "bad", "skipped"

_NUMERIC_PATTERNS = {"bigint": r"^-?[0-9]++\z", "double": r"^-?[0-9]++(?:\.[0-9]++)?\z"}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"([^,]*)"(?![^,])'


class Delivery(NamedTuple):
    """Raw text of the three sources: infobox JSON files, metadata CSV files and optional ratings CSV lines."""

    infobox_files: DataFrame
    metadata_files: DataFrame
    rating_lines: DataFrame | None = None


def parse_infobox_files(files_df: DataFrame) -> DataFrame:
    """Add an ``elements`` column (see ``split_json_array``), which is null if the file cannot be parsed."""
    return files_df.select(
        "*", pushdown_barrier(split_json_array(F.col("file_text"))).alias("elements")
    )


def extract_infobox_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``item_no``, ``infobox`` and ``record`` for each JSON object in the parseable files."""
    elements_df = parsed_df.select(
        "file_id", posexplode("elements").alias("item_no", "infobox")
    )
    objects_df = elements_df.dropna(subset="infobox").withColumn(
        "item_no", F.col("item_no").cast("long")
    )
    return parse_records(objects_df, "infobox")


def extract_crawl_records(parsed_df: DataFrame) -> DataFrame:
    """Return infobox records ready for cleaning, with ``file_id`` and ``item_no`` in a ``record_pos`` struct."""
    return extract_infobox_records(parsed_df).select(
        struct("file_id", "item_no").alias("record_pos"), RECORD_COL
    )


def get_rejected_infobox_files(parsed_df: DataFrame) -> DataFrame:
    """Return the unparseable files with their raw text and a rejection ``reason``."""
    text = F.col("file_text")
    reason = (
        when(~is_true(text.rlike(r"\S")), "empty file")
        .when(text.rlike(r"^\s*\["), "malformed or cut-off JSON array")
        .otherwise("not a JSON array")
    )
    return parsed_df.filter(F.col("elements").isNull()).select(
        "file_id", "file_text", reason.alias("reason")
    )


def parse_metadata_files(files_df: DataFrame) -> DataFrame:
    """Add ``header`` (column names), ``records`` (raw data rows) and ``has_key`` (header contains the join key)."""
    split_df = files_df.select(
        "*",
        pushdown_barrier(split_csv_records(coalesce("file_text", lit("")))).alias(
            "records"
        ),
    )
    return split_df.withColumns(
        {
            "header": csv_fields(get("records", 0)),
            "records": F.slice("records", 2, size("records")),
        }
    ).withColumn("has_key", is_true(array_contains("header", "imdb_id")))


def extract_metadata_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``record_no`` and the metadata fields as strings, resolved against each file's header."""
    field_indexes = transform(
        lit(list(METADATA_FIELDS)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    records_df = parsed_df.select(
        "file_id", field_indexes.alias("places"), "records"
    ).select("file_id", "places", posexplode("records").alias("record_no", "record"))
    split_df = records_df.select(
        "file_id",
        "record_no",
        "places",
        pushdown_barrier(csv_fields(F.col("record"))).alias("fields"),
    )
    ordered_fields = transform(
        "places", lambda index: null_if_missing(get("fields", index))
    )
    return split_df.select(
        "file_id", "record_no", pushdown_barrier(ordered_fields).alias("fields")
    ).selectExpr(
        "file_id",
        "CAST(record_no AS BIGINT) AS record_no",
        *(f"fields[{index}] AS {field}" for index, field in enumerate(METADATA_FIELDS)),
    )


def get_rejected_metadata_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that lack the ``imdb_id`` join key, with their raw text and a rejection ``reason``."""
    reason = when(F.col("header").isNull(), "empty file").otherwise(
        "header lacks imdb_id"
    )
    return parsed_df.filter(~F.col("has_key")).select(
        "file_id", "file_text", reason.alias("reason")
    )


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Add the four rating columns and a ``status``: good, bad, or skipped for headers and empty lines.

    Supports both batch and streaming DataFrames.
    """
    text = F.col("line_text")
    unquoted = when(
        text.contains('"'), regexp_replace(text, _QUOTED_FIELD_PATTERN, "$1")
    ).otherwise(text)
    raw_fields = {col: get("fields", index) for index, col in enumerate(RATING_TYPES)}
    typed_cols = {
        col: when(
            raw_fields[col].rlike(_NUMERIC_PATTERNS[dtype]),
            raw_fields[col].try_cast(dtype),
        )
        for col, dtype in RATING_TYPES.items()
    }
    all_fields_valid = all_of(
        F.col(col).isNotNull() | is_missing_marker(field)
        for col, field in raw_fields.items()
    )
    status = (
        when(text.isNull() | text.isin("", ",".join(RATING_HEADER)), SKIPPED)
        .when((size("fields") == len(RATING_TYPES)) & all_fields_valid, GOOD)
        .otherwise(BAD)
    )
    parsed_df = lines_df.withColumn("fields", split(unquoted, ",")).withColumns(
        typed_cols
    )
    validated_df = parsed_df.withColumn(
        "judged", pushdown_barrier(struct(*RATING_TYPES, status.alias("status")))
    )
    return validated_df.select(*lines_df.columns, "judged.*")


def has_status(status: str) -> Column:
    return F.col("status") == status


def extract_rating_rows(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and the rating columns for each valid line."""
    return parsed_df.filter(has_status(GOOD)).select(
        "file_id", "line_no", *RATING_TYPES
    )


def get_rejected_rating_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their position, raw text and a rejection ``reason``."""
    has_expected_field_count = size(split("line_text", ",")) == len(RATING_TYPES)
    reason = when(has_expected_field_count, "malformed field").otherwise(
        "wrong number of fields"
    )
    return parsed_df.filter(has_status(BAD)).select(
        "file_id", "line_no", "line_text", reason.alias("reason")
    )


def materialize_infobox_files(files_df: DataFrame) -> DataFrame:
    """Parse and materialize the infobox files so that valid rows and rejects can be read without reparsing."""
    parsed_df = parse_infobox_files(files_df)
    return materialize(
        parsed_df.withColumn("file_text", when(isnull("elements"), F.col("file_text"))),
        "infoboxes",
    )


def materialize_metadata_files(files_df: DataFrame) -> DataFrame:
    """Like :func:`materialize_infobox_files`, for metadata files. Both retain the raw text only for rejects."""
    parsed_df = parse_metadata_files(files_df)
    return materialize(
        parsed_df.withColumn("file_text", when(~F.col("has_key"), F.col("file_text"))),
        "metadata",
    )


def materialize_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Like :func:`materialize_infobox_files`, for rating lines. The output is partitioned by ``status``."""
    parsed_df = parse_rating_lines(lines_df).withColumn(
        "line_text", when(has_status(BAD), F.col("line_text"))
    )
    return materialize(parsed_df, "rating-lines", ["status"])


def read_film_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read the infobox and metadata delivery tables from ``data_dir``."""
    return Delivery(
        *(
            read_for_parsing(spark, data_dir, name)
            for name in ("infobox_files", "metadata_files")
        )
    )


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read all three delivery tables from ``data_dir``."""
    return read_film_delivery(spark, data_dir)._replace(
        rating_lines=read_table(spark, data_dir, "rating_lines")
    )


def read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``infobox_files`` table and return its records (see :func:`extract_crawl_records`)."""
    return extract_crawl_records(
        parse_infobox_files(read_for_parsing(spark, data_dir, "infobox_files"))
    )


def read_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``rating_lines`` table and return its valid ratings (see :func:`extract_rating_rows`)."""
    return extract_rating_rows(
        parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )
