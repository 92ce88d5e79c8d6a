"""Pre-load data quality checks for raw metadata, raw ratings and whole deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    desc,
    lit,
    size,
    when,
)

from reelsmith.functions.basics import stack_rows
from reelsmith.functions.csv_text import csv_fields
from reelsmith.operators.ordering import with_exclusive_prefix_sums
from reelsmith.operators.profile import union_with_labels
from reelsmith.plans.metadata import is_catalog_eligible
from reelsmith.plans.rating_files import count_lines_by_file
from reelsmith.plans.ratings import SCORES, has_ids, has_valid_timestamp
from reelsmith.sources import delivery
from reelsmith.sources.tables import RATING_TYPES


def count_flag_values(metadata: DataFrame) -> DataFrame:
    """Count the values of ``adult``, and of ``video`` in catalog-eligible rows, with their frequency rank as ``place``.

    Malformed records shift free text into the flag columns, so their cardinality is unbounded.
    """
    flags = {"adult": ["adult"], "video": [when(is_catalog_eligible(), col("video"))]}
    values = metadata.select(stack_rows("column_name", ["flag_value"], flags)).dropna()
    counts = values.groupBy("column_name", "flag_value").agg(count("*").alias("n_rows"))
    ranked = with_exclusive_prefix_sums(
        counts, [desc("n_rows"), "flag_value"], {"place": lit(1)}, ["column_name"]
    )
    return ranked.withColumn("place", col("place") + 1)


def check_rating_quality(ratings: DataFrame) -> DataFrame:
    """Count the ratings that fail each check: nulls, invalid scores, invalid timestamps and duplicates.

    All checks share a single scan. Ratings are aggregated by distinct row, then by user and film, then
    globally, with the counts rolled up at each level.
    """
    row_checks = {
        "null_user": col("user_id").isNull(),
        "null_film": col("movie_id").isNull(),
        "null_rating": col("rating").isNull(),
        "null_time": col("rated_at").isNull(),
        "off_scale": ~col("rating").isin(*SCORES),
        "odd_time": ~has_valid_timestamp(),
    }
    n_copies = col("copies")
    user_film_counts = (
        ratings.groupBy(*RATING_TYPES)
        .agg(count("*").alias("copies"))
        .groupBy("user_id", "movie_id")
        .agg(
            *(
                F.sum(when(failed, n_copies)).alias(name)
                for name, failed in row_checks.items()
            ),
            F.sum(n_copies - 1).alias("exact_repeat"),
            when(has_ids(), F.sum(n_copies) - 1).alias("repeated_pair"),
            F.sum(n_copies).alias("n_rows"),
        )
    )
    check_names = [*row_checks, "exact_repeat", "repeated_pair"]
    totals = user_film_counts.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in (*check_names, "n_rows")
        )
    )
    return totals.select(
        stack_rows("check_name", ["n_failed"], {name: [name] for name in check_names}),
        "n_rows",
    )


def _summarize_file_status(
    files: DataFrame,
    n_records: Column,
    n_suspect: Column,
    rejection_reason: Column | None = None,
) -> DataFrame:
    file_counts = files.withColumns(
        {
            "n_records": coalesce(n_records.cast("long"), lit(0)),
            "n_suspect": coalesce(n_suspect.cast("long"), lit(0)),
        }
    )
    status = (
        when(col("n_suspect") > 0, "suspect")
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    if rejection_reason is not None:
        status = coalesce(rejection_reason, status)
    return file_counts.select(
        "file_id", status.alias("status"), "n_records", "n_suspect"
    )


def validate_delivery(raw_delivery: delivery.Delivery) -> DataFrame:
    """Return each file's validation ``status``, record count and number of entries that appear malformed."""
    n_objects = array_size(array_compact("elements"))
    malformed_records = F.filter(
        "records", lambda record: size(csv_fields(record)) != size("header")
    )
    status_by_source = {
        "infobox_files": _summarize_file_status(
            delivery.parse_infobox_files(raw_delivery.infobox_files),
            n_objects,
            array_size("elements") - n_objects,
            when(col("elements").isNull(), "unreadable"),
        ),
        "metadata_files": _summarize_file_status(
            delivery.parse_metadata_files(raw_delivery.metadata_files),
            array_size("records"),
            array_size(malformed_records),
            when(~col("has_key"), "missing_key"),
        ),
        "rating_lines": _summarize_file_status(
            count_lines_by_file(delivery.parse_rating_lines(raw_delivery.rating_lines)),
            col("n_rows"),
            col("n_bad"),
        ),
    }
    return union_with_labels(status_by_source, "source")
