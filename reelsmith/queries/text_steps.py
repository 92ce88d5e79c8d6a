"""Queries that run a single record or text cleaning step and show its input alongside its output.

Use them to trace an unexpected catalog value back to the step that produced it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, map_keys, sort_array

from reelsmith.functions import casts, cells, dates, money, patterns, synonyms
from reelsmith.operators import columns, filters, profile, records
from reelsmith.operators.records import RECORD_COL
from reelsmith.plans import infoboxes, vocabulary
from reelsmith.plans.infoboxes import ALT_TITLES, resolve_field_cell
from reelsmith.sources.delivery import read_delivered_records
from reelsmith.sources.tables import read_records, read_table

_FULL_DATE_FORMATS = {
    "month_day_year": dates.DATE_PATTERNS[0],
    "year_month_day": dates.DATE_PATTERNS[1],
}


def _read_infobox_cells(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return read_records(spark, data_dir).select(
        "record_pos", resolve_field_cell(field).alias("cell")
    )


def _read_infobox_texts(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return read_records(spark, data_dir).select(
        "record_pos", infoboxes.text_of(field).alias("text")
    )


def _read_metadata_update_field(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    return read_table(spark, data_dir, "metadata_updates").select(
        "row_pos", col(field).alias("text")
    )


def _with_step_result(df: DataFrame, step_fn: Callable[[Column], Column]) -> DataFrame:
    return df.withColumn("result", step_fn(col("text")))


def _sorted_keys(map_col: str, name: str) -> Column:
    return sort_array(map_keys(map_col)).alias(name)


def filter_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that have a director and a link, and are excluded only because they are series."""
    required_keys = [vocabulary.LINK_KEY, vocabulary.SERIES_KEY]
    series_df = records.filter_by_keys(
        read_records(spark, data_dir), vocabulary.DIRECTOR_KEYS, required_keys
    )
    return series_df.select("record_pos", infoboxes.string_of("title"))


def fold_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys moved to each record's alternate-title map and the keys that remain."""
    split_df = records.move_keys_to_map(
        read_records(spark, data_dir), vocabulary.ALTERNATE_TITLE_KEYS, ALT_TITLES
    )
    return split_df.select(
        "record_pos",
        _sorted_keys(ALT_TITLES, "folded_keys"),
        _sorted_keys(RECORD_COL, "other_keys"),
    )


def merge_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's keys before and after merging synonyms."""
    merged_record = synonyms.merge_key_synonyms(col(RECORD_COL), vocabulary.SYNONYMS)
    records_df = read_records(spark, data_dir).withColumn("merged", merged_record)
    return records_df.select(
        "record_pos",
        _sorted_keys(RECORD_COL, "raw_keys"),
        _sorted_keys("merged", "merged_keys"),
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that contain each field after normalization."""
    fields_df = records.explode_records(
        infoboxes.normalize_records(read_records(spark, data_dir))
    )
    return fields_df.groupBy("field").agg(count("*").alias("n_records"))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw cells for the four release date keys as JSON strings."""
    keys = ["Release date", *vocabulary.SYNONYMS["Release date"]]
    return records.records_to_table(read_records(spark, data_dir), keys, as_json=True)


def non_string_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose director is not a string, with the value's type."""
    non_string_df = records.filter_non_strings(
        _read_infobox_cells(spark, data_dir, "Director"), "cell"
    )
    return non_string_df.select(
        "record_pos", cells.cell_kind(col("cell")).alias("kind")
    )


def value_counts_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by JSON-encoded country, treating a list as a single value."""
    return profile.value_counts(
        _read_infobox_cells(spark, data_dir, "Country"), "cell", drop_null=False
    )


def flatten_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's cast list into a comma-separated string."""
    starring_text = cells.flatten_text(col("cell"), ", ")
    return _read_infobox_cells(spark, data_dir, "Starring").select(
        "record_pos", starring_text.alias("text")
    )


def extract_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the IMDb ID from each link."""
    links_df = read_records(spark, data_dir).select(
        "record_pos", infoboxes.string_of(vocabulary.LINK_KEY).alias("text")
    )
    return _with_step_result(links_df, infoboxes.extract_id)


def collapse_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ranges in budget strings with their upper bound."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Budget"), money.collapse_range
    )


def strip_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip citation markers from each budget string."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Budget"), money.strip_citations
    )


def extract_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first amount from each box office string."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Box office"), money.extract_money
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each box office string as a number, if it starts with an amount that needs no cleaning."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Box office"), money.parse_money
    )


def clean_money_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page's budget cell to a numeric amount."""
    return columns.clean_money_column(
        _read_infobox_cells(spark, data_dir, "Budget"), "cell", "budget", citations=True
    )


def extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first date from each release date string."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Release date"), dates.extract_date
    )


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct extracted release date string with its record count and parsed date."""
    grouped = _read_infobox_texts(spark, data_dir, "Release date").groupBy(
        dates.extract_date(col("text")).alias("text")
    )
    return _with_step_result(
        grouped.agg(count("*").alias("n_records")), dates.parse_mixed_date
    )


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release date strings that match each of the two day-precision formats."""
    dates_df = _read_infobox_texts(spark, data_dir, "Release date").withColumnRenamed(
        "text", "Release date"
    )
    return profile.compute_pattern_coverage(
        dates_df, {"Release date": _FULL_DATE_FORMATS}
    )


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null release date strings that match neither day-precision format."""
    dates_df = filters.drop_nulls(
        _read_infobox_texts(spark, data_dir, "Release date"), "text"
    )
    return filters.filter_not_matching(dates_df, "text", _FULL_DATE_FORMATS.values())


def matches_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each running time string starts with a number of hours."""
    starts_with_hours = partial(
        patterns.matches_pattern, pattern=r"\d+\s*h", anchored=True
    )
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Running time"), starts_with_hours
    )


def extract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour and minute capture groups from each running time string."""
    extract_parts = partial(
        patterns.extract_groups,
        pattern=dates.DURATION_PATTERN,
        names=dates.DURATION_PARTS,
    )
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Running time"), extract_parts
    ).select("record_pos", "text", "result.*")


def parse_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each running time string into minutes."""
    return _with_step_result(
        _read_infobox_texts(spark, data_dir, "Running time"), dates.parse_minutes
    )


def clean_infobox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film in the later crawl, with its source file and position."""
    films_df = infoboxes.clean_infobox(read_delivered_records(spark, data_dir))
    return films_df.select("record_pos.*", "*").drop("record_pos")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each budget in the metadata updates to a number, or null if it cannot be parsed."""
    return _with_step_result(
        _read_metadata_update_field(spark, data_dir, "budget"), casts.coerce_numeric
    )


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video flag in the metadata updates to a boolean."""
    return _with_step_result(
        _read_metadata_update_field(spark, data_dir, "video"), casts.flag_to_boolean
    )


def parse_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each release date in the metadata updates as an ISO date, or null if it is invalid."""
    return _with_step_result(
        _read_metadata_update_field(spark, data_dir, "release_date"),
        dates.parse_iso_date,
    )


def cast_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exported budgets that are numeric or missing-value markers. Any other value would fail the job."""
    text = col("text")
    is_castable = (
        casts.coerce_numeric(text).isNotNull() | casts.null_if_missing(text).isNull()
    )
    return _with_step_result(
        _read_metadata_update_field(spark, data_dir, "budget").filter(is_castable),
        partial(casts.cast_strict, dtype="double"),
    )


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each user's first and last rating."""
    rated_ts = dates.epoch_to_timestamp(col("rated_at"))
    ratings_by_user = read_table(spark, data_dir, "ratings").groupBy("user_id")
    return ratings_by_user.agg(
        F.min(rated_ts).alias("first_rated"), F.max(rated_ts).alias("last_rated")
    )
