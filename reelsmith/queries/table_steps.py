"""Queries that apply a single table operator to the film data, for designing or debugging a load.

Each query also serves as a usage example for the operator it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count

from reelsmith.operators import (
    columns,
    conversion,
    distributions,
    filters,
    grouping,
    joins,
    ordering,
    profile,
)
from reelsmith.plans import (
    catalog,
    infoboxes,
    loads,
    metadata,
    rating_files,
    ratings,
    upserts,
)
from reelsmith.sources.delivery import read_delivered_ratings
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import (
    RATING_TYPES,
    read_film_sources,
    read_records,
    read_sources,
    read_table,
)

_METADATA = "metadata"


def _read_cleaned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return infoboxes.clean_infobox(read_records(spark, data_dir))


def _metadata(
    spark: SparkSession, data_dir: str, table: str = "film_metadata"
) -> DataFrame:
    return metadata.clean_metadata(read_table(spark, data_dir, table))


def _read_matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_and_join_sources(*read_film_sources(spark, data_dir))


def _build_write_report(spark: SparkSession, report: loads.LoadReport) -> DataFrame:
    return profile.create_report_df(
        spark, report.writes, "table_name string, n_rows long"
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata rows that are excluded from the catalog as adult films."""
    return filters.filter_equals(
        read_table(spark, data_dir, "film_metadata"), "adult", "True", drop=True
    )


def outside_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings whose score is missing or not one of the ten valid values."""
    return filters.filter_not_in(
        read_table(spark, data_dir, "ratings"), "rating", ratings.SCORES
    )


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose page has a parseable box office value."""
    return filters.drop_nulls(
        _read_cleaned_pages(spark, data_dir), "box_office"
    ).select("record_pos", "imdb_id", "box_office")


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw metadata rows whose IMDb ID is null or empty."""
    return filters.filter_missing(
        read_table(spark, data_dir, "film_metadata"), "imdb_id"
    )


def disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose title differs from their original title."""
    titles_df = _metadata(spark, data_dir).select("row_pos", "title", "original_title")
    return filters.filter_column_mismatches(titles_df, "title", "original_title")


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched films with positive revenue and a box office below one billion."""
    amounts_df = _read_matched_films(spark, data_dir).select(
        "row_pos", "box_office", "revenue"
    )
    return filters.filter_bounds(
        amounts_df, above={"revenue": 0}, below={"box_office": 10**9}
    )


def drop_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop matches with incompatible release dates and return the rest."""
    valid_df = catalog.remove_bad_matches(_read_matched_films(spark, data_dir))
    return valid_df.select(
        "row_pos", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )


def select_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each matched film's production companies from both sources."""
    return columns.select_ordered(
        _read_matched_films(spark, data_dir),
        ["row_pos", "companies", "production_companies"],
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the ratings columns to match their CSV headers."""
    column_mapping = {
        "user_id": "userId",
        "movie_id": "movieId",
        "rated_at": "timestamp",
    }
    return columns.rename_columns(
        read_table(spark, data_dir, "ratings"), column_mapping
    )


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the parsed page columns to avoid name collisions with the metadata columns."""
    parsed_df = _read_cleaned_pages(spark, data_dir).select(
        "imdb_id", *infoboxes.PARSERS
    )
    return columns.prefix_columns(parsed_df, "infobox_", exclude=["imdb_id"])


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the cleaned page columns for which the metadata always takes precedence."""
    return columns.drop_columns(
        _read_cleaned_pages(spark, data_dir),
        ["title", "release_date", "languages", "companies"],
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the cleaned metadata columns that are at least 90% null."""
    return columns.drop_sparse_columns(_metadata(spark, data_dir), keep=["row_pos"])


def derive_where_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each film's directors into a byline, which is null rather than empty if the credit is missing."""
    credits_df = _read_cleaned_pages(spark, data_dir).select("record_pos", "director")
    return columns.derive_if_not_null(
        credits_df, "byline", "director", lambda names: concat_ws(", ", names), True
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null page amounts and running times with 0, the metadata's convention for unknown values."""
    return columns.fill_nulls(
        _read_cleaned_pages(spark, data_dir).select(
            "record_pos", "box_office", "budget", "running_time"
        ),
        0,
    )


def fallback_on_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched film's running time from the metadata, falling back to the page when it is 0."""
    durations_df = _read_matched_films(spark, data_dir).select(
        "row_pos", "runtime", "running_time"
    )
    return columns.fallback_on_zero(durations_df, "runtime", "running_time")


def cast_or_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast four columns of the metadata updates, leaving a column unchanged if casting would lose any value."""
    field_kinds = {
        field: metadata.FIELD_KINDS[field]
        for field in ("budget", "revenue", "popularity", "release_date")
    }
    updates_df = metadata.filter_eligible_rows(
        read_table(spark, data_dir, "metadata_updates")
    ).select("row_pos", *field_kinds)
    typed_df, _ = conversion.cast_if_lossless(updates_df, field_kinds, "row_pos")
    return typed_df


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page's title and budget to those of every metadata update for the same film."""
    pages_df = _read_cleaned_pages(spark, data_dir).select("imdb_id", "title", "budget")
    updates_df = _metadata(spark, data_dir, "metadata_updates").select(
        "imdb_id", "row_pos", "title", "budget"
    )
    return joins.join_with_suffixes(
        pages_df, updates_df, "imdb_id", ("_page", "_update"), match_nulls=False
    )


def left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's vote count and rating count. The rating count is null for unrated films."""
    counts_df = (
        read_table(spark, data_dir, "ratings")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    return joins.left_join_lookup(
        _metadata(spark, data_dir).select("row_pos", "id", "vote_count"),
        counts_df,
        "id",
        "movie_id",
    )


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned metadata by IMDb ID, keeping the first row, to avoid join fan-out."""
    return grouping.deduplicate_keep_first(
        _metadata(spark, data_dir), ["imdb_id"], ["row_pos"]
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null film IDs, scores and timestamps in each user's ratings."""
    return grouping.count_by_group(
        read_table(spark, data_dir, "ratings"),
        ["user_id"],
        ["movie_id", "rating", "rated_at"],
    )


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user, pivoted into one column for each of the ten scores."""
    ratings_df = read_table(spark, data_dir, "ratings")
    counts_df = grouping.pivot_counts(
        ratings_df, "user_id", "rating", "movie_id", ratings.SCORES
    )
    return counts_df.toDF("user_id", *map(ratings.plain_score_name, ratings.SCORES))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three sources."""
    table_names = ("infoboxes", "film_metadata", "ratings")
    return profile.row_counts(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and null values in every column of the cleaned pages."""
    return profile.count_nulls(_read_cleaned_pages(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and the non-null and null counts of every column of the cleaned metadata."""
    return profile.profile_schema(_metadata(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by original language, including nulls."""
    return profile.value_counts(
        _metadata(spark, data_dir), "original_language", drop_null=False
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of film popularity by original language."""
    return distributions.describe_numeric(
        _metadata(spark, data_dir), "popularity", ["original_language"]
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of running times with ten equal-width bins."""
    return distributions.compute_histogram(_metadata(spark, data_dir), "runtime")


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of budget and revenue with a bin width of $10 million."""
    return distributions.compute_histogram_2d(
        _metadata(spark, data_dir), "budget", "revenue", width=10**7
    )


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw metadata rows."""
    return ordering.first_rows(
        read_table(spark, data_dir, "film_metadata"), 5, ["row_pos"]
    )


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five delivered rating lines, to help spot a truncated transfer."""
    return ordering.last_rows(
        read_table(spark, data_dir, "rating_lines"), 5, ["file_id", "line_no"]
    )


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box office values of the films at positions 15 to 24 in crawl order."""
    return ordering.slice_rows(
        _read_cleaned_pages(spark, data_dir).select("record_pos", "box_office"),
        15,
        25,
        ["record_pos"],
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of five raw infoboxes."""
    return ordering.sample_rows(
        read_table(spark, data_dir, "infoboxes"), 5, "record_pos"
    )


def with_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based row index to the delivered ratings, ordered by file and line."""
    return ordering.with_row_index(
        read_delivered_ratings(spark, data_dir), ["file_id", "line_no"]
    )


def sink_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned pages to a new table and read it back."""
    target = ParquetTarget.in_scratch(spark)
    target.create("pages", _read_cleaned_pages(spark, data_dir))
    return target.read("pages")


def sink_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw metadata, overwrite that table with its own cleaned and upserted version, and read it back."""
    target = ParquetTarget.in_scratch(spark)
    target.replace(_METADATA, read_table(spark, data_dir, "film_metadata"))
    updated_df = upserts.preview_metadata_merge(
        target.read(_METADATA), read_table(spark, data_dir, "metadata_updates")
    )
    target.replace(_METADATA, updated_df.drop("row_pos"))
    return target.read(_METADATA)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the existing ratings and then the delivered ratings to one table, and read it back."""
    target = ParquetTarget.in_scratch(spark)
    target.append(loads.RATINGS, read_table(spark, data_dir, "ratings"))
    target.append(
        loads.RATINGS, read_delivered_ratings(spark, data_dir).select(*RATING_TYPES)
    )
    return target.read(loads.RATINGS)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row range that each daily export occupies when the exports are loaded in order."""
    return rating_files.rebuild_load_log(
        read_table(spark, data_dir, "metadata_updates"), "exported_at"
    )


def run_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog, excluding false matches, and report the number of rows written."""
    options = loads.LoadOptions(drop_bad_matches=True)
    report = loads.run_catalog_load(
        read_sources(spark, data_dir), ParquetTarget.in_scratch(spark), options
    )
    return _build_write_report(spark, report)


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the films, their counts per score and the ratings, with row indexes, and report the number of rows written."""
    options = loads.LoadOptions(row_index=True, rating_counts=True)
    report = loads.run_full_load(
        read_sources(spark, data_dir), ParquetTarget.in_scratch(spark), options
    )
    return _build_write_report(spark, report)
