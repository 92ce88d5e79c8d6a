"""Profiling and data quality queries for the individual sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.distributions import describe_numeric, compute_histogram
from reelsmith.operators.filters import filter_not_in
from reelsmith.operators.ordering import sample_rows
from reelsmith.operators.profile import profile_schema, union_with_labels
from reelsmith.operators.sketches import approx_quartiles, find_frequent_values
from reelsmith.plans import infobox_audit, metadata, source_audit
from reelsmith.sources.delivery import read_delivered_records
from reelsmith.sources.tables import read_records, read_table, table_path

SAMPLE_SIZE = 5
FREQUENT_FILM_SHARE = 0.005


def infobox_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five raw infoboxes each from the start, middle and end of the crawl, in crawl order."""
    return infobox_audit.preview_records(read_table(spark, data_dir, "infoboxes"))


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money, date and duration cells that are lists, numbers or objects instead of strings."""
    return infobox_audit.find_non_string_cells(read_records(spark, data_dir))


def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money and running time cells that match each known format."""
    return infobox_audit.compute_format_coverage(read_records(spark, data_dir))


def unmatched_format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money and running time cells that match no known format."""
    return infobox_audit.find_unmatched_format_values(read_records(spark, data_dir))


def parse_loss_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parse failures by format, with an example and the share of the field's values affected."""
    return infobox_audit.profile_parse_failures(read_records(spark, data_dir))


def synonym_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find infobox values that are overwritten by a synonymous key in the same record."""
    return infobox_audit.find_synonym_overwrites(read_records(spark, data_dir))


def infobox_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect key drift between the current and later crawls. The pipeline ignores data under new keys."""
    return infobox_audit.detect_key_drift(
        read_records(spark, data_dir), read_delivered_records(spark, data_dir)
    )


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct text values in each infobox field."""
    return infobox_audit.estimate_field_cardinality(read_records(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored type and the non-null and null counts of every metadata and ratings column."""
    source_dfs = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in ("film_metadata", "ratings")
    }
    return union_with_labels(
        {name: profile_schema(df) for name, df in source_dfs.items()}, "source"
    )


def sample_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of five raw metadata rows."""
    return sample_rows(
        read_table(spark, data_dir, "film_metadata"), SAMPLE_SIZE, "row_pos"
    )


def metadata_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of the adult and video flags, ranked by frequency."""
    return source_audit.count_flag_values(read_table(spark, data_dir, "film_metadata"))


def corrupt_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt metadata rows, identified by an adult flag that is neither True nor False."""
    return filter_not_in(
        read_table(spark, data_dir, "film_metadata"), "adult", metadata.FLAG_VALUES
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all scores."""
    summary_df = describe_numeric(read_table(spark, data_dir, "ratings"), "rating")
    return summary_df.withColumnsRenamed(
        {stat: f"{stat}_rating" for stat in ("mean", "std", "min", "max")}
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of scores with ten equal-width bins between the minimum and maximum."""
    return compute_histogram(
        read_table(spark, data_dir, "ratings"), "rating"
    ).withColumnRenamed("n_values", "n_ratings")


def rating_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ratings and ratings with missing values, invalid scores or implausible timestamps."""
    return source_audit.check_rating_quality(read_table(spark, data_dir, "ratings"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each numeric measure in the metadata and ratings."""
    films_df = metadata.clean_metadata(read_table(spark, data_dir, "film_metadata"))
    film_stats_df = approx_quartiles(
        films_df,
        ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"],
    )
    return film_stats_df.unionByName(
        approx_quartiles(read_table(spark, data_dir, "ratings"), ["rating", "rated_at"])
    )


def approx_frequent_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that account for at least 0.5% of all ratings, with estimated counts."""
    return find_frequent_values(
        read_table(spark, data_dir, "ratings"), "movie_id", FREQUENT_FILM_SHARE
    )
