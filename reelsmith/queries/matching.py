"""Cross-source match quality queries: value mismatches, unmatched records and false matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.plans import identity, match_audit
from reelsmith.plans.catalog import clean_and_join_sources
from reelsmith.sources.tables import read_film_sources, read_records, read_sources


def _read_matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_and_join_sources(*read_film_sources(spark, data_dir))


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each filtering, deduplication and matching step."""
    return match_audit.compute_filter_funnel(*read_sources(spark, data_dir))


def title_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched films whose title differs between the two sources."""
    return match_audit.find_title_mismatches(_read_matched_films(spark, data_dir))


def missing_titles_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report titles and release dates of matched films that are missing from either source."""
    return match_audit.find_missing_titles_and_dates(
        _read_matched_films(spark, data_dir)
    )


def bad_date_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false matches caused by a wrong link: page release date after 1996, metadata date before 1965."""
    return match_audit.find_bad_date_matches(_read_matched_films(spark, data_dir))


def numeric_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms comparing running time, budget and revenue between the two sources."""
    return match_audit.compute_measure_histograms(_read_matched_films(spark, data_dir))


def release_year_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram comparing release years between the two sources."""
    return match_audit.compute_release_year_histogram(
        _read_matched_films(spark, data_dir)
    )


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched films by language, or list of languages, in each source."""
    return match_audit.count_languages(*read_film_sources(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the merged films are constant and therefore carry no information."""
    return match_audit.profile_constant_catalog_columns(
        _read_matched_films(spark, data_dir)
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-source coverage of running time, budget and revenue, and agreement where both have a value."""
    return match_audit.compute_source_agreement(_read_matched_films(spark, data_dir))


def clip_source_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running times and amounts whose difference between the sources is an outlier."""
    return match_audit.clip_source_outliers(_read_matched_films(spark, data_dir))


def fallback_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied each film's running time, budget and revenue."""
    return match_audit.get_fallback_provenance(_read_matched_films(spark, data_dir))


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films in either source that have no match in the other."""
    return match_audit.find_unmatched_films(*read_film_sources(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate film IDs within the pages or within the metadata."""
    return match_audit.find_duplicate_keys(*read_film_sources(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated films that are missing from the catalog, with the orphaned ratings and the cause."""
    return match_audit.find_orphan_ratings(*read_sources(spark, data_dir))


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate matches for film pages without a link: same year and a title edit distance of at most 1."""
    return identity.find_title_match_candidates(*read_film_sources(spark, data_dir))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster film records into connected components by shared IMDb IDs and page URLs."""
    return identity.cluster_film_records(read_records(spark, data_dir))
