"""Counts, rankings and trends over the catalog and the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelsmith.functions.dates import epoch_to_timestamp
from reelsmith.operators.grouping import count_by_group
from reelsmith.plans import reports
from reelsmith.plans.catalog import build_deduplicated_catalog, clean_and_join_sources
from reelsmith.plans.ratings import align_to_score_schema, build_score_crosstab
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import read_film_sources, read_table

RATING_CROSSTAB = "rating_counts"


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_deduplicated_catalog(
        clean_and_join_sources(*read_film_sources(spark, data_dir))
    )


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def rating_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating with its epoch seconds converted to a timestamp without time zone."""
    return _read_ratings(spark, data_dir).withColumn(
        "rated_time", epoch_to_timestamp(col("rated_at"))
    )


def rating_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null user ids and non-null timestamps per film and score."""
    counts = count_by_group(
        _read_ratings(spark, data_dir), ["movie_id", "rating"], ["user_id", "rated_at"]
    )
    return counts.withColumnsRenamed({"user_id": "n_ratings", "rated_at": "n_timed"})


def rating_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosstab of all rated films by all scores, and return it with the ten standard score columns."""
    target = ParquetTarget.in_scratch(spark)
    target.replace(
        RATING_CROSSTAB, build_score_crosstab(_read_ratings(spark, data_dir))
    )
    return align_to_score_schema(target.read(RATING_CROSSTAB), absent=None)


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, median and standard deviation of each catalog film's scores."""
    return reports.compute_film_rating_stats(
        _read_films(spark, data_dir), _read_ratings(spark, data_dir)
    )


def top_films_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films per genre, among those with at least 20 ratings."""
    return reports.get_top_films_per_genre(
        _read_films(spark, data_dir), _read_ratings(spark, data_dir)
    )


def credit_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film count, revenue and rating statistics for each director, writer, producer and cast member."""
    return reports.compute_credit_stats(
        _read_films(spark, data_dir), _read_ratings(spark, data_dir)
    )


def budget_return_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on budget by release year and budget order of magnitude."""
    return reports.compute_budget_return_by_year(_read_films(spark, data_dir))


def film_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's monthly and cumulative rating count and mean score."""
    return reports.compute_film_rating_history(_read_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each film, per year and over all time."""
    return reports.estimate_distinct_raters(_read_ratings(spark, data_dir))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's ten nearest neighbours by Jaccard similarity of the users who rated them highly."""
    return reports.find_similar_films(_read_ratings(spark, data_dir))
