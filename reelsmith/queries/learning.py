"""Scores, predictions and recommendations from models trained on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.models import (
    false_matches,
    key_synonyms,
    rating_bias,
    recommendations,
    revenue,
)
from reelsmith.models.evaluation import START_OF_2018, split_by_time
from reelsmith.plans.catalog import clean_and_join_sources
from reelsmith.plans.metadata import clean_metadata
from reelsmith.sources.delivery import read_delivered_records
from reelsmith.sources.tables import read_film_sources, read_records, read_table


def rater_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's score adjusted for rater bias."""
    return rating_bias.compute_rater_adjusted_scores(
        read_table(spark, data_dir, "ratings")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from 2018 onward using earlier ratings, and log the prediction error."""
    predictions, _ = rating_bias.predict_later_ratings(
        read_table(spark, data_dir, "ratings")
    )
    return predictions


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten films each user has not rated, training on the ratings before 2018."""
    train_ratings, _ = split_by_time(read_table(spark, data_dir, "ratings"))
    return recommendations.recommend_films(train_ratings, now=START_OF_2018)


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for every film with a budget, and log the error on held-out films."""
    estimates, _ = revenue.estimate_revenue(
        clean_metadata(read_table(spark, data_dir, "film_metadata"))
    )
    return estimates


def suggest_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the known fields that each new key in the later crawl most likely maps to."""
    return key_synonyms.suggest_key_synonyms(
        read_records(spark, data_dir), read_delivered_records(spark, data_dir)
    )


def score_false_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each matched pair links two different films, with the supporting evidence."""
    return false_matches.score_false_matches(
        clean_and_join_sources(*read_film_sources(spark, data_dir))
    )
