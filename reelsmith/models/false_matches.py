"""Estimate, without labels, the probability that a matched pair links two different films.

This is the record-linkage model of Fellegi and Sunter (1969). Each pair is reduced to a comparison
vector over five fields. The u-probabilities (agreement by chance) are estimated by comparing pages
with the metadata of unrelated films. The m-probabilities (agreement for true matches) and the false
match rate are then fitted by expectation maximization. Spark counts the pairs per agreement pattern;
as there are at most 4**5 patterns, the cost of the fit itself is independent of the data size.
"""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exp,
    lag,
    levenshtein,
    lit,
    log,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from reelsmith.plans.catalog import MEASURES
from reelsmith.plans.identity import normalize_title
from reelsmith.scratch import materialize_with_count

logger = logging.getLogger(__name__)

AGREEMENT_LEVELS = ("same", "near", "different", "unknown")
SAME, NEAR, DIFFERENT, UNKNOWN = range(len(AGREEMENT_LEVELS))
FIELDS = ("title", "year", *MEASURES)

# Inclusive upper bounds for the (same, near) levels: edit distance, difference in years, and ratio.
TITLE_EDIT_THRESHOLDS = (0, 2)
YEAR_DIFF_THRESHOLDS = (0, 2)
RATIO_THRESHOLDS = {
    "runtime": (1.03, 1.15),
    "budget": (1.05, 1.5),
    "revenue": (1.05, 1.5),
}

_ROWS_PER_SHUFFLED_GROUP = 10_000
_FIT_STEPS = 200


class LinkModel(NamedTuple):
    """The false match rate, and each field and agreement level's contribution to the log odds of a false match."""

    false_share: float
    weights: np.ndarray


def _agreement_level(distance: Column, thresholds: tuple[float, float]) -> Column:
    level = (
        when(distance <= thresholds[0], SAME)
        .when(distance <= thresholds[1], NEAR)
        .when(distance.isNotNull(), DIFFERENT)
    )
    return level.otherwise(UNKNOWN)


def _comparison_vector(left: Column, right: Column) -> Column:
    """Return the agreement level of two film records on each of the :data:`FIELDS`."""
    edit_distance = levenshtein(left["title"], right["title"], TITLE_EDIT_THRESHOLDS[1])
    levels = [
        _agreement_level(
            when(edit_distance < 0, math.inf).otherwise(edit_distance),
            TITLE_EDIT_THRESHOLDS,
        ),
        _agreement_level(F.abs(left["year"] - right["year"]), YEAR_DIFF_THRESHOLDS),
        *(
            _agreement_level(exp(F.abs(left[name] - right[name])), thresholds)
            for name, thresholds in RATIO_THRESHOLDS.items()
        ),
    ]
    return array(*levels)


def _film_attributes(
    title_col: str, release_date_col: str, measure_cols: list[str]
) -> Column:
    """Build a struct of one source's comparison fields. A measure of 0 means unknown, and its log is null."""
    return struct(
        nullif(normalize_title(F.col(title_col)), lit("")).alias("title"),
        year(release_date_col).alias("year"),
        *(
            log(col).alias(name)
            for name, col in zip(MEASURES, measure_cols, strict=True)
        ),
    )


def _count_patterns(comparisons: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct agreement patterns, one-hot encoded by field and known level, and their pair counts."""
    rows = sorted(comparisons.groupBy("levels").count().collect())
    levels = np.array([levels for levels, _ in rows], dtype=int).reshape(
        -1, len(FIELDS)
    )
    return np.eye(len(AGREEMENT_LEVELS))[levels][:, :, :UNKNOWN], np.array(
        [n for _, n in rows], dtype=float
    )


def fit_link_model(matched: DataFrame, unrelated: DataFrame) -> LinkModel:
    """Fit the model on the ``levels`` of matched and unrelated pairs. Unknown fields get zero weight."""
    # Pseudocounts smooth the estimates on sparse data. The prior is that most links are correct and agree.
    m_prior = np.array([8, 1.5, 0.5])
    u_prior = np.array([0.1, 0.4, 4.5])
    link_prior = (1, 19)

    def estimate_level_probs(
        patterns: np.ndarray, n_pairs: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        counts = np.einsum("p,pfl->fl", n_pairs, patterns) + prior
        return counts / counts.sum(axis=1, keepdims=True)

    u_probs = estimate_level_probs(*_count_patterns(unrelated), u_prior)
    patterns, n_pairs = _count_patterns(matched)
    n_false = np.zeros_like(n_pairs)
    for _ in range(_FIT_STEPS):
        false_share = (n_false.sum() + link_prior[0]) / (
            n_pairs.sum() + sum(link_prior)
        )
        weights = np.log(
            u_probs / estimate_level_probs(patterns, n_pairs - n_false, m_prior)
        )
        odds = (
            false_share
            / (1 - false_share)
            * np.exp(np.einsum("pfl,fl->p", patterns, weights))
        )
        n_false = n_pairs * odds / (1 + odds)
    return LinkModel(float(false_share), np.pad(weights, ((0, 0), (0, 1))))


def score_false_matches(pairs: DataFrame) -> DataFrame:
    """Return each pair with its per-field agreement levels, ``false_match_probability`` and ``likely_false``."""
    wiki_attrs = _film_attributes(
        "title_wiki",
        "release_date_wiki",
        [measure.infobox for measure in MEASURES.values()],
    )
    kaggle_attrs = _film_attributes(
        "title_kaggle",
        "release_date_kaggle",
        [measure.metadata for measure in MEASURES.values()],
    )
    id_cols = ["row_pos", "record_pos", "imdb_id", "title_wiki", "title_kaggle"]
    pair_attrs, n_pairs = materialize_with_count(
        pairs.select(*id_cols, wiki_attrs.alias("page"), kaggle_attrs.alias("row")),
        "pairs",
    )
    matched = pair_attrs.withColumn(
        "levels", _comparison_vector(F.col("page"), F.col("row"))
    )

    # Sample unrelated pairs by pairing each row with the previous one in hash order, within bounded-size groups.
    row_hash = xxhash64("row_pos")
    window = Window.partitionBy(
        pmod(row_hash, lit(1 + n_pairs // _ROWS_PER_SHUFFLED_GROUP))
    ).orderBy(row_hash)
    lagged = pair_attrs.withColumn(
        "other", lag(struct("record_pos", "row")).over(window)
    )
    unrelated = lagged.filter("record_pos != other.record_pos").select(
        _comparison_vector(F.col("page"), F.col("other.row")).alias("levels")
    )

    model = fit_link_model(matched, unrelated)
    logger.info(
        "about %.1f%% of %d matched pairs join different films",
        100 * model.false_share,
        n_pairs,
    )
    levels = [F.col("levels")[i] for i in range(len(FIELDS))]
    total_weight = sum(
        lit(weights)[level]
        for weights, level in zip(model.weights.tolist(), levels, strict=True)
    )
    probability = 1 / (
        1 + (1 - model.false_share) / model.false_share * exp(-total_weight)
    )
    return matched.select(
        *id_cols,
        *(
            lit(list(AGREEMENT_LEVELS))[level].alias(f"{name}_agreement")
            for name, level in zip(FIELDS, levels, strict=True)
        ),
        probability.alias("false_match_probability"),
        (probability > 0.5).alias("likely_false"),
    )
