"""Evaluate models on held-out data."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt

from reelsmith.plans.ratings import valid_ratings

logger = logging.getLogger(__name__)

START_OF_2018 = 1_514_764_800


class HeldOutError(NamedTuple):
    """The held-out RMSE of a model and of a baseline that always predicts the training mean."""

    n_rows: int
    model_rmse: float | None
    constant_rmse: float | None


def split_by_time(
    ratings: DataFrame, cutoff: int = START_OF_2018
) -> tuple[DataFrame, DataFrame]:
    """Split the valid ratings into a training set (before ``cutoff``) and a held-out set (at or after it)."""
    valid = valid_ratings(ratings)
    return valid.filter(col("rated_at") < cutoff), valid.filter(
        col("rated_at") >= cutoff
    )


def evaluate_rmse(
    name: str,
    held_out: DataFrame,
    actual: Column,
    predicted: Column,
    baseline: float | None,
) -> HeldOutError:
    """Compute and log the RMSE of ``predicted`` and of the constant ``baseline`` on the ``held_out`` rows."""
    rmse_exprs = [
        sqrt(avg((actual - estimate) ** 2))
        for estimate in (predicted, lit(baseline).cast("double"))
    ]
    metrics = HeldOutError(*held_out.agg(count("*"), *rmse_exprs).first())
    logger.info(
        "%s: over %d held-out rows the error is %s, against %s for the training mean",
        name,
        *metrics,
    )
    return metrics
