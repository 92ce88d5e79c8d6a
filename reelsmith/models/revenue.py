"""Estimate missing revenues with a ridge regression of log revenue on the remaining metadata."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    year,
)

from reelsmith.functions.basics import is_true
from reelsmith.models.evaluation import HeldOutError, evaluate_rmse
from reelsmith.scratch import materialize_with_metric

TRAIN = "train"
HELD_OUT = "held_out"
UNKNOWN = "unknown"

# Hold out every fifth release year, which keeps a film's duplicate rows in the same split.
HELD_OUT_YEARS = 5

RIDGE_PENALTY = 0.05


def _build_features() -> Column:
    """Build the feature array, with log-scaled counts and amounts and a missing indicator per optional feature."""

    def log_if_positive(col: str) -> Column:
        return log(when(F.col(col) > 0, F.col(col)))

    optional_features = [
        log1p(when(F.col("popularity") >= 0, F.col("popularity"))),
        log_if_positive("vote_count"),
        log_if_positive("runtime"),
        when(
            (F.col("vote_average") > 0) & (F.col("vote_average") <= 10),
            F.col("vote_average"),
        ),
        (year("release_date") - 2000) / 10,
    ]
    return array(
        log_if_positive("budget"),
        F.col("belongs_to_collection").isNotNull().cast("double"),
        *(coalesce(feature, lit(0.0)) for feature in optional_features),
        *(feature.isNull().cast("double") for feature in optional_features),
    )


def estimate_revenue(cleaned_metadata: DataFrame) -> tuple[DataFrame, HeldOutError]:
    """Return the split (``role``) and ``predicted_revenue`` of every row with a budget, plus the held-out RMSE.

    Predictions are clipped to the range of training revenues, and are null if the training set is empty.
    """
    split = (
        when(~is_true(F.col("revenue") > 0), UNKNOWN)
        .when(year("release_date") % HELD_OUT_YEARS == 0, HELD_OUT)
        .otherwise(TRAIN)
    )
    films_with_budget = cleaned_metadata.filter("budget > 0").select(
        "row_pos", split.alias("role"), "revenue", _build_features().alias("inputs")
    )
    is_training = F.col("role") == TRAIN
    label = when(is_training, log("revenue"))
    films, (min_label, mean_label, max_label) = materialize_with_metric(
        films_with_budget,
        array(F.min(label), avg(label), F.max(label)),
        "revenue-inputs",
    )

    films = films.withColumn("features", array_to_vector(F.col("inputs")))
    if min_label == max_label:
        films = films.withColumn("prediction", lit(mean_label).cast("double"))
    else:
        regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
        films = regression.fit(
            films.filter(is_training).withColumn("label", label)
        ).transform(films)
        films = films.withColumn(
            "prediction", least(greatest("prediction", lit(min_label)), lit(max_label))
        )

    held_out = films.filter(F.col("role") == HELD_OUT)
    metrics = evaluate_rmse(
        "log revenue", held_out, log("revenue"), F.col("prediction"), mean_label
    )
    return (
        films.select(
            "row_pos", "role", "revenue", exp("prediction").alias("predicted_revenue")
        ),
        metrics,
    )
