"""Model each rating as a global mean plus a film bias and a user bias, stored as offsets.

The offsets are fitted alternately, each as the damped mean of the residuals given the other. This
separates film quality from rater bias, and it predicts unseen ratings well in the typical sparse
case where most users have rated only a few films.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from reelsmith.models.evaluation import (
    START_OF_2018,
    HeldOutError,
    evaluate_rmse,
    split_by_time,
)
from reelsmith.operators.joins import SaltedKey, left_join_lookup
from reelsmith.operators.partitions import partitions_for
from reelsmith.plans.ratings import HIGHEST_SCORE, LOWEST_SCORE, has_valid_score
from reelsmith.scratch import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

# Regularization: shrinks each offset towards 0, as if it had this many extra ratings with zero residual.
DAMPING = 5

# Broadcasting this many offsets takes about 100 MB per executor.
MAX_BROADCAST_FILMS = 2_000_000

_USER, _FILM = "user_id", "movie_id"


@dataclass(frozen=True)
class BiasModel:
    """``films`` and ``users`` hold an ``offset`` per key; ``films`` also has ``n_ratings`` and ``mean_rating``."""

    mean: float
    films: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``. Unseen users and films get an offset of 0."""
        for key, offsets in ((_FILM, self.films), (_USER, self.users)):
            pairs = left_join_lookup(
                pairs, offsets.select(key, col("offset").alias(f"_{key}")), key
            )
        prediction = (
            self.mean + coalesce(f"_{_FILM}", lit(0)) + coalesce(f"_{_USER}", lit(0))
        )
        clipped = least(greatest(prediction, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
        return pairs.withColumn("predicted_rating", clipped).drop(
            f"_{_FILM}", f"_{_USER}"
        )


@dataclass(frozen=True)
class _PartitionedRatings:
    """Ratings partitioned and sorted by one join key, so that each iteration's join shuffles only the offsets."""

    salted: SaltedKey
    n_partitions: int
    rows: DataFrame

    def with_offsets(self, offsets: DataFrame) -> DataFrame:
        replicated = self.salted.replicate(offsets.select(self.salted.key, "offset"))
        copartitioned = replicated.repartition(self.n_partitions, *self.salted.columns)
        return self.rows.join(copartitioned.hint("merge"), self.salted.columns)

    def with_few_offsets(self, key: str, offsets: DataFrame) -> DataFrame:
        return self.rows.join(broadcast(offsets.select(key, "offset")), key)


@contextmanager
def _partition_ratings(
    scores: DataFrame, key: str, n_partitions: int
) -> Iterator[_PartitionedRatings]:
    salted_key = SaltedKey.measure(scores, key, n_partitions)
    partitioned = salted_key.spread(scores).repartition(
        n_partitions, *salted_key.columns
    )
    cached = partitioned.sortWithinPartitions(*salted_key.columns).persist()
    try:
        yield _PartitionedRatings(salted_key, n_partitions, cached)
    finally:
        cached.unpersist()


def fit_biases(
    ratings: DataFrame,
    sweeps: int,
    damping: float = DAMPING,
    max_broadcast_films: int = MAX_BROADCAST_FILMS,
) -> BiasModel:
    """Fit the model in ``sweeps`` iterations, each updating all film offsets and then all user offsets.

    If the film offsets are small enough to broadcast, the ratings are partitioned by user once and not reshuffled.
    Otherwise a second copy is partitioned by film, and each iteration shuffles partial sums between the two.
    """
    scores = ratings.select(_USER, _FILM, "rating")
    n_ratings = count("*").alias("n_ratings")
    mean_rating = avg("rating").alias("mean_rating")
    film_stats, (n_films, n_scores, mean) = materialize_with_metric(
        scores.groupBy(_FILM).agg(n_ratings, mean_rating),
        expr(
            "struct(count(*), coalesce(sum(n_ratings), 0), sum(n_ratings * mean_rating) / sum(n_ratings))"
        ),
        "films",
    )
    if mean is None:
        mean = (LOWEST_SCORE + HIGHEST_SCORE) / 2
    offset_expr = (
        F.sum(col("rating") - mean - col("offset")) / (count("*") + damping)
    ).alias("offset")
    n_partitions = partitions_for(scores, n_scores)

    with ExitStack() as stack:
        by_user = stack.enter_context(_partition_ratings(scores, _USER, n_partitions))
        if n_films <= max_broadcast_films:
            with_film_offsets = partial(by_user.with_few_offsets, _FILM)
        else:
            with_film_offsets = stack.enter_context(
                _partition_ratings(scores, _FILM, n_partitions)
            ).with_offsets

        # User offsets start at 0, so the initial film offsets can be computed from the unadjusted film means.
        shrinkage = col("n_ratings") / (col("n_ratings") + damping)
        films = film_stats.withColumn("offset", (col("mean_rating") - mean) * shrinkage)
        users = with_film_offsets(films).groupBy(_USER).agg(offset_expr)
        previous_films = film_stats
        for _ in range(sweeps - 1):
            films = materialize(
                by_user.with_offsets(users)
                .groupBy(_FILM)
                .agg(n_ratings, mean_rating, offset_expr)
            )
            release_scratch_tables(previous_films)
            previous_films = films
            users = with_film_offsets(films).groupBy(_USER).agg(offset_expr)
        return BiasModel(mean, films, materialize(users, "users"))


def compute_rater_adjusted_scores(ratings: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each film's unadjusted mean rating and its score adjusted for rater bias."""
    model = fit_biases(ratings.filter(has_valid_score()), sweeps)
    adjusted = (model.mean + col("offset")).alias("adjusted_score")
    return model.films.select(_FILM, "n_ratings", "mean_rating", adjusted)


def predict_later_ratings(
    ratings: DataFrame, cutoff: int = START_OF_2018, sweeps: int = 2
) -> tuple[DataFrame, HeldOutError]:
    """Train on the ratings before ``cutoff`` and predict every (user, film) pair rated at or after it."""
    training, held_out = split_by_time(ratings, cutoff)
    model = fit_biases(training, sweeps)
    predictions = materialize(
        model.predict(held_out.select(_USER, _FILM, "rating")), "predictions"
    )
    metrics = evaluate_rmse(
        "ratings", predictions, col("rating"), col("predicted_rating"), model.mean
    )
    return predictions.drop("rating").distinct(), metrics
