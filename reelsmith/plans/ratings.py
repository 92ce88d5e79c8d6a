"""Rating validation rules and rating counts per film and score.

Ratings are by far the largest source and can be heavily skewed toward a single film, so they are always
aggregated first, with partial aggregation in each task, and only the resulting counts are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit

from reelsmith.functions.basics import named
from reelsmith.functions.casts import coerce_whole
from reelsmith.functions.dates import MAX_EPOCH_SECONDS
from reelsmith.operators.grouping import build_crosstab, pivot_counts
from reelsmith.operators.joins import left_join_lookup
from reelsmith.operators.ordering import with_row_index

SCORES = tuple(half_steps / 2 for half_steps in range(1, 11))
LOWEST_SCORE = SCORES[0]
HIGHEST_SCORE = SCORES[-1]
FAN_SCORE = 4.0

_SCORE_COLUMN_PREFIX = "rating_"


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_valid_score() -> Column:
    """Check whether a row has a user ID, a movie ID and a score within the valid range."""
    return has_ids() & F.col("rating").between(LOWEST_SCORE, HIGHEST_SCORE)


def has_valid_timestamp() -> Column:
    """Check whether ``rated_at`` is plausible as epoch seconds, rejecting 0 and millisecond values."""
    return F.col("rated_at").between(1, MAX_EPOCH_SECONDS)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null IDs, a valid score and a valid timestamp."""
    return ratings.filter(has_valid_score() & has_valid_timestamp())


def build_score_crosstab(
    ratings: DataFrame, scores: Sequence[float] | None = None
) -> DataFrame:
    """Count ratings with a non-null user per ``movie_id``, pivoted by score into columns like ``rating_0.5``.

    If ``scores`` is omitted, there is one column per distinct score, in ascending order.
    """
    return pivot_counts(
        ratings, "movie_id", "rating", "user_id", scores, _SCORE_COLUMN_PREFIX
    )


def join_catalog_with_ratings(
    catalog: DataFrame, ratings: DataFrame, scores: Sequence[float] | None = None
) -> DataFrame:
    """Left join the :func:`build_score_crosstab` counts onto the catalog, filling missing counts with 0."""
    crosstab = build_crosstab(ratings, "movie_id", "rating", "user_id", scores)
    join_key = (
        coerce_whole(F.col("kaggle_id"))
        if ("kaggle_id", "string") in catalog.dtypes
        else F.col("kaggle_id")
    )
    joined = left_join_lookup(
        catalog.withColumn("movie_id", join_key), crosstab.rows, "movie_id"
    ).drop("movie_id")
    return crosstab.widen(joined, _SCORE_COLUMN_PREFIX, absent=0)


def plain_score_name(score: float) -> str:
    """Return a column name for ``score`` that needs no quoting, e.g. ``rating_0_5``."""
    return f"{_SCORE_COLUMN_PREFIX}{score}".replace(".", "_")


def align_to_score_schema(counts: DataFrame, absent: int | None) -> DataFrame:
    """Align the score columns to a fixed schema: exactly the ten :data:`SCORES`, named by :func:`plain_score_name`.

    Missing score columns are filled with ``absent``.
    """

    def get_count_column(score: float) -> Column:
        col = f"{_SCORE_COLUMN_PREFIX}{score}"
        return named(col) if col in counts.columns else lit(absent).cast("long")

    other_cols = [
        col for col in counts.columns if not col.startswith(_SCORE_COLUMN_PREFIX)
    ]
    return counts.select(
        *other_cols,
        *(get_count_column(score).alias(plain_score_name(score)) for score in SCORES),
    )


def index_order() -> list[Column]:
    """Return the sort keys for the ratings row index: user, film, timestamp and score."""
    return [
        asc_nulls_last(col) for col in ("user_id", "movie_id", "rated_at", "rating")
    ]


def with_rating_index(ratings: DataFrame) -> DataFrame:
    """Prepend a contiguous ``index`` column, ordered by user, film, timestamp and score."""
    return with_row_index(ratings, index_order())
