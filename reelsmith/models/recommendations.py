"""Recommend unrated films by combining recent popularity with collaborative filtering.

A score is the log of the film's trend (the time-decayed fraction of users who rated it highly) plus a weighted
prediction of how far above neutral the user would rate it. That prediction is the dot product of the user and film
factors. Alternating least squares (ALS) fits these to all ratings, so negative feedback counts as much as positive.

The top-k results are exact. All users first search a bounded shortlist of candidate films. Users for whom an upper
bound cannot rule out the remaining films then search those too, in bounded-size tiles (user block by film block).
Both searches use branch and bound on a k-d tree: the films are recursively split in half, and a subtree is pruned
for a user only if the upper bound on its scores is below that user's current k-th best score.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from reelsmith.operators.grouping import top_k_per_group
from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.ordering import number_sorted_rows, with_row_index
from reelsmith.operators.partitions import partitions_for
from reelsmith.plans.ratings import FAN_SCORE
from reelsmith.scratch import materialize, materialize_with_metric

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HALF_LIFE_SECONDS = 365 * 86_400

# Pseudocount that keeps the log trend finite for a film with no fans.
FAN_COUNT_PRIOR = 0.1

# Falls between two steps of the rating scale, so every centered rating is either positive or negative.
NEUTRAL_SCORE = 3.25

N_FACTORS = 4
REGULARIZATION = 0.2
N_ITERATIONS = 5

# Increase in a film's log-probability score per star of predicted rating.
PERSONALIZATION_WEIGHT = 3.0

_USERS_PER_BLOCK = 50_000
_FILMS_PER_TILE = 500_000
_FILMS_PER_PAGE = 32
_SHORTLIST_SIZE = 100_000

# Tolerance well above the floating-point rounding error of a score.
_ROUNDING_MARGIN = 1e-6


def _build_user_histories(ratings: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its ``user`` index and a ``history`` of one entry per film, using one shuffle."""
    by_pair = ratings.repartitionByRange("user_id").groupBy("user_id", "movie_id")
    deduplicated = by_pair.agg(
        avg("rating").alias("rating"), F.max("rated_at").alias("at")
    )
    entry = struct(
        "movie_id",
        "rating",
        when(col("rating") >= FAN_SCORE, col("at")).alias("liked_at"),
    )
    histories = deduplicated.groupBy("user_id").agg(
        collect_list(entry).alias("history")
    )
    return number_sorted_rows(
        histories.sortWithinPartitions("user_id"), "user", dense=True
    )


def _fit_factors(
    rated: DataFrame, n_rated: int, users: DataFrame, films: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and add the factors to ``users`` as ``taste`` and to ``films`` as ``traits``. ALS needs 32-bit ids."""
    films = with_row_index(films, ["movie_id"], "item")
    indexed_ratings = join_null_safe(rated, films.hint("shuffle_hash"), ["movie_id"])
    n_blocks = partitions_for(rated, n_rated)
    als = ALS(
        rank=N_FACTORS, maxIter=N_ITERATIONS, regParam=REGULARIZATION, seed=0
    ).setNumBlocks(n_blocks)
    centered_ratings = indexed_ratings.select(
        "user", "item", (col("rating") - NEUTRAL_SCORE).alias("rating")
    )
    model = als.fit(materialize(centered_ratings, "opinions", dense=True))
    return (
        users.join(model.userFactors.toDF("user", "taste").hint("merge"), "user").drop(
            "user"
        ),
        materialize(
            films.join(
                model.itemFactors.toDF("item", "traits").hint("merge"), "item"
            ).drop("item"),
            "films",
        ),
    )


def _to_factor_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert factor vectors to a matrix with one row per factor."""
    return (
        pc.list_flatten(vectors).to_numpy().reshape(-1, N_FACTORS).T.astype(np.float64)
    )


def _compute_score_upper_bounds(
    user_factors: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return each user's maximum score over the bounding box of the film ``points``.

    The terms are summed in the same order as for actual scores, so floating-point rounding is consistent.
    """
    low = points.min(axis=1, keepdims=True)
    high = points.max(axis=1, keepdims=True)
    return high[0] + PERSONALIZATION_WEIGHT * sum(
        np.maximum(user_factors * low[1:], user_factors * high[1:])
    )


def _search_top_k(
    user_factors: np.ndarray, points: np.ndarray, rated: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each user's top ``k`` unrated films. Unfilled slots score ``-inf``.

    A film's point is its log trend followed by its factors. ``rated`` encodes pairs as ``user * n_films + film``.
    """
    n_users = user_factors.shape[1]
    n_films = points.shape[1]
    rated = np.append(np.sort(rated), n_users * n_films)
    top_indices = np.zeros((n_users, k), np.int64)
    top_scores = np.full((n_users, k), -np.inf)
    dim_weights = np.append(
        1, PERSONALIZATION_WEIGHT * np.abs(user_factors).mean(axis=1)
    )
    stack = [
        (
            np.arange(n_films),
            np.arange(n_users),
            _compute_score_upper_bounds(user_factors, points),
        )
    ]
    while stack:
        films, users, bounds = stack.pop()
        users = users[bounds >= top_scores[users].min(axis=1, initial=np.inf)]
        if not len(users):
            continue
        active_factors, node_points = user_factors[:, users], points[:, films]
        if len(films) > _FILMS_PER_PAGE:
            split_dim = np.argmax(dim_weights * np.ptp(node_points, axis=1))
            halves = np.array_split(films[np.argsort(node_points[split_dim])], 2)
            children = [
                (
                    half,
                    users,
                    _compute_score_upper_bounds(active_factors, points[:, half]),
                )
                for half in halves
            ]
            stack += sorted(children, key=lambda child: child[2].mean())
        else:
            scores = node_points[0] + PERSONALIZATION_WEIGHT * sum(
                map(np.outer, active_factors, node_points[1:])
            )
            pair_keys = users[:, None] * n_films + films
            scores[rated[np.searchsorted(rated, pair_keys)] == pair_keys] = -np.inf
            candidates = np.hstack(
                [top_indices[users], np.broadcast_to(films, scores.shape)]
            )
            scores = np.hstack([top_scores[users], scores])
            order = np.lexsort((candidates, -scores))[:, :k]
            top_indices[users], top_scores[users] = np.take_along_axis(
                candidates, order, 1
            ), np.take_along_axis(scores, order, 1)
    return top_indices, top_scores


def _search_top_k_unrated(
    users: pa.Table, films: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_search_top_k`, excluding the films in each user's ``rated``. Ties go to the lower film index."""
    rated_lists = users["rated"].combine_chunks()
    rated_indices = (
        pc.index_in(rated_lists.flatten(), films["movie_id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    rated = (
        rated_lists.value_parent_indices().to_numpy() * films.num_rows + rated_indices
    )[rated_indices >= 0]
    points = np.vstack(
        [films["log_trend"].to_numpy(), _to_factor_matrix(films["traits"])]
    )
    return _search_top_k(_to_factor_matrix(users["taste"]), points, rated, k)


def _recommend_for_block(users: pa.Table, films: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` films, excluding those in the user's ``rated``. Ties go to the lower film id."""
    if not users.num_rows or not films.num_rows:
        return pa.table(
            [users["user_id"][:0], films["movie_id"][:0], np.zeros(0)],
            ["user_id", "movie_id", "score"],
        )
    films = films.sort_by("movie_id", null_placement="at_start")
    top_indices, scores = _search_top_k_unrated(users, films, min(k, films.num_rows))
    valid_slots = np.nonzero(scores > -np.inf)
    columns = [
        users["user_id"].take(valid_slots[0]),
        films["movie_id"].take(top_indices[valid_slots]),
        scores[valid_slots],
    ]
    return pa.table(columns, ["user_id", "movie_id", "score"])


def _l2_norm(vector_col: str) -> Column:
    return sqrt(
        sum(col(vector_col)[factor].cast("double") ** 2 for factor in range(N_FACTORS))
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)


def _recommend_from_shortlist(
    users: DataFrame, shortlist: DataFrame, others: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` films from ``shortlist`` as the ranked arrays ``movie_id`` and ``score``.

    ``taste`` and ``rated`` are set to null if no film in ``others`` can enter the user's top ``k``. This check uses
    the maximum factor norm per log-trend bucket, as a dot product never exceeds the product of the norms
    (Cauchy-Schwarz).
    """
    trend_buckets = others.groupBy(F.round("log_trend", 1)).agg(
        F.max("log_trend"), F.max(_l2_norm("traits"))
    )
    bucket_maxima = [
        (log_trend, norm) for _, log_trend, norm in trend_buckets.collect()
    ]
    films = shortlist.toArrow().sort_by("movie_id", null_placement="at_start")
    n_slots = k if bucket_maxima else min(k, films.num_rows)
    output_cols = ["user_id", "movie_id", "score", "taste", "rated"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(batches, _USERS_PER_BLOCK):
            top_indices, scores = _search_top_k_unrated(block, films, n_slots)
            scaled_user_norms = PERSONALIZATION_WEIGHT * np.linalg.norm(
                _to_factor_matrix(block["taste"]), axis=0
            )
            kth_scores = scores.min(axis=1, initial=np.inf)
            is_resolved = np.ones(block.num_rows, dtype=bool)
            for log_trend, norm in bucket_maxima:
                is_resolved &= (
                    kth_scores > log_trend + scaled_user_norms * norm + _ROUNDING_MARGIN
                )
            is_valid = scores > -np.inf
            offsets = pa.array(np.append(0, is_valid.sum(axis=1).cumsum()), pa.int32())
            flat_results = (
                films["movie_id"].combine_chunks().take(top_indices[is_valid]),
                scores[is_valid],
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values) for values in flat_results
            )
            unresolved = block.select(["taste", "rated"]).take(
                pa.array(np.arange(block.num_rows), mask=is_resolved)
            )
            yield from pa.table(
                [block["user_id"], *list_arrays, *unresolved.columns], output_cols
            ).combine_chunks().to_batches()

    schema_template = users.select(
        "user_id", "rated", array(lit(0.0)), "taste", "rated"
    ).toDF(*output_cols)
    return users.mapInArrow(
        search_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in schema_template.dtypes),
    )


def _hash_to_block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _best_of_tiles(
    users: DataFrame, films: DataFrame, n_user_blocks: int, k: int
) -> DataFrame:
    """Apply :func:`_recommend_for_block` to every (user block, film block) pair."""
    n_film_blocks = math.ceil(films.count() / _FILMS_PER_TILE)
    tile_cols = ["user_block", "film_block"]
    schema = f"user_id {dict(users.dtypes)['user_id']}, movie_id {dict(films.dtypes)['movie_id']}, score double"
    users = users.select(
        "user_id",
        "taste",
        "rated",
        _hash_to_block("user_id", n_user_blocks).alias("user_block"),
    )
    users = users.withColumn("film_block", _explode_block_ids(n_film_blocks))
    films = films.withColumn("user_block", _explode_block_ids(n_user_blocks))
    films = films.withColumn("film_block", _hash_to_block("movie_id", n_film_blocks))

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    n_partitions = min(
        n_user_blocks * n_film_blocks,
        int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    users, films = (
        df.repartition(n_partitions, *tile_cols).groupBy(*tile_cols)
        for df in (users, films)
    )
    return users.cogroup(films).applyInArrow(
        lambda left, right: _recommend_for_block(left, right, k), schema
    )


def _get_top_k_films(users: DataFrame, films: DataFrame, k: int) -> DataFrame:
    """Return ``user_id``, ``place``, ``movie_id`` and ``score`` for each user's overall top ``k`` unrated films."""
    films = films.select("movie_id", "traits", log("trend").alias("log_trend"))
    priority = col("log_trend") + PERSONALIZATION_WEIGHT * _l2_norm("traits")
    shortlist = materialize(
        films.orderBy(priority.desc(), "movie_id").limit(
            min(_SHORTLIST_SIZE, _FILMS_PER_TILE)
        )
    )
    remaining_films = join_null_safe(
        films, shortlist.select("movie_id"), ["movie_id"], "left_anti"
    )
    shortlist_recs = materialize(
        _recommend_from_shortlist(users, shortlist, remaining_films, k),
        "lists",
        dense=True,
    )

    exploded = shortlist_recs.select(
        "user_id", "taste", posexplode(arrays_zip("movie_id", "score"))
    )
    exploded = exploded.select(
        "user_id", (col("pos") + 1).alias("place"), "col.movie_id", "col.score", "taste"
    )
    top_k = exploded.filter("taste IS NULL").drop("taste")
    unresolved = shortlist_recs.filter("taste IS NOT NULL")
    if n_unresolved := unresolved.count():
        tile_recs = _best_of_tiles(
            unresolved,
            remaining_films,
            partitions_for(users, n_unresolved, _USERS_PER_BLOCK),
            k,
        )
        candidates = (
            exploded.filter("taste IS NOT NULL").drop("taste", "place").union(tile_recs)
        )
        top_k = top_k.unionByName(
            top_k_per_group(candidates, ["user_id"], [desc("score"), "movie_id"], k)
        )
    return top_k


def recommend_films(ratings: DataFrame, now: int, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` films among those rated only by other users, as of ``now`` (epoch seconds)."""
    histories = _build_user_histories(ratings)
    rated = histories.select("user", inline("history"))
    time_decay = F.pow(0.5, greatest(now - col("liked_at"), lit(0)) / HALF_LIFE_SECONDS)
    decayed_fan_count = F.sum(when(col("rating") >= FAN_SCORE, time_decay).otherwise(0))
    trend = (decayed_fan_count + FAN_COUNT_PRIOR) / (histories.count() + 1)
    films = rated.groupBy("movie_id").agg(
        trend.alias("trend"), count("*").alias("n_raters")
    )
    films, n_rated = materialize_with_metric(
        films, coalesce(F.sum("n_raters"), lit(0)), "trends"
    )
    if not n_rated:
        return ratings.select(
            "user_id", lit(1).alias("place"), "movie_id", lit(0.0).alias("score")
        )
    users = histories.select("user", "user_id", col("history.movie_id").alias("rated"))
    return _get_top_k_films(
        *_fit_factors(rated, n_rated, users, films.drop("n_raters")), k
    )
