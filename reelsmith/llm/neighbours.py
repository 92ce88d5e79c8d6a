"""Approximate nearest neighbour search by inner product, using inverted lists (IVF) and an adaptive dimension scan.

Each vector is assigned to the list of its nearest centroid. The lists are concatenated and split into equal-sized
shards, so small lists share a task and a large list is spread over many. Queries are cogrouped, in blocks of bounded
size, with the shards of the lists they probe. The probe count is tuned against brute force on a sample of the queries.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import (
    list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    sum_rows_by_group,
)
from reelsmith.llm.batches import Columns, arrow_schema, map_slices
from reelsmith.llm.dimension_scan import (
    TopKAccumulator,
    DimensionScan,
    paired_inner_products,
)
from reelsmith.scratch import (
    materialize,
    materialize_with_count,
    release_scratch_tables,
)

logger = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_MIN_SAMPLE_PER_LIST = 16
_KMEANS_STEPS = 10
_ROWS_PER_BATCH = 256
_SLICE_ROWS = 1024

# Within a shard, each query scans this many of its best lists first, to raise the pruning threshold for the rest.
_N_INITIAL_LISTS = 2


@dataclass(frozen=True)
class SearchOptions:
    """Search settings. Sizes are in vector components, so they bound memory regardless of dimensionality.

    Centroids are fitted on at most ``sample_values`` components, and a task holds about ``shard_values`` candidate
    components and ``block_queries`` queries. Half of the error budget ``1 - recall`` is allocated to unprobed lists
    and a tenth to scan pruning. Brute force runs on ``audit_queries`` queries: half tune the probe count, and half
    measure recall.
    """

    recall: float = 0.95
    block_width: int = 16
    sample_values: int = 1 << 21
    shard_values: int = 1 << 19
    block_queries: int = 1024
    audit_queries: int = 400
    seed: int = 0


class SearchResult(NamedTuple):
    """The result table, probes per query, total number of lists, and recall on the held-out audit queries."""

    table: DataFrame
    n_probes: int
    n_lists: int
    recall: float


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def _vector_type(df: DataFrame) -> str:
    """Return the type used to store and shuffle the first column. Floats are upcast only inside tasks."""
    return "array<float>" if df.dtypes[0][1] == "array<float>" else "array<double>"


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = named(vector_col).cast(_vector_type(df.select(named(vector_col))))
    vectors = df.select(vector.alias("vector"), named(id_col).cast("long").alias("id"))
    # Spark orders NaN above every other value, so the upper bound excludes it along with the infinities.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = array_size(array_compact("vector")) == array_size("vector")
    return vectors.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _deduplicate_by_id(vectors: DataFrame, n_dimensions: int) -> tuple[DataFrame, int]:
    grouped = vectors.filter(array_size("vector") == n_dimensions).groupBy("id")
    return materialize_with_count(
        grouped.agg(F.max("vector").alias("vector")).select("vector", "id"), "vectors"
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` rows deterministically by id hash."""
    uniform_hash = xxhash64("id") / 2.0**64 + 0.5
    return (
        vectors.filter(uniform_hash <= 2 * sample_size / n_rows)
        .orderBy(uniform_hash, "id")
        .limit(sample_size)
        .toArrow()
    )


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.split(vectors, range(_SLICE_ROWS, len(vectors), _SLICE_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _fit_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with Lloyd's k-means, initialized from the first rows of a randomly ordered sample."""
    centroids = sample[:n_lists]
    for _ in range(_KMEANS_STEPS):
        assignments = _nearest_centroid(sample, centroids)
        sizes = np.bincount(assignments, minlength=n_lists)[:, None]
        centroids = np.where(
            sizes > 0,
            sum_rows_by_group(sample, assignments, n_lists) / sizes.clip(min=1),
            centroids,
        )
    return centroids


def _assign_to_centroids(
    centroids: np.ndarray, vectors: pa.Array, ids: pa.Array
) -> Columns:
    return vectors, ids, _nearest_centroid(_to_matrix(vectors), centroids)


class _InvertedLists(NamedTuple):
    """The centroid and size of each inverted list, and the rows per shard of the concatenated lists."""

    centroids: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")

    def place(self, vectors: pa.Array, ids: pa.Array, lists: pa.Array) -> Columns:
        list_ids = lists.to_numpy()
        position = (mix64(ids.to_numpy()) % self.sizes[list_ids].view(np.uint64)).view(
            np.int64
        )
        return (
            vectors,
            ids,
            lists,
            (lengths_to_offsets(self.sizes)[list_ids] + position) // self.shard_rows,
        )

    def route(self, n_probes: int, k: int, queries: pa.Array, ids: pa.Array) -> Columns:
        """Return one row per query and shard, with the lists to probe in that shard, best first.

        Extra lists are probed as needed to cover more than k rows per query, if that many exist.
        """
        ranked_lists = self.by_promise(_to_matrix(queries))
        sizes = self.sizes[ranked_lists]
        is_probed = (np.arange(len(self.sizes)) < n_probes) | (
            sizes.cumsum(axis=1) - sizes <= k
        )
        query_idx, rank = np.nonzero(is_probed & (sizes > 0))
        list_ids = ranked_lists[query_idx, rank]
        offsets = lengths_to_offsets(self.sizes)
        first_shard = offsets[list_ids] // self.shard_rows
        n_shards = (offsets[list_ids + 1] - 1) // self.shard_rows - first_shard + 1
        route_keys = query_idx.repeat(n_shards) << 32 | concat_ranges(
            first_shard, n_shards
        )
        order = np.argsort(route_keys, kind="stable")
        unique_keys, n_lists = np.unique(route_keys, return_counts=True)
        lists = list_array(list_ids.repeat(n_shards)[order], n_lists)
        return (
            queries.take(unique_keys >> 32),
            ids.take(unique_keys >> 32),
            lists,
            unique_keys & 0xFFFFFFFF,
        )


def _top_k_to_columns(
    top_k: TopKAccumulator, query_ids: np.ndarray
) -> list[np.ndarray]:
    query_idx, slot_idx = np.nonzero(top_k.scores > -np.inf)
    return [
        query_ids[query_idx],
        top_k.ids[query_idx, slot_idx],
        top_k.scores[query_idx, slot_idx],
    ]


def _scan_shard(
    scan: DimensionScan, k: int, block: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return the top k candidates in one shard for each query in a block."""
    query_ids = block["query_id"].to_numpy()
    top_k = TopKAccumulator(len(block), k)
    if len(block) and len(shard):
        shard = shard.sort_by([("list", "ascending"), ("id", "ascending")])
        ids = shard["id"].to_numpy()
        lists = shard["list"].to_numpy()
        queries = _to_matrix(block["query"])
        vectors = _to_matrix(shard["vector"])
        rotated_queries = scan.rotate(queries)
        rotated_vectors = scan.rotate(vectors)

        probes = block["lists"].combine_chunks()
        n_probes = list_lengths(probes)
        scan_keys = (concat_ranges(0, n_probes) >= _N_INITIAL_LISTS).astype(
            np.int64
        ) << 32 | probes.flatten().to_numpy()
        order = np.argsort(scan_keys, kind="stable")
        starts = run_starts(scan_keys[order])
        for list_id, active_queries in zip(
            scan_keys[order[starts]] & 0xFFFFFFFF,
            np.split(parent_indices(n_probes)[order], starts[1:]),
        ):
            list_start, list_end = np.searchsorted(lists, [list_id, list_id + 1])
            for start in range(list_start, list_end, _ROWS_PER_BATCH):
                rows = slice(start, min(start + _ROWS_PER_BATCH, list_end))
                query_idx, row_idx = scan.survivors(
                    rotated_queries, active_queries, top_k.bars, rotated_vectors, rows
                )
                not_self = query_ids[query_idx] != ids[row_idx]
                query_idx = query_idx[not_self]
                row_idx = row_idx[not_self]
                top_k.offer(
                    query_idx,
                    ids[row_idx],
                    paired_inner_products(queries, query_idx, vectors, row_idx),
                )
    return pa.table(
        _top_k_to_columns(top_k, query_ids), ["query_id", "vec_id", "score"]
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _search_index(
    indexed_vectors: DataFrame,
    lists: _InvertedLists,
    queries: DataFrame,
    k: int,
    n_probes: int,
    options: SearchOptions,
) -> DataFrame:
    """Return the top k candidates for each query as a materialized table."""
    route_schema = f"query {_vector_type(queries)}, query_id long, lists array<int>, query_shard long"
    routed_queries = materialize(
        map_slices(
            queries, partial(lists.route, n_probes, k), route_schema, _slice_size(lists)
        )
    )
    n_blocks = ceil(count("*") / options.block_queries).alias("n_blocks")
    block_counts = materialize(
        routed_queries.groupBy("query_shard").agg(n_blocks), "demand"
    )
    block_id = pmod(xxhash64("query_id"), col("n_blocks"))
    blocks = routed_queries.join(block_counts, "query_shard").withColumn(
        "query_block", block_id
    )

    shards = map_slices(
        indexed_vectors,
        lists.place,
        f"vector {_vector_type(indexed_vectors)}, id long, list int, shard long",
    )
    replica_counts = block_counts.select(
        col("query_shard").alias("shard"), col("n_blocks").alias("n_copies")
    )
    shards = shards.join(replica_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("n_copies") - 1))
    )
    scan = DimensionScan.of(
        lists.centroids.shape[1],
        options.block_width,
        (1 - options.recall) / 10,
        options.seed,
    )
    cogrouped = blocks.groupBy("query_shard", "query_block").cogroup(
        shards.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        lambda block, shard: _scan_shard(scan, k, block, shard), _CANDIDATE_SCHEMA
    )
    result = materialize(
        _top_k_per_query(matches, k).select("query_id", "rank", "vec_id", "score"),
        "neighbours",
    )
    release_scratch_tables(routed_queries, block_counts)
    return result


def _slice_size(lists: _InvertedLists) -> int:
    return _SLICE_ROWS * lists.centroids.shape[1]


def _brute_force(
    audit: pa.Table, k: int, vectors: pa.Array, ids: pa.Array, lists: pa.Array
) -> Columns:
    """Return the exact top k candidates in a slice for each audit query, along with their list ids."""
    id_order = np.argsort(ids.to_numpy())
    ids = ids.to_numpy()[id_order]
    lists = lists.to_numpy()[id_order]
    candidates = _to_matrix(vectors)[id_order]
    query_ids = audit["id"].to_numpy()
    queries = _to_matrix(audit["vector"])
    scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ candidates.T)
    kth_scores = np.partition(scores, max(len(ids) - k, 0), axis=1)[
        :, max(len(ids) - k, 0), None
    ]
    is_tied = scores == kth_scores
    query_idx, row_idx = np.nonzero(
        (scores > kth_scores)
        | is_tied & (is_tied.cumsum(axis=1) <= k) & (kth_scores > -np.inf)
    )
    return (
        query_ids[query_idx],
        ids[row_idx],
        paired_inner_products(queries, query_idx, candidates, row_idx),
        lists[row_idx],
    )


def _min_probes_for_recall(
    target_recall: float, ground_truth: pa.Table, audit: pa.Table, lists: _InvertedLists
) -> int:
    """Return the smallest probe count that achieves ``target_recall`` on the audit queries."""
    neighbours = ground_truth.join(
        pa.table({"query_id": audit["id"], "row": np.arange(len(audit))}),
        "query_id",
        join_type="inner",
    )
    if not len(neighbours):
        return len(lists.sizes)
    list_ranks = np.argsort(lists.by_promise(_to_matrix(audit["vector"])), axis=1)
    ranks = list_ranks[neighbours["row"].to_numpy(), neighbours["list"].to_numpy()]
    return int(np.quantile(ranks, target_recall, method="higher")) + 1


def _compute_recall(
    result: DataFrame, ground_truth: pa.Table, query_ids: list[int]
) -> float:
    """Compute recall, counting a result as a hit if it scores at least as high as its query's last true neighbour."""
    true_scores = {query_id: [] for query_id in query_ids}
    for query_id, score in zip(
        ground_truth["query_id"].to_pylist(), ground_truth["score"].to_pylist()
    ):
        true_scores.get(query_id, []).append(score)
    n_true = sum(map(len, true_scores.values()))
    matches = (
        result.filter(col("query_id").isin(query_ids))
        .select("query_id", "score")
        .collect()
    )
    return (
        sum(score >= min(true_scores[query_id]) for query_id, score in matches) / n_true
        if n_true
        else 1.0
    )


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    options: SearchOptions = SearchOptions(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchResult:
    """Find the approximate top ``k`` candidates by inner product for each query, or all if there are fewer.

    The table has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score`` on the original vectors. Ties
    are broken by the smaller id, and a query never matches its own id. Rows are skipped if their integer id is null,
    or if their vector is null, is zero, contains a null or non-finite component, or does not have the candidates'
    most common length. Rows are deduplicated by id, keeping the lexicographically greatest vector. If either input
    has no valid rows, the result is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = _filter_valid_vectors(candidates, id_col, vector_col)
    most_common = (
        valid_vectors.groupBy(array_size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    n_dimensions = most_common.length if most_common else 0
    vectors, n_vectors = _deduplicate_by_id(valid_vectors, n_dimensions)
    queries, n_queries = _deduplicate_by_id(
        _filter_valid_vectors(queries, id_col, vector_col), n_dimensions
    )
    if not n_queries:
        return SearchResult(
            candidates.sparkSession.createDataFrame(
                arrow_schema(_RESULT_SCHEMA).empty_table()
            ),
            0,
            0,
            1.0,
        )

    sample = _sample_vectors(
        vectors,
        n_vectors,
        max(_MIN_SAMPLE_PER_LIST, options.sample_values // n_dimensions),
    )
    n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // _MIN_SAMPLE_PER_LIST))
    centroids = _fit_centroids(_to_matrix(sample["vector"]), n_lists)
    index_schema = f"vector {_vector_type(vectors)}, id long, list int"
    indexed_vectors = materialize(
        map_slices(vectors, partial(_assign_to_centroids, centroids), index_schema),
        "lists",
    )
    release_scratch_tables(vectors)
    list_counts = indexed_vectors.groupBy("list").count().toArrow()
    sizes = np.zeros(n_lists, np.int64)
    sizes[list_counts["list"].to_numpy()] = list_counts["count"].to_numpy()
    lists = _InvertedLists(
        centroids,
        sizes,
        math.ceil(
            n_vectors / math.ceil(n_vectors * n_dimensions / options.shard_values)
        ),
    )

    audit = _sample_vectors(
        queries, n_queries, max(_MIN_SAMPLE_PER_LIST, options.audit_queries)
    )
    exact_scores = map_slices(
        indexed_vectors,
        partial(_brute_force, audit, k),
        f"{_CANDIDATE_SCHEMA}, list int",
        4 * _slice_size(lists),
    )
    ground_truth = _top_k_per_query(exact_scores, k).toArrow()
    n_tuning = (len(audit) + 1) // 2
    n_probes = _min_probes_for_recall(
        (1 + options.recall) / 2, ground_truth, audit[:n_tuning], lists
    )

    result = _search_index(indexed_vectors, lists, queries, k, n_probes, options)
    release_scratch_tables(indexed_vectors, queries)
    recall = _compute_recall(result, ground_truth, audit["id"][n_tuning:].to_pylist())
    level = logging.INFO if recall >= options.recall else logging.WARNING
    logger.log(
        level,
        "probing %d of %d lists gave a recall of %.3f against brute force",
        n_probes,
        n_lists,
        recall,
    )
    return SearchResult(result, n_probes, n_lists, recall)
