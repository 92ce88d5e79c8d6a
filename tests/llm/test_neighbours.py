"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from reelsmith.llm import queries
from reelsmith.llm.dimension_scan import DimensionScan, beta_quantile
from reelsmith.llm.neighbours import SearchOptions, nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(results, vectors, k, query_stride):
    """Validate ranks and scores, and return recall@k. Ties with the true k-th neighbour count as hits."""
    hits, ids = [], np.arange(len(vectors))
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in ids[::query_stride] for rank in range(1, k + 1)
    ]
    for start in range(0, len(results), k):
        query_id, top_k = results[start][0], results[start : start + k]
        scores = vectors.astype(np.float64) @ vectors[query_id].astype(np.float64)
        assert [row[3] for row in top_k] == pytest.approx(
            [scores[row[2]] for row in top_k], rel=1e-12
        )
        assert (
            top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
            and len({query_id, *(row[2] for row in top_k)}) > k
        )
        hits += [row[3] >= np.sort(scores[ids != query_id])[-k] - 1e-9 for row in top_k]
    return np.mean(hits)


def test_sample_embedding_search_has_high_recall(spark, sample_dir, sample_rows):
    vectors = np.array(
        [
            row["embedding"]
            for row in sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    assert (
        check_and_compute_recall(
            rows(queries.similar_embeddings(spark, sample_dir)), vectors, 20, 20
        )
        >= 0.9
    )


def test_skewed_clusters_with_varying_norms_need_few_probes_across_shards_and_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)] + 0.3 * rng.normal(
        size=(3000, 40)
    )
    vectors = (vectors * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    df = table(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        5,
        SearchOptions(shard_values=12_000, block_queries=40),
    )
    assert check_and_compute_recall(
        rows(result.table), vectors, 5, 10
    ) == pytest.approx(result.recall, abs=0.04)
    assert result.recall >= 0.9 and result.n_probes < result.n_lists / 4


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [2, 5]),
        (3, [2, 7]),
        (3, [2, 7]),
        (3, [1, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [9, None],
        [9, math.nan],
        [math.inf, 1],
        [9, -math.inf],
        [9, 9, 9],
    ]
    df = with_conflicting_columns(
        table(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, start=10)],
        )
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).table
    assert rows(result_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_float_vectors_are_scored_in_double_precision_against_double_queries(spark):
    large = float(np.float32(3e38))
    candidates_df = table(
        spark, VECTORS_SCHEMA, [(1, [large, large]), (2, [1, 0]), (3, [0, 1])]
    )
    queries_df = table(
        spark, "vec_id long, embedding array<double>", [(0, [2, 2 + 1e-12])]
    )
    result_df = nearest_neighbours(candidates_df, queries_df, 3).table
    assert rows(result_df) == [
        (0, 1, 1, 2 * large + (2 + 1e-12) * large),
        (0, 2, 3, 2 + 1e-12),
        (0, 3, 2, 2.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]], ids=["none", "only_the_query"])
def test_no_candidates_returns_no_rows(spark, vectors):
    df = table(spark, VECTORS_SCHEMA, vectors)
    result_df = nearest_neighbours(df, df, 3).table
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert rows(result_df) == []


def test_beta_quantiles_match_closed_forms():
    assert beta_quantile(1, 3, 0.99) == pytest.approx(1 - 0.01 ** (1 / 3), abs=1e-3)
    assert beta_quantile(0.5, 0.5, 0.9) == pytest.approx(
        math.sin(0.45 * math.pi) ** 2, abs=1e-3
    )


def test_partial_distances_prune_most_candidates_with_high_recall():
    rng = np.random.default_rng(2)
    scan = DimensionScan.of(64, 16, significance=0.01, seed=0)
    query_vectors, candidates = (
        rng.normal(size=(n, 64)) / np.arange(1, 65) for n in (50, 2000)
    )
    scores = query_vectors @ candidates.T
    thresholds = np.sort(scores, axis=1)[:, -20]

    def prune_candidates(n_tests):
        partial_scan = DimensionScan(
            scan.rotation, scan.cuts, scan.critical_shares[:n_tests]
        )
        return partial_scan.survivors(
            scan.rotate(query_vectors),
            np.arange(50),
            thresholds,
            scan.rotate(candidates),
            slice(0, 2000),
        )

    query_idx, candidate_idx = prune_candidates(4)
    assert len(prune_candidates(2)[0]) < 0.2 * scores.size
    assert (
        0.99 * 1000
        <= (scores[query_idx, candidate_idx] >= thresholds[query_idx]).sum()
        == len(query_idx)
    )
