"""Scan candidate vectors one block of dimensions at a time, pruning unlikely neighbours early.

After a random rotation, the fraction of a squared distance that lies in the first d of D dimensions follows
Beta(d / 2, (D - d) / 2), regardless of the data. A partial distance therefore gives a hypothesis test for whether
a candidate can enter the top k (Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable
and Efficient Distance Comparison Operations", 2023). Here a candidate x qualifies if its inner product with the
query q is at least the current k-th best score t, i.e. if its squared distance is at most |q|^2 + |x|^2 - 2t.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelsmith.llm.arrays import concat_ranges, run_starts

_DENSE_FRACTION = 0.1
_GRID_POINTS = 20_000
_ROUNDING_TOLERANCE = 1e-9
_VALUES_PER_BATCH = 1 << 18


def beta_quantile(a: float, b: float, probability: float) -> float:
    """Return a quantile of Beta(a, b), rounded up. Substituting x = sin^2(angle) avoids the density's singularities."""
    edges = np.linspace(0, np.pi / 2, _GRID_POINTS + 1)
    angles = (edges[:-1] + edges[1:]) / 2
    log_density = (2 * a - 1) * np.log(np.sin(angles)) + (2 * b - 1) * np.log(
        np.cos(angles)
    )
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return float(
        np.sin(
            edges[1:][
                np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])
            ]
        )
        ** 2
    )


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows. Identical vectors give identical results at any position."""
    products = np.empty(len(left_rows))
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (
            left.take(left_rows[batch], axis=0) * right.take(right_rows[batch], axis=0)
        ).sum(axis=1)
    return products


class TopKAccumulator:
    """Tracks the top k scores per query in descending order, breaking ties by smaller id. Empty slots score -inf."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    @property
    def bars(self) -> np.ndarray:
        """The per-query score threshold for entering the top k."""
        return self.scores[:, -1]

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self.bars[query_rows]
        k = self.scores.shape[1]
        updated_rows = np.unique(query_rows[meets_threshold])
        query_rows = np.concatenate(
            [updated_rows.repeat(k), query_rows[meets_threshold]]
        )
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[meets_threshold]])
        scores = np.concatenate(
            [self.scores[updated_rows].ravel(), scores[meets_threshold]]
        )
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            concat_ranges(run_starts(query_rows[order]), np.full(len(updated_rows), k))
        ]
        self.scores[updated_rows], self.ids[updated_rows] = scores[top_k].reshape(
            -1, k
        ), ids[top_k].reshape(-1, k)


class ColumnBlocks(NamedTuple):
    """Rotated vectors as one contiguous matrix per block of dimensions, with cumulative squared norms by block."""

    blocks: list[np.ndarray]
    norms: np.ndarray


@dataclass(frozen=True)
class DimensionScan:
    """A rotation matrix, its block boundaries, and each block's critical value as a fraction of squared distance."""

    rotation: np.ndarray
    cuts: list[int]
    critical_shares: list[float]

    @classmethod
    def of(
        cls, n_dimensions: int, block_width: int, significance: float, seed: int
    ) -> DimensionScan:
        """Build a scan whose tests together prune a true neighbour with probability at most ``significance``."""
        basis, upper_triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_dimensions, n_dimensions))
        )
        boundaries = list(range(block_width, n_dimensions, block_width))
        critical_values = [
            beta_quantile(
                d / 2, (n_dimensions - d) / 2, 1 - significance / len(boundaries)
            )
            for d in boundaries
        ]
        return cls(
            basis * np.sign(upper_triangular.diagonal()),
            boundaries,
            [*critical_values, 1.0],
        )

    def rotate(self, vectors: np.ndarray) -> ColumnBlocks:
        blocks = [
            np.ascontiguousarray(block)
            for block in np.split(vectors @ self.rotation, self.cuts, axis=1)
        ]
        return ColumnBlocks(
            blocks,
            np.cumsum([np.square(block).sum(axis=1) for block in blocks], axis=0),
        )

    def survivors(
        self,
        queries: ColumnBlocks,
        query_rows: np.ndarray,
        thresholds: np.ndarray,
        candidates: ColumnBlocks,
        candidate_rows: slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs from ``query_rows`` and ``candidate_rows`` that pass every pruning test."""

        def min_partial_product(
            block: int, query: np.ndarray, row: np.ndarray | slice
        ) -> np.ndarray:
            """Return the smallest partial inner product that keeps the partial distance within its critical bound."""
            critical_value = self.critical_shares[block]
            relaxed_value = critical_value + _ROUNDING_TOLERANCE
            query_term = (
                queries.norms[block] - relaxed_value * queries.norms[-1]
            ) / 2 + critical_value * thresholds
            return (
                query_term[query]
                + (
                    candidates.norms[block][row]
                    - relaxed_value * candidates.norms[-1][row]
                )
                / 2
            )

        # While many pairs are still active, a dense matrix product is cheaper than gathering individual pairs.
        products, active, n_dense = 0.0, np.True_, 0
        while n_dense < len(self.critical_shares) and active.mean() > _DENSE_FRACTION:
            products = (
                products
                + queries.blocks[n_dense][query_rows]
                @ candidates.blocks[n_dense][candidate_rows].T
            )
            active = active & (
                products
                >= min_partial_product(n_dense, query_rows[:, None], candidate_rows)
            )
            n_dense += 1
        query, row = np.nonzero(active)
        products, query, row = (
            products[query, row],
            query_rows[query],
            row + candidate_rows.start,
        )
        for block in range(n_dense, len(self.critical_shares)):
            products += paired_inner_products(
                queries.blocks[block], query, candidates.blocks[block], row
            )
            active = np.flatnonzero(products >= min_partial_product(block, query, row))
            products, query, row = products[active], query[active], row[active]
        return query, row
