"""Exact sum-product inference over a batch of trees, vectorized with NumPy one level at a time."""

from __future__ import annotations

import numpy as np

from reelsmith.llm.arrays import run_starts
from reelsmith.llm.chain_model import potentials


class Trees:
    """A forest stored as a parent array. Each tree's nodes are contiguous, root first. A root has parent -1."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent = parent
        self.roots = np.flatnonzero(parent < 0)
        self.tree = np.cumsum(parent < 0) - 1
        by_depth = np.argsort(depth, kind="stable")
        self._levels = np.split(by_depth, run_starts(depth[by_depth])[1:])[1:]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        totals = values.astype(np.float64)
        for level in reversed(self._levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def any_above(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for level in self._levels:
            flags[level] |= flags[self.parent[level]]
        return flags

    def contracted(self, keep_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent and depth arrays after removing the nodes outside ``keep_mask``.

        Children of removed nodes are reparented to their nearest retained ancestor. Roots must be retained.
        """
        nearest_retained = np.cumsum(keep_mask) - 1
        depth = np.zeros(len(keep_mask), np.int64)
        for level in self._levels:
            nearest_retained[level] = np.where(
                keep_mask[level],
                nearest_retained[level],
                nearest_retained[self.parent[level]],
            )
            depth[level] = depth[self.parent[level]] + keep_mask[level]
        return (
            np.where(self.parent < 0, -1, nearest_retained[self.parent])[keep_mask],
            depth[keep_mask],
        )

    def at_root(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its tree."""
        return values[self.roots][self.tree]

    def infer(
        self, node_scores: np.ndarray, edge_scores: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the pairwise (parent, child) marginals. The latter are 0 for a root.

        Scores are log potentials: ``node_scores`` is indexed by (node, state) and ``edge_scores`` by
        (edge type, parent state, child state). ``edge_types`` gives the type of each node's edge to its parent.
        """
        edge_potentials = np.exp(edge_scores)
        log_beliefs = node_scores.copy()
        pairwise = np.zeros((len(node_scores), *edge_potentials.shape[1:]))
        for level in reversed(self._levels):
            joint = (
                edge_potentials[edge_types[level]]
                * potentials(log_beliefs[level])[:, None, :]
            )
            messages = np.einsum("npc->np", joint)
            pairwise[level] = joint / messages[:, :, None]
            np.add.at(log_beliefs, self.parent[level], np.log(messages))

        marginals = np.empty_like(log_beliefs)
        root_potentials = potentials(log_beliefs[self.roots])
        marginals[self.roots] = root_potentials / root_potentials.sum(
            axis=1, keepdims=True
        )
        for level in self._levels:
            pairwise[level] = joint = (
                pairwise[level] * marginals[self.parent[level]][:, :, None]
            )
            marginals[level] = np.einsum("npc->nc", joint)
        return marginals, pairwise
