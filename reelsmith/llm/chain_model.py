"""Exact forward-backward inference for linear-chain conditional random fields.

Sequences are concatenated into one chain and reshaped into a square grid. The recursion is vectorized
across rows, so n words take about 3 * sqrt(n) NumPy steps regardless of individual sequence lengths.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


def _compute_messages(
    evidence: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the weight of each label at each position, given the earlier positions in its sequence."""
    n_positions, n_labels = evidence.shape
    grid_size = math.isqrt(n_positions) + 1
    padding = grid_size * grid_size - n_positions
    evidence = np.pad(evidence, ((0, padding), (0, 0)), constant_values=1)
    evidence = np.ascontiguousarray(
        evidence.reshape(grid_size, grid_size, n_labels).transpose(1, 2, 0)
    )
    is_start = np.ascontiguousarray(
        np.pad(is_start, (0, padding)).reshape(grid_size, grid_size).T
    )

    def apply_transition(state: np.ndarray, step: int) -> np.ndarray:
        return np.where(
            is_start[step], state.sum(axis=-2, keepdims=True), transitions.T @ state
        )

    # Compute each grid row's transfer matrix, which maps incoming labels to outgoing label weights.
    transfer = np.eye(n_labels)[:, :, None]
    for step in range(grid_size):
        transfer = apply_transition(transfer, step) * evidence[step]
        transfer /= transfer.sum(axis=(0, 1))

    state = np.full((n_labels, grid_size), 1 / n_labels)
    for row in range(1, grid_size):
        initial_state = state[:, row - 1] @ transfer[:, :, row - 1]
        state[:, row] = initial_state / initial_state.sum()

    messages = np.empty_like(evidence)
    for step in range(grid_size):
        messages[step] = apply_transition(state, step)
        state = messages[step] * evidence[step]
        state /= state.sum(axis=0)
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]


class Posterior(NamedTuple):
    """The result of forward-backward. ``forward`` includes each position's evidence, ``backward`` does not."""

    evidence: np.ndarray
    transitions: np.ndarray
    first: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.backward
        return joint / np.einsum("pl->p", joint)[:, None]

    def transition_counts(self) -> np.ndarray:
        """Return the expected number of transitions between each pair of labels."""
        next_positions = np.flatnonzero(~self.first)
        prev_weights = self.forward[next_positions - 1]
        next_weights = (self.evidence * self.backward)[next_positions]
        normalizers = np.einsum(
            "pl,pl->p", prev_weights @ self.transitions, next_weights
        )
        return (prev_weights.T / normalizers) @ next_weights * self.transitions


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate scores, subtracting each row's maximum to prevent overflow."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    evidence: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from positive emission and transition potentials. ``is_start`` marks sequence starts."""
    forward = _compute_messages(evidence, transitions, is_start) * evidence
    backward = _compute_messages(
        evidence[::-1], transitions.T, np.roll(is_start, -1)[::-1]
    )[::-1]
    return Posterior(evidence, transitions, is_start, forward, backward)
