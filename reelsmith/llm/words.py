"""Tokenize a batch of texts into words and hash their n-grams, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelsmith.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
)

# Lookup table indexed by byte value: true for everything except ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_HASH_BASE = int(GOLDEN_GAMMA)


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def only(self, indices: np.ndarray) -> Words:
        """Select the words at ``indices``, which must be in ascending order."""
        bounds = np.searchsorted(indices, self.bounds)
        return Words(
            self.data, self.offsets, self.starts[indices], self.ends[indices], bounds
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        split_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, split_offsets).take(
            np.arange(0, len(split_offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_indices = concat_ranges(0, n_chunks)
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * chunk_indices
        n_bytes = np.minimum(np.repeat(self.ends, n_chunks) - chunk_starts, 8)
        chunks = _uint64_windows(self.data)[chunk_starts] & _LOW_BYTE_MASKS[n_bytes]
        chunks += (8 * chunk_indices + n_bytes).view(np.uint64) * GOLDEN_GAMMA
        prefix_sums = np.cumsum(mix64(chunks))[lengths_to_offsets(n_chunks)[1:] - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``. A null text yields no words."""
    data, offsets = to_byte_buffer(texts)
    is_word_byte = word_bytes.take(data)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


class RollingHasher:
    """A polynomial rolling hash that uses prefix sums to hash any span of words or characters in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        n_words = len(word_hashes)
        self._sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(n_words, _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(
            n_words + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def sliding(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` words."""
        return (self._sums[window_size:] - self._sums[:-window_size]) * self._inverses[
            :-window_size
        ]
