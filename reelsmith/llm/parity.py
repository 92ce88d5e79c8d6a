"""Parity bitmaps: a compact sketch that prunes most pairs just below a Jaccard threshold, with no false negatives.

Each element of a set flips one bit. Shared elements flip the same bits in both bitmaps, so the Hamming distance between
two bitmaps never exceeds the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter:
Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017). Widths are powers of two that scale with
set size, and the wider bitmap in a pair is XOR-folded to the width of the narrower one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelsmith.llm.arrays import binary_array, mix64, lengths_to_offsets, to_byte_buffer

_BITS_PER_ELEMENT = 4
_MAX_BITS = 1 << 17
_WORDS_PER_BATCH = 1 << 18


def parity_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set of distinct 64-bit hashes."""
    widths = 1 << np.ceil(
        np.log2((_BITS_PER_ELEMENT * sizes).clip(64, _MAX_BITS))
    ).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    bit_positions = offsets[:-1].repeat(sizes) + (
        mix64(elements).view(np.int64) & (widths - 1).repeat(sizes)
    )
    return binary_array(
        np.packbits(np.bincount(bit_positions, minlength=offsets[-1]) % 2 == 1),
        offsets // 8,
    )


def symmetric_difference_lower_bounds(
    pairs: np.ndarray, bitmaps: pa.Array
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of set indices."""
    data, offsets = to_byte_buffer(bitmaps)
    words, offsets = data.view(np.uint64), offsets // 8
    widths = np.diff(offsets)[pairs].min(axis=1)
    hamming_distances = np.zeros(len(pairs), np.int64)
    for width in np.unique(widths):
        pair_idx = np.flatnonzero(widths == width)
        rows, local_pairs = np.unique(pairs[pair_idx], return_inverse=True)
        chunked_bitmaps = (
            words[offsets[row] : offsets[row + 1]].reshape(-1, width) for row in rows
        )
        folded = np.stack([np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps])
        batch_size = _WORDS_PER_BATCH // width
        for start in range(0, len(pair_idx), batch_size):
            left, right = local_pairs[start : start + batch_size].T
            hamming_distances[pair_idx[start : start + batch_size]] = np.bitwise_count(
                folded[left] ^ folded[right]
            ).sum(axis=1)
    return hamming_distances


def may_reach_threshold(
    threshold: float, pairs: np.ndarray, bitmaps: pa.Array, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask over pairs of set indices, false only where Jaccard similarity is provably below ``threshold``."""
    return (
        symmetric_difference_lower_bounds(pairs, bitmaps)
        <= sizes[pairs].sum(axis=1) * (1 - threshold) / (1 + threshold) + 1e-6
    )
