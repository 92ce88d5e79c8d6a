"""Generate candidate pairs of similar sets using a forest of chosen-path trees over MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node samples a few signature positions, 1 / threshold on average, and assigns each of its
sets to one child per position, keyed by the set's MinHash token there. A pair at the threshold thus
shares one node per level on average, while less similar pairs are eventually separated. Small nodes
are compared exhaustively, and independent trees are added until the target recall is reached.

Each set has a ``label``. Sets with the same label are already connected and are never compared, so
whether a node is small depends only on the number of sets outside its most frequent label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelsmith.llm.arrays import (
    GOLDEN_GAMMA,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    to_byte_buffer,
    uniform,
)
from reelsmith.llm.batches import Columns, map_slices
from reelsmith.llm.parity import symmetric_difference_lower_bounds, may_reach_threshold
from reelsmith.operators.joins import join_null_safe
from reelsmith.scratch import materialize, materialize_with_metric

N_TOKENS = 128

# Columns that describe a set alongside its ``doc`` id: MinHash signature, parity bitmap and cardinality.
SKETCH_COLUMNS = ("signature", "parity", "n_elements")

# Shallower nodes are large in any corpus, so descend to this depth without computing node sizes.
_INITIAL_DEPTH = 3

# Verifying up to this many pairs is cheaper than searching their tile again.
_SMALL_PAIR_COUNT = 128

_MULTIPLIERS = mix64(np.arange(1, N_TOKENS + 1)).astype(np.uint32) | np.uint32(1)


def minhash_signatures(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature for each set of 64-bit hashes, keeping 16 bits of each permutation's minimum."""
    signatures = np.zeros((len(sizes), N_TOKENS), np.uint16)
    if len(elements):
        hashes = mix64(elements).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        signatures[sizes > 0] = np.stack(
            [np.minimum.reduceat(hashes * factor, starts) for factor in _MULTIPLIERS], 1
        )
    return signatures


def _as_matrix(signatures: pa.Array) -> np.ndarray:
    return to_byte_buffer(signatures)[0].view(np.uint16).reshape(-1, N_TOKENS)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest that finds a pair with Jaccard similarity ``threshold`` with probability at least ``recall``.

    The guarantee covers the worst case, where a pair's nodes stay large down to ``max_depth``. Nodes with up to
    ``leaf_size`` sets outside their most frequent label are compared exhaustively. Nodes with up to ``block_size``
    such sets are split within tasks, and larger ones are split across the cluster.
    """

    threshold: float
    recall: float = 0.999
    max_depth: int = 10
    leaf_size: int = 32
    block_size: int = 2048

    def __post_init__(self) -> None:
        if not (
            0.1 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.max_depth >= _INITIAL_DEPTH
        ):
            raise ValueError(
                f"need threshold from 0.1 to 1, recall below 1 and max_depth from {_INITIAL_DEPTH}"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(N_TOKENS, n) * p**n * (1 - p) ** (N_TOKENS - n)
                for n in range(N_TOKENS + 1)
            ]
        )

    def min_agreement(self) -> int:
        """Return the number of matching tokens a candidate needs, using 1% of the false negative budget."""
        return max(
            1,
            int(
                np.searchsorted(
                    self._agreement_odds().cumsum(), (1 - self.recall) / 100
                )
            ),
        )

    def n_trees(self) -> int:
        """Return the fewest trees that reach the target recall, based on branching process survival probabilities."""
        min_matches = self.min_agreement()
        pmf = self._agreement_odds()[min_matches:]
        match_rates = np.arange(min_matches, N_TOKENS + 1) / N_TOKENS
        extra_prob, min_branches = math.modf(1 / self.threshold)
        survival = np.ones(len(match_rates))
        for _ in range(self.max_depth):
            survival = 1 - (1 - match_rates * survival) ** min_branches * (
                1 - extra_prob * match_rates * survival
            )
        n_trees = 1
        while pmf @ (1 - survival) ** n_trees > 0.99 * (1 - self.recall):
            n_trees += 1
        return n_trees

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign the sets at ``rows`` to children of their ``nodes``. Node ids determine the sampled positions."""
        n_selected = (1 / self.threshold + uniform(nodes)).astype(np.int64)
        parent = parent_indices(n_selected)
        hashes = mix64(
            nodes[parent] + concat_ranges(1, n_selected).view(np.uint64) * GOLDEN_GAMMA
        )
        return (
            mix64(
                hashes
                + tokens[rows[parent], (hashes % np.uint64(N_TOKENS)).view(np.int64)]
            ),
            rows[parent],
        )


def _assign_initial_nodes(
    forest: ChosenPathForest, n_trees: int, signatures: pa.Array, docs: pa.Array
) -> Columns:
    tokens = _as_matrix(signatures)
    nodes = np.tile(mix64(np.arange(1, n_trees + 1)), len(docs))
    rows = np.repeat(np.arange(len(docs)), n_trees)
    for _ in range(_INITIAL_DEPTH):
        nodes, rows = forest.branch(nodes, rows, tokens)
    return nodes, docs.take(rows)


def find_shared_nodes(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return ``node``, ``doc`` and node ``size`` for nodes at the initial depth that contain multiple sets."""
    assign_nodes = partial(_assign_initial_nodes, forest, forest.n_trees())
    members = map_slices(
        sets.select("signature", "doc"), assign_nodes, "node long, doc long"
    )
    node_sizes = (
        members.groupBy("node").agg(count("*").alias("size")).filter("size > 1")
    )
    return join_null_safe(members, node_sizes.hint("shuffle_hash"), ["node"])


def find_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each set ``a`` with at most one pivot ``b``, the set that is most often the most central in its nodes.

    ``members`` is the output of :func:`find_shared_nodes`. Centrality is the sum of a set's node sizes, which
    estimates its total similarity to all other sets. A large cluster of near-duplicates thus selects its most
    representative member and can be merged under one label with one comparison per set.
    """
    centrality = F.sum("size").over(Window.partitionBy("doc"))
    ranked = members.select("node", struct(centrality, "doc").alias("rank"))
    pivots = ranked.groupBy("node").agg(F.max("rank")["doc"].alias("b"))
    votes = (
        join_null_safe(members, pivots, ["node"])
        .groupBy(col("doc").alias("a"), "b")
        .count()
        .filter("count > 1")
    )
    return (
        votes.groupBy("a")
        .agg(F.max(struct("count", "b"))["b"].alias("b"))
        .filter("a != b")
    )


def _iter_leaves(
    forest: ChosenPathForest,
    tokens: np.ndarray,
    labels: np.ndarray,
    node: np.uint64,
    rows: np.ndarray,
    depth: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(rows, n_outside)`` for each leaf under ``node``.

    The first ``n_outside`` rows are the sets outside the leaf's most frequent label.
    """
    unique_labels, counts = np.unique(labels[rows], return_counts=True)
    n_outside = len(rows) - counts.max()
    if n_outside <= forest.leaf_size or depth == forest.max_depth:
        yield rows[
            np.argsort(labels[rows] == unique_labels[counts.argmax()], kind="stable")
        ], n_outside
        return
    children, rows = forest.branch(np.full(len(rows), node), rows, tokens)
    order = np.argsort(children)
    starts = run_starts(children[order])
    for child, child_rows in zip(
        children[order[starts]], np.split(rows[order], starts[1:])
    ):
        if len(child_rows) > 1:
            yield from _iter_leaves(
                forest, tokens, labels, child, child_rows, depth + 1
            )


def _closest(
    label_pairs: np.ndarray, distances: np.ndarray, per_label: int
) -> np.ndarray:
    """Return a mask of the pairs that rank among the ``per_label`` closest for either of their labels."""
    order = np.lexsort((distances.repeat(2), label_pairs.ravel()))
    labels = label_pairs.ravel()[order]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order)) - np.searchsorted(labels, labels)
    return ranks.reshape(-1, 2).min(axis=1) < per_label


def _search_tiles(
    forest: ChosenPathForest,
    depth: int,
    per_label: int,
    members: pa.Array,
    nodes: pa.Array,
) -> Columns:
    """Expand each tile's subtree and filter the pairs in its leaves by signature, then by parity bitmap.

    Tiles with many pairs return only the closest for each label, flagged to show that the result was truncated.
    """
    docs, labels, signatures, bitmaps, sizes = members.flatten().flatten()
    docs = docs.to_numpy()
    labels = labels.to_numpy()
    tokens = _as_matrix(signatures)
    offsets = lengths_to_offsets(list_lengths(members))
    min_agreement = forest.min_agreement()
    pairs = []
    for node, start, stop in zip(
        nodes.to_numpy().view(np.uint64), offsets, offsets[1:]
    ):
        is_similar = np.zeros((stop - start, stop - start), dtype=bool)
        for rows, n_outside in _iter_leaves(
            forest, tokens, labels, node, np.arange(start, stop), depth
        ):
            for i, row in enumerate(rows[:n_outside]):
                others = rows[i + 1 :][labels[rows[i + 1 :]] != labels[row]]
                is_similar[row - start, others - start] = (
                    tokens[others] == tokens[row]
                ).sum(axis=1) >= min_agreement
        pairs.append(start + np.argwhere(is_similar))
    pairs = np.concatenate(pairs)
    sizes = sizes.to_numpy()
    pairs = pairs[may_reach_threshold(forest.threshold, pairs, bitmaps, sizes)]
    n_pairs = np.bincount(
        np.searchsorted(offsets, pairs[:, 0], side="right") - 1, minlength=len(nodes)
    )
    selected = np.ones(len(pairs), dtype=bool)
    has_more = np.zeros(len(pairs), dtype=bool)
    pair_offsets = lengths_to_offsets(n_pairs)
    for tile in np.flatnonzero(n_pairs > _SMALL_PAIR_COUNT):
        if n_pairs[tile] > per_label * len(
            np.unique(labels[offsets[tile] : offsets[tile + 1]])
        ):
            tile_slice = slice(pair_offsets[tile], pair_offsets[tile + 1])
            distances = symmetric_difference_lower_bounds(
                pairs[tile_slice], bitmaps
            ) / sizes[pairs[tile_slice]].sum(axis=1)
            selected[tile_slice] = _closest(
                labels[pairs[tile_slice]], distances, per_label
            )
            has_more[tile_slice] = not selected[tile_slice].all()
    return *np.sort(docs[pairs[selected]], axis=1).T, has_more[selected]


def _split_into_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split nodes into two-block tiles, so any two sets share a tile unless both have the most frequent label."""
    n_outside_blocks = ceil(col("n_outside") / block_size)
    n_inside_blocks = ceil(col("n_inside") / block_size)
    is_inside = col("label") == col("largest_label")
    doc_hash = xxhash64("doc")
    block = when(
        is_inside, n_outside_blocks + pmod(doc_hash, n_inside_blocks)
    ).otherwise(pmod(doc_hash, n_outside_blocks))
    partners = sequence(
        lit(0),
        when(is_inside, n_outside_blocks).otherwise(n_outside_blocks + n_inside_blocks)
        - 1,
    )
    replicated = (
        members.withColumn("block", block)
        .withColumn("partner", explode(partners))
        .filter("partner != block")
    )
    tiles = replicated.groupBy(
        "node", least("block", "partner"), greatest("block", "partner")
    )
    return tiles.agg(
        collect_list(struct("doc", "label", *SKETCH_COLUMNS)).alias("members")
    ).select("members", "node")


def _assign_child_nodes(
    forest: ChosenPathForest,
    signatures: pa.Array,
    nodes: pa.Array,
    docs: pa.Array,
    labels: pa.Array,
) -> Columns:
    children, rows = forest.branch(
        nodes.to_numpy().view(np.uint64), np.arange(len(docs)), _as_matrix(signatures)
    )
    return children, docs.take(rows), labels.take(rows)


def find_candidate_pairs(
    members: DataFrame, sets: DataFrame, forest: ChosenPathForest, per_label: int
) -> DataFrame:
    """Return pairs ``a``, ``b`` with different labels that share a leaf and pass the sketch filters.

    ``members`` is the output of :func:`find_shared_nodes` with a ``label`` column. Node sizes are not capped:
    a node that is still large at the maximum depth is compared exhaustively, tile by tile.

    Tiles with many pairs return only the ``per_label`` closest for each label, with ``more`` set. The caller
    must search those labels again after merging the labels that the returned pairs connect.
    """
    pairs_by_depth = []
    for depth in range(_INITIAL_DEPTH, forest.max_depth + 1):
        largest = F.max(struct("count", "label"))
        label_counts = members.groupBy("node", "label").count()
        node_stats = label_counts.groupBy("node").agg(
            largest["label"].alias("largest_label"),
            largest["count"].alias("n_inside"),
            (F.sum("count") - largest["count"]).alias("n_outside"),
        )
        is_oversized = (col("n_outside") > forest.block_size) & lit(
            depth < forest.max_depth
        )
        active_nodes, n_oversized = materialize_with_metric(
            node_stats.filter("n_outside > 0"), count_if(is_oversized), "nodes"
        )
        with_sketches = members.join(active_nodes, "node").join(
            sets.select("doc", *SKETCH_COLUMNS), "doc"
        )
        tiles = _split_into_tiles(
            with_sketches.filter(~is_oversized), forest.block_size
        )
        search = partial(_search_tiles, forest, depth, per_label)
        pairs_by_depth.append(
            map_slices(
                tiles, search, "a long, b long, more boolean", 2 * forest.block_size
            )
        )
        if not n_oversized:
            break
        oversized = with_sketches.filter(is_oversized).select(
            "signature", "node", "doc", "label"
        )
        members = materialize(
            map_slices(
                oversized,
                partial(_assign_child_nodes, forest),
                "node long, doc long, label long",
            )
        )
    return (
        reduce(DataFrame.union, pairs_by_depth)
        .groupBy("a", "b")
        .agg(F.max("more").alias("more"))
    )
