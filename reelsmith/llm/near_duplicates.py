"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are deduplicated first. A chosen-path forest then generates candidate pairs in two
stages: each set is paired with one pivot, which connects large components in linear work, and then all pairs that
could still merge two components are considered. If there are many, each component's most similar pairs are checked
first, and the rest only if their components remain separate. Every edge is verified on the full, unhashed shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from reelsmith.llm.batches import (
    Columns,
    in_small_batches,
    map_slices,
    unique_column_name,
    cast_to_string,
)
from reelsmith.llm.bloom import BloomFilter, bloom_left_join
from reelsmith.llm.chosen_path import (
    SKETCH_COLUMNS,
    ChosenPathForest,
    find_candidate_pairs,
    minhash_signatures,
    find_pivot_pairs,
    find_shared_nodes,
)
from reelsmith.llm.parity import parity_bitmaps
from reelsmith.llm.words import RollingHasher, split_words
from reelsmith.operators.components import connected_components
from reelsmith.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release_scratch_tables,
)

_PAIRS_PER_TILE = 256
_SET_CACHE_SIZE = 32

# The candidate limit per component grows by this factor each round, so a few rounds exhaust any tile.
_WIDENING = 32


def _compute_sketches(shingle_words: int, texts: pa.Array, ids: pa.Array) -> Columns:
    """Compute the fingerprint and :data:`SKETCH_COLUMNS` for each text's shingle set."""
    words = split_words(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingles = RollingHasher(words.hashes()).between(
        starts, starts + np.repeat(shingle_widths, n_shingles)
    )
    sets = [
        hashes[run_starts(hashes)]
        for hashes in map(
            np.sort, np.split(shingles, lengths_to_offsets(n_shingles)[1:-1])
        )
    ]
    elements = np.concatenate(sets)
    sizes = np.array([len(hashes) for hashes in sets])
    minhashes = minhash_signatures(elements, sizes)
    signatures = binary_array(
        minhashes.view(np.uint8).ravel(), np.arange(len(sets) + 1) * minhashes[0].nbytes
    )
    fingerprints = [hashlib.sha256(hashes).digest()[:16] for hashes in sets]
    return ids, fingerprints, signatures, parity_bitmaps(elements, sizes), sizes


def _verify_tile_pairs(
    shingle_words: int, threshold: Fraction, pairs: pa.Table, texts: pa.Table
) -> pa.Table:
    rows_by_doc = defaultdict(list)
    text_bytes = texts["text"].cast(pa.binary())
    for row, doc in enumerate(texts["doc"].to_pylist()):
        rows_by_doc[doc].append(row)

    @lru_cache(_SET_CACHE_SIZE)
    def get_shingles(row: int) -> set[tuple[bytes, ...]]:
        words = text_bytes[row].as_py().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
        )

    def is_similar(left: set, right: set) -> bool:
        n_common = len(left & right)
        return n_common > 0 and n_common >= threshold * (
            len(left) + len(right) - n_common
        )

    pairs = pairs.select(["a", "b"]).sort_by("a")
    is_match = [
        any(
            is_similar(get_shingles(i), get_shingles(j))
            for i in rows_by_doc[a]
            for j in rows_by_doc[b]
        )
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
    ]
    return pairs.filter(pa.array(is_match, pa.bool_()))


def _confirm(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return a materialized table of the candidate pairs whose exact Jaccard similarity meets the threshold.

    Pairs are hash-partitioned by both document ids into a square grid of tiles, so each text is shuffled once
    per tile rather than once per pair.
    """
    pairs, n_pairs = materialize_with_count(candidates, "candidates")
    if not n_pairs:
        return pairs
    endpoint = explode(array("a", "b")).alias("doc")
    doc_ids = pairs.select(endpoint)
    grid_size = math.isqrt(n_pairs // _PAIRS_PER_TILE) + 1
    tile = (
        pmod(xxhash64("a"), lit(grid_size)) * grid_size
        + pmod(xxhash64("b"), lit(grid_size))
    ).alias("tile")
    # A pivot's pairs all land in one grid column, so split oversized tiles to reduce skew.
    part_counts = pairs.groupBy(tile).agg(
        ceil(count("*") / (2 * _PAIRS_PER_TILE)).alias("n_parts")
    )
    salt = pmod(xxhash64("a", "b"), col("n_parts")).alias("part")
    tiled_pairs = materialize(
        pairs.select("a", "b", tile)
        .join(part_counts, "tile")
        .select("a", "b", "tile", salt),
        "tiles",
    )

    tile_docs = tiled_pairs.select(
        col("tile").alias("text_tile"), col("part").alias("text_part"), endpoint
    ).distinct()
    filtered_texts = texts.filter(
        BloomFilter.of(doc_ids).might_hold(col("doc")) & col("text").isNotNull()
    )
    cogrouped = tiled_pairs.groupBy("tile", "part").cogroup(
        filtered_texts.join(tile_docs, "doc").groupBy("text_tile", "text_part")
    )
    exact_threshold = Fraction(str(threshold))

    def verify_tile(tile_pairs: pa.Table, tile_texts: pa.Table) -> pa.Table:
        return _verify_tile_pairs(
            shingle_words, exact_threshold, tile_pairs, tile_texts
        )

    edges = materialize(cogrouped.applyInArrow(verify_tile, "a long, b long"), "links")
    release_scratch_tables(pairs, tiled_pairs)
    return edges


def _merge_components(
    edges: DataFrame,
    labelled: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    forest: ChosenPathForest,
) -> DataFrame:
    """Return ``doc`` and ``component`` from ``edges`` plus the edges the forest finds between different labels."""
    pairs_per_label = 1
    label = coalesce("component", "doc").alias("label")
    while True:
        pairs = find_candidate_pairs(labelled, sets, forest, pairs_per_label)
        pairs, n_pending = materialize_with_metric(pairs, count_if("more"), "proposed")
        new_edges = _confirm(
            pairs.select("a", "b"), texts, shingle_words, forest.threshold
        )
        components = connected_components(
            edges.union(new_edges), "a", "b"
        ).withColumnRenamed("node", "doc")
        if not n_pending:
            release_scratch_tables(pairs, new_edges)
            return components
        pending_docs = (
            pairs.filter("more")
            .select(explode(array("a", "b")).alias("doc"))
            .distinct()
        )
        pending_labels = materialize(
            pending_docs.join(components, "doc", "left").select(label).distinct(),
            "labels",
        )
        relabelled = labelled.join(components, "doc", "left").select(
            "node", "doc", label
        )
        labelled = materialize(
            relabelled.join(pending_labels, "label", "left_semi"), "members"
        )
        release_scratch_tables(pairs, new_edges, pending_labels)
        edges = components.toDF("a", "b")
        pairs_per_label = pairs_per_label * _WIDENING


@in_small_batches
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A document's shingle set contains its distinct
    sequences of ``shingle_words`` consecutive words, or all its words as one shingle if it has fewer. Two documents
    share an edge if the Jaccard similarity of their sets meets the forest's threshold. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags the document with that id.

    Texts may have any length. Null or blank texts have an empty set and no edges. A row with a null id has no
    edges and no component, and is kept. Rows that share an id are treated as one document that can match on any of
    their texts, and all of them are returned. Empty input produces no rows. Other columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        cast_to_string(text_col).alias("text"), named(id_col).cast("long").alias("doc")
    )
    sketch_schema = (
        "doc long, fingerprint binary, signature binary, parity binary, n_elements long"
    )
    sketches = materialize(
        map_slices(texts, partial(_compute_sketches, shingle_words), sketch_schema),
        "sketches",
    )
    valid_sketches = sketches.filter("n_elements > 0 AND doc IS NOT NULL")
    sketch_aggs = [first(column).alias(column) for column in SKETCH_COLUMNS]
    sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc").alias("doc"), *sketch_aggs
        ),
        "sets",
    )
    duplicate_edges = valid_sketches.join(
        sets.select("fingerprint", col("doc").alias("b")), "fingerprint"
    ).select("doc", "b")

    members = materialize(find_shared_nodes(sets, forest), "members")
    pivot_edges = _confirm(
        find_pivot_pairs(members), texts, shingle_words, forest.threshold
    )
    doc_pivots = pivot_edges.select(col("a").alias("doc"), col("b").alias("pivot"))
    labelled = members.join(doc_pivots, "doc", "left").select(
        "node", "doc", coalesce("pivot", "doc").alias("label")
    )
    components = _merge_components(
        pivot_edges.union(duplicate_edges), labelled, sets, texts, shingle_words, forest
    )
    release_scratch_tables(sets, members, pivot_edges)

    component_id = coalesce("component", "doc")
    return sketches.join(components, "doc", "left").select(
        col("doc").alias(id_col),
        col("n_elements").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    forest: ChosenPathForest = ChosenPathForest(threshold=0.8),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from :func:`near_duplicate_groups`, preserving all columns.

    If several rows share the group's smallest id, the one whose text sorts last is kept. All rows with a null id
    are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, forest, id_col, text_col).toDF(
        "doc", "size", "group", "kept"
    )
    doc_stats = (
        groups.filter("doc IS NOT NULL")
        .groupBy("doc")
        .agg(F.min("kept").alias("kept"), count("*").alias("n"))
    )
    duplicates, n_repeated_ids = materialize_with_metric(
        doc_stats.filter("NOT kept OR n > 1"), count_if("kept"), "duplicates"
    )
    match_col = unique_column_name(docs, "found")
    rank_col = unique_column_name(docs, "place")
    joined = bloom_left_join(
        docs, duplicates, {"doc": named(id_col).cast("long")}, match_col
    )
    deduplicated = joined.filter(col(match_col).isNull())
    if n_repeated_ids:
        rank = row_number().over(
            Window.partitionBy(named(id_col)).orderBy(cast_to_string(text_col).desc())
        )
        deduplicated = deduplicated.union(
            joined.filter(col(match_col)["kept"])
            .withColumn(rank_col, rank)
            .filter(f"{rank_col} = 1")
            .drop(rank_col)
        )
    return deduplicated.drop(match_col)
