"""Find the top-k most similar sets for every set, by exact Jaccard similarity.

The input has one row per item and member, such as a film and one of its fans. The overlap counts are the product
of that sparse matrix with its transpose, computed one block of rows at a time (Gustavson, 1978). This avoids
materializing a row for every pair:

* Items with too few members to qualify are filtered out first.
* The rest are indexed in size order. An index then identifies both the item and its size, so lists store only indices.
* Items are assigned to blocks with roughly equal workloads. A block receives each relevant member's item list
  once, however many of the block's items that member has, so a very active member costs one list per block.
* Each block counts its overlaps in memory, in small batches of items, and emits only the top k for each item.
* A skewed item whose members' lists are too large for one block is split across several, which emit partial counts.

The compute cost is still the sum of the members' squared list lengths, which exact results require in the worst case.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.operators.grouping import top_k_per_group
from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.ordering import with_row_index
from reelsmith.operators.partitions import partitions_for
from reelsmith.scratch import (
    materialize,
    materialize_with_metric,
    release_scratch_tables,
)

# Pickle the UDF by value, so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of item pairs per block, and per batch when a block expands its lists into pairs.
BLOCK_PAIRS = 4_000_000
_PAIRS_PER_STEP = 100_000

# Limit each item to one of this many parts of a block, so that hash-assigned blocks stay balanced.
_PARTS_PER_BLOCK = 4


def _count_item_overlaps(
    entries: pa.Array,
    other_lists: pa.Array,
    list_indices: np.ndarray,
    k: int,
    min_common: int,
) -> pa.Table:
    """Count overlaps for a batch of items, given all their ``entries`` in a block and each entry's list index."""
    items, sizes, is_split = (
        field.to_numpy(zero_copy_only=False) for field in entries.flatten()
    )
    others, other_sizes = (
        field.to_numpy(zero_copy_only=False)
        for field in other_lists.flatten().flatten()
    )
    _, item_first_idx, item_codes = np.unique(
        items, return_index=True, return_inverse=True
    )
    _, other_first_idx, other_codes = np.unique(
        others, return_index=True, return_inverse=True
    )

    offsets = other_lists.offsets.to_numpy()
    candidate_lists = pa.ListArray.from_arrays(offsets - offsets[0], other_codes).take(
        list_indices
    )
    pair_codes = (
        item_codes.repeat(candidate_lists.value_lengths()) * len(other_first_idx)
        + candidate_lists.flatten().to_numpy()
    )
    pair_codes, n_common = np.unique(pair_codes, return_counts=True)
    left = item_first_idx[pair_codes // len(other_first_idx)]
    right = other_first_idx[pair_codes % len(other_first_idx)]

    is_candidate = (items[left] != others[right]) & (
        is_split[left] | (n_common >= min_common)
    )
    left = left[is_candidate]
    right = right[is_candidate]
    n_common = n_common[is_candidate]
    # The sort is stable and each item's pairs are already ordered by the other item, which breaks ties.
    order = np.lexsort(
        (-n_common, -n_common / (sizes[left] + other_sizes[right] - n_common), left)
    )
    rank = np.arange(len(order)) - np.searchsorted(left[order], left[order])
    selected = order[(rank < k) | is_split[left[order]]]
    left = entries.take(left[selected]).flatten()
    right = other_lists.flatten().take(right[selected]).flatten()
    return pa.table(
        [*left[:2], *right, n_common[selected]],
        ["item", "size", "other", "other_size", "n_common"],
    )


def _count_block_overlaps(block: pa.Table, k: int, min_common: int) -> pa.Table:
    """Count overlaps for a block's ``own`` items: the top ``k`` per unsplit item, and all partial counts per split item."""
    own_lists = block["own"].combine_chunks()
    other_lists = block["others"].combine_chunks()
    entries = own_lists.flatten()
    row_indices = own_lists.value_parent_indices().to_numpy()
    _, item_codes = np.unique(
        entries.field("item").to_numpy(zero_copy_only=False), return_inverse=True
    )
    n_pairs = np.bincount(
        item_codes, other_lists.value_lengths().to_numpy()[row_indices]
    ).astype(np.int64)
    batch_ids = ((n_pairs.cumsum() - n_pairs) // _PAIRS_PER_STEP)[item_codes]
    order, counts = np.argsort(batch_ids), []
    for entry_indices in np.split(order, np.flatnonzero(np.diff(batch_ids[order])) + 1):
        batch_rows, list_indices = np.unique(
            row_indices[entry_indices], return_inverse=True
        )
        counts.append(
            _count_item_overlaps(
                entries.take(entry_indices),
                other_lists.take(batch_rows),
                list_indices,
                k,
                min_common,
            )
        )
    return pa.concat_tables(counts).combine_chunks()


def _with_item_sizes(
    block: pa.Table, start_indices: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Add each item's size to a block's lists. ``start_indices`` holds the first item index for each of the ``sizes``."""

    def build_entries(lists: pa.Array, **extra_fields: pa.Array) -> pa.Array:
        items = lists.flatten()
        offsets = lists.offsets.to_numpy()
        size = sizes[np.searchsorted(start_indices, items.to_numpy(), side="right") - 1]
        structs = pa.StructArray.from_arrays(
            [items, size, *extra_fields.values()], ["item", "size", *extra_fields]
        )
        return pa.ListArray.from_arrays(offsets - offsets[0], structs)

    batches = block.to_batches()
    own_chunks = [
        build_entries(batch["own"], is_split=batch["is_split"].flatten())
        for batch in batches
    ]
    other_chunks = [build_entries(batch["others"]) for batch in batches]
    return pa.table(
        {"own": pa.chunked_array(own_chunks), "others": pa.chunked_array(other_chunks)}
    )


def _assign_lists_to_blocks(
    member_lists: DataFrame, items: DataFrame, n_blocks: int, block_pairs: int
) -> DataFrame:
    """Return a row per member and ``block``, with the member's item indices in that block (``own``) and overall (``others``)."""
    n_parts = ceil(col("n_pairs") / math.ceil(block_pairs / _PARTS_PER_BLOCK)).alias(
        "n_parts"
    )
    memberships = member_lists.filter("n_items > 1").select(
        "member", explode("ids").alias("id")
    )
    memberships = join_null_safe(
        memberships, items.select("id", "item", n_parts), ["id"]
    )

    block = (
        pmod(xxhash64("item"), lit(n_blocks)) + pmod(xxhash64("member"), "n_parts")
    ) % n_blocks
    entry = struct("item", block.alias("block"), (col("n_parts") > 1).alias("is_split"))
    # Repartition first: the join scatters a member's rows, so map-side aggregation would only build single-element lists.
    members = (
        memberships.repartition("member")
        .groupBy("member")
        .agg(collect_list(entry).alias("entries"))
    )
    members = members.filter(F.size("entries") > 1).withColumn(
        "others", sort_array("entries.item")
    )
    assigned = members.withColumn("block", explode(array_distinct("entries.block")))
    assigned = assigned.withColumn(
        "own", F.filter("entries", lambda x: x["block"] == col("block"))
    )
    return assigned.selectExpr("block", "own.item AS own", "own.is_split", "others")


def _block_counts(
    blocks: DataFrame, items: DataFrame, n_blocks: int, k: int, min_common: int
) -> DataFrame:
    """Apply :func:`_count_block_overlaps` to each block produced by :func:`_assign_lists_to_blocks`."""
    # Safe to collect: n distinct sizes require at least n * (n + 1) / 2 memberships, so there are few of them.
    by_size = (
        items.groupBy("size")
        .agg(F.min("item").alias("first"))
        .toArrow()
        .sort_by("size")
    )
    start_indices = by_size["first"].to_numpy()
    sizes = by_size["size"].to_numpy()

    # The lists are small but expand to many pairs, so set the partition count to stop AQE from coalescing by size.
    n_partitions = min(
        n_blocks, int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    item_type = items.schema["item"].dataType.simpleString()
    schema = f"item {item_type}, size long, other {item_type}, other_size long, n_common long"
    grouped = blocks.repartition(n_partitions, "block").groupBy("block")
    return grouped.applyInArrow(
        lambda block: _count_block_overlaps(
            _with_item_sizes(block, start_indices, sizes), k, min_common
        ),
        schema,
    )


def _aggregate_frequent_keys(
    df: DataFrame, key: str, name: str, min_count: int, *aggregates: Column
) -> DataFrame:
    """Return each ``key`` with at least ``min_count`` rows, along with its row count as ``name`` and the ``aggregates``."""
    return (
        df.groupBy(key)
        .agg(count("*").alias(name), *aggregates)
        .filter(col(name) >= min_count)
    )


def _index_items(member_lists: DataFrame, min_common: int) -> tuple[DataFrame, int]:
    """Return the eligible items (``id``, ``size``, ``n_pairs`` and the index ``item``) and their total pair count."""
    exploded = member_lists.select("n_items", explode("ids").alias("id"))
    item_stats = _aggregate_frequent_keys(
        exploded, "id", "size", min_common, F.sum("n_items").alias("n_pairs")
    )
    item_stats, (n_items, n_pairs) = materialize_with_metric(
        item_stats, struct(count("*"), F.sum("n_pairs")), "work"
    )
    indexed = with_row_index(item_stats, ["size", "id"], "item")
    release_scratch_tables(item_stats)
    return (
        indexed.withColumn(
            "item", col("item").cast("int" if n_items < 2**31 else "long")
        ),
        n_pairs or 0,
    )


def find_top_overlaps(
    memberships: DataFrame,
    item: str,
    member: str,
    k: int,
    min_common: int = 1,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Find each item's ``k`` most similar items among those sharing at least ``min_common`` members.

    Returns ``item``, ``place``, ``other``, ``n_common``, ``similarity`` and the two sets' ``size`` and
    ``other_size``. ``place`` ranks by similarity, then by shared members, then by lowest ``other``.
    Duplicate rows count once. The result is exact regardless of ``block_pairs``.
    """
    valid_df = memberships.select(
        named(item).alias("id"), named(member).alias("member")
    ).dropna()
    member_lists = (
        valid_df.groupBy("member")
        .agg(collect_set("id").alias("ids"))
        .withColumn("n_items", F.size("ids"))
    )
    member_lists = materialize(member_lists, "memberships")
    items, n_pairs = _index_items(member_lists, min_common)
    n_blocks = partitions_for(member_lists, n_pairs, block_pairs)
    # Force a sort-merge join: the items grow with the input, but compress so well that Spark would broadcast them.
    lookup = items.hint("merge")
    blocks = _assign_lists_to_blocks(member_lists, lookup, n_blocks, block_pairs)

    pairs = _block_counts(blocks, items, n_blocks, k, min_common).groupBy(
        "item", "size", "other", "other_size"
    )
    summed = pairs.agg(F.sum("n_common").alias("n_common")).filter(
        col("n_common") >= min_common
    )
    scored = summed.withColumn(
        "similarity", expr("n_common / (size + other_size - n_common)")
    )
    # Tied candidates have the same size, so ordering them by index is equivalent to ordering by id.
    top = top_k_per_group(
        scored, ["item"], [desc("similarity"), desc("n_common"), "other"], k
    )
    top = top.join(lookup.select("item", "id"), "item")
    top = join_null_safe(
        top, lookup.selectExpr("item AS other", "id AS other_id"), ["other"]
    )
    return top.selectExpr(
        "id AS item",
        "place",
        "other_id AS other",
        "n_common",
        "similarity",
        "size",
        "other_size",
    )
