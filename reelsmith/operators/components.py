"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
converges in O(log n) iterations, and the edge count never grows. Neighbours are aggregated to their
minimum rather than collected, so the cost of a high-degree node is proportional to its edge count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from reelsmith.operators.joins import join_null_safe
from reelsmith.scratch import materialize, release_scratch_tables


def _with_min_parent(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Add a ``lowest`` column with the minimum of the node in ``node_col`` and its parents."""
    min_parent_df = edges_df.groupBy(col("node").alias(node_col)).agg(
        F.min("parent").alias("lowest")
    )
    return join_null_safe(edges_df, min_parent_df, [node_col], "left").withColumn(
        "lowest", coalesce("lowest", node_col)
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_parent(edges_df, "parent").select(
        "node", col("lowest").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    relinked_df = _with_min_parent(edges_df, "node").select(
        node.alias("node"), col("lowest").alias("parent")
    )
    return relinked_df.distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("n_edges"), F.max("has_parent").alias("has_parent")
    )
    return degrees_df.filter("has_parent AND n_edges > 1").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by the component's minimum node.

    The minimum node of each component is its root and is omitted from the result.
    """
    directed_df = df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges_df = materialize(directed_df.filter("node != parent"), "edges")
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
        release_scratch_tables(previous_df)
    return edges_df.withColumnRenamed("parent", "component")
