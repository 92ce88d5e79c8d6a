"""Read the corpus tables from a directory of Parquet data.

``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality, toxic (for a subset of documents)
``benchmark``      item_id, text
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
``embeddings``     vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsmith.sources.tables import repartition_if_small, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, repartitioning it if it is too small to use the cluster's full parallelism."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)
