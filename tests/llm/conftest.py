"""LLM test fixtures, including a Spark-free reader of the sample corpus for the reference implementations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reelsmith.llm import repeated_spans
from reelsmith.sources.tables import table_path


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return lambda name: pq.read_table(table_path(sample_dir, name)).to_pylist()


@pytest.fixture
def n_pieces(monkeypatch) -> list[int]:
    """Record the input row count of the span merge step for each repeated-span search."""
    counts, original_merge = [], repeated_spans._glue

    def count_and_merge(partial_spans):
        counts.append(partial_spans.count())
        return original_merge(partial_spans)

    monkeypatch.setattr(repeated_spans, "_glue", count_and_merge)
    return counts
