"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    first,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from reelsmith.functions.basics import literal_map
from reelsmith.scratch import materialize, release_scratch_tables


@dataclass(frozen=True)
class SampleLimits:
    """Sample size limits. The text and byte budgets are split evenly among the ``n_labels`` most frequent labels."""

    n_texts: int = 4000
    n_bytes: int = 16 << 20
    n_labels: int = 200


def text_fingerprint(text: Column) -> list[Column]:
    """Return the hash and byte length columns used to select a sample without shuffling the full texts."""
    return [xxhash64(text).alias("text_hash"), octet_length(text).alias("n_bytes")]


def _select_sample_keys(
    candidates: DataFrame, limits: SampleLimits
) -> list[tuple[Any, int]]:
    deduplicated = materialize(
        candidates.filter("label IS NOT NULL AND n_bytes > 0").distinct(), "candidates"
    )
    counts = dict(
        deduplicated.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(limits.n_labels)
    )
    sample_keys = []
    if counts:
        max_texts = limits.n_texts // len(counts)
        max_bytes = limits.n_bytes // len(counts)
        # Oversample by 2x to allow for sampling variance and texts that exceed the byte budget.
        fractions = literal_map(
            {label: 2 * max_texts / count for label, count in counts.items()}
        )
        oversampled = deduplicated.filter(
            col("text_hash") / 2.0**64 + 0.5 <= fractions[col("label")]
        )
        n_texts, n_bytes = Counter(), Counter()
        for row in oversampled.orderBy("text_hash", "label").take(4 * limits.n_texts):
            if (
                n_texts[row.label] < max_texts
                and n_bytes[row.label] + row.n_bytes <= max_bytes
            ):
                n_texts[row.label] += 1
                n_bytes[row.label] += row.n_bytes
                sample_keys.append((row.label, row.text_hash))
    release_scratch_tables(deduplicated)
    return sample_keys


def sample_texts(
    texts: DataFrame, candidates: DataFrame, limits: SampleLimits
) -> dict[Any, list[str]]:
    """Sample distinct, non-empty, untruncated texts per label, ordered by hash and independent of partitioning.

    ``candidates`` holds each labelled text's ``label`` and :func:`text_fingerprint`; ``texts`` holds the ``text`` column.
    """
    sample_keys = _select_sample_keys(candidates, limits)
    if not sample_keys:
        return {}
    sample_hashes = texts.sparkSession.createDataFrame(
        pa.table({"text_hash": [text_hash for _, text_hash in sample_keys]})
    )
    matched = texts.select(xxhash64("text").alias("text_hash"), "text").join(
        broadcast(sample_hashes), "text_hash", "semi"
    )
    text_by_hash = dict(
        matched.groupBy("text_hash").agg(make_valid_utf8(first("text"))).collect()
    )
    sample = defaultdict(list)
    for label, text_hash in sample_keys:
        sample[label].append(text_by_hash[text_hash])
    return dict(sorted(sample.items()))
