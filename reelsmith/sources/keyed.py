"""Merge-on-read upserts into a Parquet table, with write cost proportional to the changes, not the table size.

A merge appends its rows as a delta load, and reads deduplicate by key. Precedence depends on a sort
order rather than arrival order, so merges may be late, out of order or replayed. Deltas are compacted
into a new version once they outgrow the base load or become too numerous to list quickly. Batch jobs
compact on completion so that readers do not need to merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.sources.parquet import Load, ParquetTarget


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the first row per key, ranked by ``order_by`` across all merges."""

    target: ParquetTarget
    name: str
    keys: Sequence[str]
    order_by: Sequence[Column | str]
    min_fold_bytes: int = 128 << 20
    max_change_loads: int = 200

    def exists(self) -> bool:
        return self.target.exists(self.name)

    def _base_and_changes(self) -> tuple[Load, list[Load]]:
        base, *deltas = sorted(
            self.target.loads(self.name), key=lambda load: not load.starts_version
        )
        return base, deltas

    def merge(self, updates: DataFrame) -> int:
        """Upsert ``updates``, resolving conflicts by ``order_by``. Return the number of distinct input keys."""
        n_keys = self.target.append(
            self.name, deduplicate_keep_first(updates, self.keys, self.order_by)
        )
        base, deltas = self._base_and_changes()
        base_bytes = self.target.size_in_bytes(base.folder)
        delta_bytes = (
            self.target.size_in_bytes(self.target.location(self.name)) - base_bytes
        )
        if (
            delta_bytes > max(base_bytes, self.min_fold_bytes)
            or len(deltas) > self.max_change_loads
        ):
            self.fold()
        return n_keys

    def fold(self) -> None:
        """Compact the base and delta loads into a new version that plain Parquet readers can use."""
        if self._base_and_changes()[1]:
            self.target.replace(self.name, self.read())

    def read(self) -> DataFrame:
        """Return the current rows. This takes one scan, plus one shuffle if the table is not compacted."""
        loads = self.target.loads(self.name)
        df = self.target.read_loads(loads)
        return (
            df
            if len(loads) == 1
            else deduplicate_keep_first(df, self.keys, self.order_by)
        )
