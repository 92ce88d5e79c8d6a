"""The interface for storage targets that loads write to."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from reelsmith.scratch import materialize, release_scratch_tables


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


class Target(ABC):
    """A set of named tables that supports one writer at a time. Every write returns its row count."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df``. If computing ``df`` fails, the table is unchanged."""

    @abstractmethod
    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> int:
        """Append rows, creating the table if needed. Appends with a ``load_id`` are idempotent."""

    @abstractmethod
    def load_ids(self, table: str) -> set[str]:
        """Return the load IDs of the table's fully committed appends."""

    @contextmanager
    def staged(self, table: str, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` without modifying any table. The result can be read and then appended within the block."""
        staged_df = materialize(df, table)
        try:
            yield staged_df
        finally:
            release_scratch_tables(staged_df)

    def require_absent(self, table: str) -> None:
        if self.exists(table):
            raise TableExistsError(f"table {table} already exists")

    def create(self, table: str, df: DataFrame) -> int:
        """Create a table from ``df``. Raise :class:`TableExistsError` if it already exists."""
        self.require_absent(table)
        return self.replace(table, df)
