"""Versioned Parquet tables on any file system that Spark can write to.

Each write goes to a new directory, ``<root>/<table>/version=<n>/load=<id>``, and is committed by its
``_SUCCESS`` marker. A table consists of the committed loads of its latest version. Replacing creates a
version and appending adds a load, so failed writes are never visible and a job can read the table it
is replacing. Loads are never deleted; retention of old versions is left to the table owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from reelsmith.scratch import resolve_hadoop_path, escape_glob_path, new_scratch_path
from reelsmith.sources.targets import Target

_BASE_LOAD_ID = "base"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Load(NamedTuple):
    """A single committed write."""

    table: str
    version: int
    folder: str

    @property
    def starts_version(self) -> bool:
        return self.folder.rpartition("/")[2].startswith(f"load={_BASE_LOAD_ID}~")


def _write_files(df: DataFrame, folder: str, complete: bool) -> int:
    metrics = Observation()
    df.observe(metrics, count("*").alias("n_rows")).write.option(
        _SUCCESS_MARKER_OPTION, complete
    ).parquet(folder)
    return metrics.get["n_rows"]


class ParquetTarget(Target):
    """A target that stores Parquet tables under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[tuple[str, int], StructType] = {}
        self._staged: dict[DataFrame, tuple[str, int]] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> ParquetTarget:
        """Create an empty temporary target that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "tables"))

    def _find(
        self, table: str, load_pattern: str, version: int | str = "*"
    ) -> list[Load]:
        pattern = f"{escape_glob_path(self.root)}/{escape_glob_path(table)}/version={version}/load={load_pattern}/_SUCCESS"
        file_system, marker_glob = resolve_hadoop_path(self.spark, pattern)
        folders = (
            status.getPath().getParent().toString()
            for status in file_system.globStatus(marker_glob) or ()
        )
        return sorted(
            Load(table, int(folder.split("/")[-2].removeprefix("version=")), folder)
            for folder in folders
        )

    def version(self, table: str) -> int:
        """Return the table's current version, starting at 1, or 0 if the table does not exist."""
        return max(
            (load.version for load in self._find(table, f"{_BASE_LOAD_ID}~*")),
            default=0,
        )

    def location(self, table: str) -> str:
        """Return the current version's directory, which any Parquet reader can open."""
        return f"{self.root}/{table}/version={self.version(table)}"

    def loads(self, table: str) -> list[Load]:
        """List the committed loads of the table's current version."""
        loads = self._find(table, "*", self.version(table))
        if not loads:
            raise FileNotFoundError(f"no table {table} in {self.root}")
        return loads

    def _schema(self, table: str, version: int) -> StructType:
        """Return a version's schema. It is set by the base load and never changes, so it is cached."""
        if (table, version) not in self._schemas:
            base_load = self._find(table, f"{_BASE_LOAD_ID}~*", version)[0]
            self._schemas[table, version] = self.spark.read.parquet(
                escape_glob_path(base_load.folder)
            ).schema
        return self._schemas[table, version]

    def read_loads(self, loads: list[Load]) -> DataFrame:
        """Read the given loads, which must belong to the same table version."""
        reader = self.spark.read.schema(self._schema(loads[0].table, loads[0].version))
        return reader.parquet(*(escape_glob_path(load.folder) for load in loads))

    def size_in_bytes(self, folder: str) -> int:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        return file_system.getContentSummary(hadoop_path).getLength()

    def exists(self, table: str) -> bool:
        return self.version(table) > 0

    def read(self, table: str) -> DataFrame:
        return self.read_loads(self.loads(table))

    def load_ids(self, table: str) -> set[str]:
        return {
            unquote(load.folder.split("~")[-2]) for load in self._find(table, "*~*~*")
        }

    @contextmanager
    def staged(self, table: str, df: DataFrame) -> Iterator[DataFrame]:
        """See :meth:`Target.staged`. Rows are staged in a hidden directory, so appending them only takes a rename."""
        folder = f"{self.root}/{table}/_staged-{uuid4().hex[:12]}"
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        staged_df = None
        try:
            n_rows = _write_files(df, folder, complete=False)
            staged_df = self.spark.read.schema(df.schema).parquet(
                f"{escape_glob_path(folder)}/part-*"
            )
            self._staged[staged_df] = folder, n_rows
            yield staged_df
        finally:
            self._staged.pop(staged_df, None)
            file_system.delete(hadoop_path, True)

    def _publish(self, staged_folder: str, folder: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self.spark, folder)
        file_system.mkdirs(hadoop_path.getParent())
        if not file_system.rename(
            resolve_hadoop_path(self.spark, staged_folder)[1], hadoop_path
        ):
            raise OSError(f"could not move {staged_folder} to {folder}")
        file_system.create(
            resolve_hadoop_path(self.spark, f"{folder}/_SUCCESS")[1]
        ).close()

    def _write(self, table: str, df: DataFrame, version: int, label: str) -> int:
        folder = (
            f"{self.root}/{table}/version={version}/load={label}~{uuid4().hex[:12]}"
        )
        if df in self._staged:
            staged_folder, n_rows = self._staged.pop(df)
            self._publish(staged_folder, folder)
        else:
            n_rows = _write_files(df, folder, complete=True)
        self._schemas[table, version] = df.schema
        return n_rows

    def replace(self, table: str, df: DataFrame) -> int:
        return self._write(table, df, self.version(table) + 1, _BASE_LOAD_ID)

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> int:
        version = self.version(table)
        if (
            version
            and (table_schema := self._schema(table, version).simpleString())
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"table {table} holds {table_schema}, not {df.schema.simpleString()}"
            )
        label = "added" if version else _BASE_LOAD_ID
        if load_id is not None:
            encoded_id = quote(load_id, safe="").replace("~", "%7E")
            if existing_loads := self._find(table, f"*~{encoded_id}~*"):
                return self.read_loads(existing_loads).count()
            label = f"{label}~{encoded_id}"
        return self._write(table, df, max(version, 1), label)
