"""Scratch storage for intermediate results that survives executor loss.

Intermediate tables are written under the shared directory set by ``spark.checkpoint.dir``. Each
application creates its own subdirectory there, and only that subdirectory is deleted on exit.
"""

from __future__ import annotations

import re
import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reelsmith.session import settings

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_DIR_NAME = f"reelsmith-{uuid4().hex}"

# Once a table is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_WRITERS_LOCK = Lock()
_ACTIVE_WRITER_COUNTS: Counter[SparkSession] = Counter()
_SETTINGS_RESTORE_STACKS: dict[SparkSession, ExitStack] = defaultdict(ExitStack)

# Parquet v2 delta-encodes integers, so sequential IDs take very little space.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_TABLE_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path that every executor can reach and that lasts until the application ends."""
    run_dir = f"{_get_shared_dir(spark)}/{_RUN_DIR_NAME}"
    file_system, hadoop_path = resolve_hadoop_path(spark, run_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return f"{run_dir}/{label}-{uuid4().hex[:12]}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, reference-counted so that the last concurrent writer restores the setting."""
    with _WRITERS_LOCK:
        if not _ACTIVE_WRITER_COUNTS[spark]:
            _SETTINGS_RESTORE_STACKS[spark].enter_context(
                settings(spark, _SHUFFLE_CLEANUP_SETTINGS)
            )
        _ACTIVE_WRITER_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            _ACTIVE_WRITER_COUNTS[spark] -= 1
            if not _ACTIVE_WRITER_COUNTS[spark]:
                del _ACTIVE_WRITER_COUNTS[spark]
                _SETTINGS_RESTORE_STACKS.pop(spark).close()


def materialize(
    df: DataFrame,
    label: str = "step",
    partition_by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate
    size statistics for choosing between broadcast and shuffle joins. ``dense`` trades a slightly
    slower write for better compression, and is intended for copies of an entire source.
    """
    path = new_scratch_path(df.sparkSession, label)
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**(_PARQUET_WRITE_OPTIONS if dense else {})).parquet(
            path, partitionBy=list(partition_by)
        )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _TABLE_PATHS[materialized_df] = path
    return materialized_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        file_system, hadoop_path = resolve_hadoop_path(
            table.sparkSession, _TABLE_PATHS.pop(table)
        )
        file_system.delete(hadoop_path, True)


def materialize_with_metric(
    df: DataFrame, metric: Column, label: str = "step"
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the aggregate ``metric``, observed during the write with no extra pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), label
    )
    return materialized_df, observation.get["measure"]


def materialize_with_count(df: DataFrame, label: str = "step") -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metric(df, count("*"), label)
