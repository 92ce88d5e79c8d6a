"""Run NumPy code inside Spark tasks on size-bounded slices, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import bounded_slices, list_lengths
from reelsmith.session import settings

# Measured in string bytes or list elements. Small enough for the derived arrays to fit in the CPU cache.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(4 * SLICE_SIZE)

Columns = Sequence[Any]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, reinterpreting uint64 hashes as int64."""

    def to_arrow_array(column: Any, dtype: pa.DataType) -> pa.Array:
        if isinstance(column, np.ndarray) and column.dtype == np.uint64:
            column = column.view(np.int64)
        return (
            column.cast(dtype)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )

    arrays = [
        to_arrow_array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _apply_in_slices(
    function: Callable[..., Columns], inputs: Columns, schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    first_col = inputs[0]
    sizes = (
        list_lengths(first_col)
        if pa.types.is_nested(first_col.type)
        else pc.binary_length(first_col).fill_null(0).to_numpy()
    )
    for row_slice in bounded_slices(sizes, size):
        yield record_batch(function(*(column[row_slice] for column in inputs)), schema)


def map_slices(
    df: DataFrame, function: Callable[..., Columns], ddl: str, size: int = SLICE_SIZE
) -> DataFrame:
    """Map ``function`` over slices of ``df``, passing one Arrow array per column.

    The first column must contain strings or lists, whose sizes determine the slice boundaries.
    """
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_slices(function, batch.columns, schema, size)

    return df.mapInArrow(process_partition, ddl)


def with_arrow_columns(
    df: DataFrame, function: Callable[..., Columns], inputs: Sequence[Column], ddl: str
) -> DataFrame:
    """Add or replace columns by running ``function`` as an Arrow UDF with one output row per input row.

    Only ``inputs`` are sent to Python, sliced as in :func:`map_slices`. Because evaluation is lazy, the small
    batch size is set for the rest of the session unless a batch size is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    schema = arrow_schema(ddl)

    def compute(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch.to_struct_array()
                for batch in _apply_in_slices(function, columns, schema, SLICE_SIZE)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    compute_udf = arrow_udf(compute, StructType.fromDDL(ddl)).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    fields = {name: col(result_col)[name] for name in schema.names}
    return (
        df.withColumn(result_col, compute_udf(*inputs))
        .withColumns(fields)
        .drop(result_col)
    )


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame function so that the Spark jobs it triggers use small Arrow batches.

    Each task holds a batch both off-heap and in its Python worker, using hundreds of megabytes at Spark's default.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        with settings(df.sparkSession, {_BATCH_BYTES_CONF_KEY: _BATCH_BYTES}):
            return job(df, *args, **kwargs)

    return wrapper


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def cast_to_string(column: str) -> Column:
    """Cast a text column to string, since an all-null column may be stored as ``NullType``."""
    return named(column).cast("string")


def row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build a compact, non-null composite key from the ID (or a text hash if it is null) and a 32-bit text hash."""
    text = cast_to_string(text_col)
    return {
        "doc": coalesce(named(id_col).cast("long"), xxhash64(text)),
        "version": F.hash(text),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
