"""Split a DataFrame into consecutive chunks for bounded or restartable writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, xxhash64

from reelsmith.functions.basics import any_of, named
from reelsmith.scratch import materialize, release_scratch_tables
from reelsmith.session import settings

_CHUNK_COL = "chunk_in_load"

# Each task writes few chunks, so keep one writer open per chunk. Spark falls back to sorting above this limit.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

# Reading a chunk in place needs one predicate per row range. Above this limit, rewrite the data partitioned by chunk.
_MAX_ROW_RANGES = 32

_LAYOUTS: WeakKeyDictionary[DataFrame, StorageLayout] = WeakKeyDictionary()


class Chunk(NamedTuple):
    """The rows with an index in ``[start, stop)``."""

    rows: DataFrame
    start: int
    stop: int


class ContentFingerprint(NamedTuple):
    """A DataFrame's row count and a content hash that is independent of row order."""

    n_rows: int
    fingerprint: str


class FileRowRange(NamedTuple):
    """The rows of a part file with serial numbers from ``first`` to ``last``, inclusive."""

    part_file: str
    first: int
    last: int


class StorageLayout(NamedTuple):
    """The physical file layout of an indexed DataFrame.

    ``rows`` has ``part_file`` and ``serial`` columns instead of a row index. Each row of ``stretches`` maps a range of
    ``n_rows`` rows in ``part_file``, starting at ``first_serial``, to the row indexes starting at ``rows_before``.
    """

    rows: DataFrame
    stretches: DataFrame

    def cut(
        self, start: int, stop: int, chunk_size: int
    ) -> dict[int, list[FileRowRange]]:
        """Return the file row ranges of each chunk, keyed by the chunk's start index."""
        ranges_by_chunk = defaultdict(list)
        for row_range in self.stretches.collect():
            offset = row_range.first_serial - row_range.rows_before
            low = max(start, row_range.rows_before)
            end = min(stop, row_range.rows_before + row_range.n_rows)
            while low < end:
                chunk_start = low - (low - start) % chunk_size
                high = min(end, chunk_start + chunk_size)
                ranges_by_chunk[chunk_start].append(
                    FileRowRange(row_range.part_file, low + offset, high - 1 + offset)
                )
                low = high
        return ranges_by_chunk

    def read(self, row_ranges: list[FileRowRange]) -> DataFrame:
        """Read the given row ranges. Spark prunes other files and skips pages outside the serial number ranges."""
        in_files = F.col("part_file").isin(
            [row_range.part_file for row_range in row_ranges]
        )
        in_ranges = any_of(
            F.col("serial").between(row_range.first, row_range.last)
            for row_range in row_ranges
        )
        return self.rows.filter(in_files & in_ranges).drop("part_file", "serial")


def register_layout(indexed_df: DataFrame, layout: StorageLayout) -> DataFrame:
    """Register ``layout`` so :func:`iter_chunks` can read chunks in place, and return ``indexed_df`` unchanged."""
    _LAYOUTS[indexed_df] = layout
    return indexed_df


def compute_fingerprint(df: DataFrame) -> ContentFingerprint:
    """Compute a content fingerprint in one pass. Using it as a load ID makes repeated loads detectable."""
    # xxhash64 skips nulls, so also hash each column's null flag.
    row_hash = xxhash64(
        *map(named, df.columns), *(named(col).isNull() for col in df.columns)
    )
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
    return ContentFingerprint(n_rows, f"{n_rows}x{int(hash_sum or 0) % 2**64:016x}")


def iter_chunks(
    indexed_df: DataFrame, index_col: str, start: int, stop: int, chunk_size: int
) -> Iterator[Chunk]:
    """Yield the rows in ``[start, stop)`` in chunks of ``chunk_size``. ``index_col`` must be gapless and is dropped.

    Each chunk scans only its own rows. DataFrames registered with :func:`register_layout` are read in place unless
    too fragmented. Otherwise, one parallel write partitions the rows into a scratch table, released after the last chunk.
    """
    if start >= stop:
        return
    layout = _LAYOUTS.get(indexed_df)
    ranges_by_chunk = layout.cut(start, stop, chunk_size) if layout else {}
    if ranges_by_chunk and max(map(len, ranges_by_chunk.values())) <= _MAX_ROW_RANGES:
        for chunk_start in range(start, stop, chunk_size):
            yield Chunk(
                layout.read(ranges_by_chunk[chunk_start]),
                chunk_start,
                min(chunk_start + chunk_size, stop),
            )
        return
    slice_df = indexed_df.filter(named(index_col).between(start, stop - 1))
    chunk_id = call_function("div", named(index_col) - start, lit(chunk_size))
    with settings(indexed_df.sparkSession, _CONCURRENT_WRITER_CONF):
        staged_df = materialize(
            slice_df.withColumn(_CHUNK_COL, chunk_id).drop(index_col),
            "chunks",
            [_CHUNK_COL],
            dense=True,
        )
    for i, chunk_start in enumerate(range(start, stop, chunk_size)):
        yield Chunk(
            staged_df.filter(F.col(_CHUNK_COL) == i).drop(_CHUNK_COL),
            chunk_start,
            min(chunk_start + chunk_size, stop),
        )
    release_scratch_tables(staged_df)
