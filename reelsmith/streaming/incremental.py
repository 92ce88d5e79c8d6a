"""Incremental loading of a directory of CSV files, with exactly-once semantics across restarts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from reelsmith.functions.basics import quoted
from reelsmith.plans.loads import RATINGS, LoadError, LoadReport
from reelsmith.sources.files import CSV_OPTIONS, RATING_FILE_SCHEMA, cast_to_schema
from reelsmith.sources.tables import RATING_TYPES
from reelsmith.sources.targets import Target
from reelsmith.streaming.runner import StreamOptions, start

logger = logging.getLogger(__name__)


def incremental_load(
    spark: SparkSession,
    source_dir: str,
    schema: Mapping[str, str],
    target: Target,
    table: str,
    checkpoint: str,
    files_per_chunk: int | None = None,
    names: Sequence[str] | None = None,
) -> LoadReport:
    """Append files not yet recorded in ``checkpoint``, and report each chunk's row count and duration.

    ``schema`` maps header names to types, and ``names`` optionally sets the output column names. Each chunk
    is a micro-batch whose files load in parallel, one file per core by default. A file that does not match
    the schema fails the load, but earlier chunks remain committed.
    """
    raw_stream = (
        spark.readStream.options(**CSV_OPTIONS)
        .option(
            "maxFilesPerTrigger",
            files_per_chunk or spark.sparkContext.defaultParallelism,
        )
        # By default, Spark skips late-arriving files that are over a week older than the newest file.
        .option("maxFileAge", "36500d")
        .csv(
            source_dir,
            schema=", ".join(f"{quoted(col)} string" for col in schema),
            mode="FAILFAST",
        )
    )
    report = LoadReport()

    def append_chunk(chunk_df: DataFrame, chunk_id: str) -> None:
        report.write(
            lambda table_name, df: target.append(table_name, df, chunk_id),
            table,
            chunk_df,
        )

    typed_stream = raw_stream.select(*cast_to_schema(raw_stream, schema)).toDF(
        *(names or schema)
    )
    try:
        start(typed_stream, append_chunk, StreamOptions(checkpoint)).awaitTermination()
    except StreamingQueryException as error:
        raise LoadError(f"write {table} after {report.n_rows} rows", error) from error
    logger.info("imported %d rows in %d chunks", report.n_rows, len(report.writes))
    return report


def load_rating_chunks(
    spark: SparkSession,
    source_dir: str,
    target: Target,
    checkpoint: str,
    files_per_chunk: int | None = None,
) -> LoadReport:
    """Load ratings CSV files into the ``ratings`` table using :func:`incremental_load`."""
    return incremental_load(
        spark,
        source_dir,
        RATING_FILE_SCHEMA,
        target,
        RATINGS,
        checkpoint,
        files_per_chunk,
        list(RATING_TYPES),
    )
