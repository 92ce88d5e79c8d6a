"""Resumable, incremental loading of delivered rating files in ``file_id`` order.

The order only determines which files a run loads; they are all appended in one atomic, parallel
write. The files are first added to a registry under that write's load ID. An entry takes effect only
once the write commits, so progress stays consistent with the data wherever a run fails, and
late-arriving files need no special handling.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, expr, lit

from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.ordering import with_exclusive_prefix_sums
from reelsmith.plans.loads import RATINGS, REJECTED_RATING_LINES, LoadReport
from reelsmith.sources import delivery
from reelsmith.sources.delivery import BAD, GOOD, SKIPPED, has_status
from reelsmith.sources.targets import Target

logger = logging.getLogger(__name__)

LOAD_LOG = "rating_load_log"
FILE_REGISTRY = "rating_files"

# A numeric ID or a file path.
FileId = int | str


class RunOutcome(NamedTuple):
    """A run's written row count, the cumulative row count, and the file it stopped at, if any."""

    n_rows: int
    n_rows_so_far: int
    failed_file: FileId | None


def read_file_registry(target: Target) -> DataFrame | None:
    """Return the :func:`count_lines_by_file` counts for committed files, or None before the first run."""
    if not target.exists(FILE_REGISTRY):
        return None
    return (
        target.read(FILE_REGISTRY)
        .filter(F.col("load_id").isin(list(target.load_ids(RATINGS))))
        .drop("load_id")
    )


def _exclude_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    return (
        df
        if files is None
        else join_null_safe(
            df, files.select("file_id").distinct(), ["file_id"], "left_anti"
        )
    )


def _read_if_exists(target: Target, table: str) -> DataFrame | None:
    return target.read(table) if target.exists(table) else None


def _append_files(
    parsed_lines: DataFrame, ratings: DataFrame, target: Target, report: LoadReport
) -> int:
    load_id = uuid4().hex
    report.write(
        target.append,
        FILE_REGISTRY,
        count_lines_by_file(parsed_lines).withColumn("load_id", lit(load_id)),
    )
    return report.write(partial(target.append, load_id=load_id), RATINGS, ratings)


def append_rating_files(
    lines: DataFrame, target: Target, run_no: int, strict: bool = True
) -> RunOutcome:
    """Append files that have not been loaded yet, tagging each row with ``run_no``.

    In strict mode, the run stops before the first file containing an invalid line. Otherwise, invalid
    lines are quarantined and all pending files are loaded.
    """
    report = LoadReport()
    loaded_files = read_file_registry(target)
    n_existing = (
        0 if loaded_files is None else loaded_files.agg(F.sum("n_rows")).first()[0] or 0
    )
    pending = delivery.materialize_rating_lines(_exclude_files(lines, loaded_files))
    failed_file = None
    if strict:
        failed_file = pending.filter(has_status(BAD)).agg(F.min("file_id")).first()[0]
    else:
        rejects = _exclude_files(
            delivery.get_rejected_rating_lines(pending),
            _read_if_exists(target, REJECTED_RATING_LINES),
        )
        report.write(target.append, REJECTED_RATING_LINES, rejects)
    if failed_file is not None:
        pending = pending.filter(F.col("file_id") < failed_file)

    ratings = delivery.extract_rating_rows(pending).withColumn("run_no", lit(run_no))
    n_rows = _append_files(pending, ratings, target, report)
    if failed_file is not None:
        logger.warning(
            "stopped at faulty file %s with %d rows imported so far",
            failed_file,
            n_existing + n_rows,
        )
    return RunOutcome(n_rows, n_existing + n_rows, failed_file)


def count_lines_by_file(parsed_lines: DataFrame) -> DataFrame:
    """Count valid (``n_rows``), invalid (``n_bad``) and skipped (``n_skipped``) lines per ``file_id``."""
    aliases = {GOOD: "n_rows", BAD: "n_bad", SKIPPED: "n_skipped"}
    return parsed_lines.groupBy("file_id").agg(
        *(count_if(has_status(status)).alias(name) for status, name in aliases.items())
    )


def with_row_ranges(
    chunks: DataFrame, batch_col: str, chunk_offset: int = 0, row_offset: int = 0
) -> DataFrame:
    """Number the chunks of a load and derive each chunk's row range from the running total of ``n_rows``."""
    increments = {"chunk_no": lit(1), "rows_from": F.col("n_rows")}
    offset_cols = {
        "chunk_no": F.col("chunk_no") + chunk_offset,
        "rows_from": F.col("rows_from") + row_offset,
    }
    count_cols = [col for col in chunks.columns if col != batch_col]
    numbered = with_exclusive_prefix_sums(chunks, [batch_col], increments).withColumns(
        offset_cols
    )
    return numbered.select(
        batch_col,
        "chunk_no",
        *count_cols,
        "rows_from",
        expr("rows_from + n_rows AS rows_to"),
    )


def rebuild_load_log(loaded_rows: DataFrame, batch_col: str) -> DataFrame:
    """Rebuild the load log from the loaded rows, using ``batch_col`` to identify each row's chunk."""
    return with_row_ranges(
        loaded_rows.groupBy(batch_col).agg(count("*").alias("n_rows")), batch_col
    )


def append_and_log(lines: DataFrame, target: Target) -> LoadReport:
    """Append valid lines from new files and add one load log row per file, including the load's elapsed seconds."""
    report = LoadReport()
    with report.stage("read ratings"):
        pending = delivery.materialize_rating_lines(
            _exclude_files(lines, read_file_registry(target))
        )
    _append_files(pending, delivery.extract_rating_rows(pending), target, report)
    with report.stage("count lines"):
        load_log = _read_if_exists(target, LOAD_LOG)
        n_chunks, n_rows = (
            (0, 0)
            if load_log is None
            else load_log.agg(count("*"), F.max("rows_to")).first()
        )
        new_entries = with_row_ranges(
            _exclude_files(read_file_registry(target), load_log),
            "file_id",
            n_chunks,
            n_rows or 0,
        )
    audit_cols = {
        "loaded_at": current_timestamp(),
        "elapsed_seconds": lit(report.seconds),
    }
    report.write(target.append, LOAD_LOG, new_entries.withColumns(audit_cols))
    return report
