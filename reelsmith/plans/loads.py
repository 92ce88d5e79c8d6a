"""Load pipelines: build the catalog, overwrite the ``movies`` table, then append to ``ratings``.

A load is a series of named stages. The first failure raises :class:`LoadError` and aborts the
remaining stages. Earlier writes are not rolled back, as there is no cross-table transaction.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from reelsmith.operators.chunks import compute_fingerprint, iter_chunks
from reelsmith.operators.columns import fill_nulls
from reelsmith.operators.joins import left_join_lookup
from reelsmith.operators.ordering import with_row_index
from reelsmith.plans.catalog import build_catalog
from reelsmith.plans.metadata import find_columns_to_keep_as_text, log_lossy_conversions
from reelsmith.plans.ratings import join_catalog_with_ratings, with_rating_index
from reelsmith.scratch import materialize
from reelsmith.sources import delivery
from reelsmith.sources.files import (
    scan_infoboxes,
    scan_metadata,
    scan_numbered_ratings,
    scan_ratings,
)
from reelsmith.sources.tables import RATING_TYPES, Sources
from reelsmith.sources.targets import Target

logger = logging.getLogger(__name__)

MOVIES = "movies"
RATINGS = "ratings"
MOVIES_WITH_RATINGS = "movies_with_ratings"
REJECTED_INFOBOX_FILES = "rejected_infobox_files"
REJECTED_METADATA_FILES = "rejected_metadata_files"
REJECTED_RATING_LINES = "rejected_rating_lines"

# Contiguous row index of a rating within its source. Used to order chunks; not written to the target.
SOURCE_POSITION_COL = "source_position"


class LoadError(RuntimeError):
    """Raised when a load fails in ``stage``. The original exception is chained as the cause."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"the load failed in stage '{stage}': {cause}")
        self.stage = stage


class TableWriteMetrics(NamedTuple):
    table_name: str
    n_rows: int
    seconds: float


class ChunkWriteMetrics(NamedTuple):
    """A chunk's source row range and the elapsed load time, in seconds, when its write completed."""

    rows_from: int
    rows_to: int
    seconds: float


@dataclass
class LoadReport:
    """Runs the stages of a load and tracks rows written and elapsed time."""

    writes: list[TableWriteMetrics] = field(default_factory=list)
    chunks: list[ChunkWriteMetrics] = field(default_factory=list)
    seconds: float = 0.0

    @property
    def n_rows(self) -> int:
        return sum(write.n_rows for write in self.writes)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            raise LoadError(name, error) from error
        self.seconds += time.monotonic() - start_time

    def together(self, stages: Mapping[str, Callable[[], Any]]) -> list[Any]:
        """Run independent stages concurrently and return their results in input order."""
        start_time = time.monotonic()
        with ThreadPoolExecutor(len(stages)) as pool:
            futures = {name: pool.submit(stage) for name, stage in stages.items()}
        for name, future in futures.items():
            if error := future.exception():
                raise LoadError(name, error) from error
        self.seconds += time.monotonic() - start_time
        return [future.result() for future in futures.values()]

    def write(
        self,
        action: Callable[[str, DataFrame], int],
        table: str,
        df: DataFrame,
        detail: str = "",
    ) -> int:
        seconds_before = self.seconds
        with self.stage(f"write {table} {detail}".rstrip()):
            n_rows = action(table, df)
        self.writes.append(
            TableWriteMetrics(table, n_rows, self.seconds - seconds_before)
        )
        logger.info(
            "wrote %d rows to %s, %.1f s into the load", n_rows, table, self.seconds
        )
        return n_rows


def _cli_flag(help_text: str) -> bool:
    return field(default=False, metadata={"help": help_text, "action": "store_true"})


@dataclass(frozen=True)
class LoadOptions:
    """Options that override the default load behavior."""

    drop_bad_matches: bool = _cli_flag(
        "leave out the pairs that join a recent page to an old film"
    )
    first_load: bool = _cli_flag("refuse to run if table movies exists")
    row_index: bool = _cli_flag(
        "give movies and ratings a gapless index column, at the cost of a sort each"
    )
    rating_counts: bool = _cli_flag("also replace table movies_with_ratings")
    keep_text: bool = _cli_flag(
        "store a metadata column as text if some value in it does not convert"
    )
    chunk_rows: int | None = field(
        default=None,
        metadata={
            "help": "append the ratings so many at a time; a rerun resumes after the stored chunks",
            "type": int,
        },
    )

    def __post_init__(self) -> None:
        if self.chunk_rows is not None and self.chunk_rows < 1:
            raise ValueError("chunk_rows must be positive")


DEFAULT_LOAD_OPTIONS = LoadOptions()


def run_catalog_load(
    sources: Sources,
    target: Target,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    report: LoadReport | None = None,
) -> LoadReport:
    """Rebuild the catalog and overwrite the ``movies`` table. If that fails, the existing table is preserved."""
    if options.rating_counts and sources.ratings is None:
        raise ValueError("counting ratings needs the ratings source")
    report = report or LoadReport()
    if options.first_load:
        with report.stage("check target"):
            target.require_absent(MOVIES)
    with report.stage("build catalog"):
        text_cols = (
            find_columns_to_keep_as_text(sources.metadata) if options.keep_text else ()
        )
        catalog = build_catalog(
            sources.records, sources.metadata, options.drop_bad_matches, text_cols
        )
        if not options.keep_text:
            log_lossy_conversions(sources.metadata)
        if options.row_index or options.rating_counts:
            catalog = materialize(catalog, "catalog")
        movies = (
            with_row_index(catalog, ["imdb_id", "kaggle_id"])
            if options.row_index
            else catalog
        )
    report.write(
        target.create if options.first_load else target.replace, MOVIES, movies
    )
    if options.rating_counts:
        with report.stage("count ratings"):
            movies_with_ratings = join_catalog_with_ratings(catalog, sources.ratings)
        report.write(target.replace, MOVIES_WITH_RATINGS, movies_with_ratings)
    return report


def _append_in_chunks(
    indexed_ratings: DataFrame, target: Target, chunk_rows: int, report: LoadReport
) -> None:
    """Append ratings in source position order, resuming from any previous run on the same data.

    Each chunk's load ID encodes the source fingerprint and the chunk's end offset, so progress stays
    consistent with the table and the chunk size can change between runs.
    """
    with report.stage("find progress"):
        source = compute_fingerprint(indexed_ratings)
        load_id_parts = (
            load_id.partition("-to-") for load_id in target.load_ids(RATINGS)
        )
        n_committed = max(
            (
                int(end)
                for prefix, _, end in load_id_parts
                if prefix == source.fingerprint
            ),
            default=0,
        )
        chunks = iter_chunks(
            indexed_ratings, SOURCE_POSITION_COL, n_committed, source.n_rows, chunk_rows
        )
        chunk = next(chunks, None)
    if not source.n_rows and not target.exists(RATINGS):
        report.write(target.append, RATINGS, indexed_ratings.drop(SOURCE_POSITION_COL))
    while chunk:
        append_chunk = partial(
            target.append, load_id=f"{source.fingerprint}-to-{chunk.stop}"
        )
        report.write(append_chunk, RATINGS, chunk.rows, f"after {chunk.start} rows")
        report.chunks.append(ChunkWriteMetrics(chunk.start, chunk.stop, report.seconds))
        logger.info(
            "imported rows %d to %d of %d", chunk.start, chunk.stop, source.n_rows
        )
        chunk = next(chunks, None)


def run_full_load(
    sources: Sources,
    target: Target,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    report: LoadReport | None = None,
) -> LoadReport:
    """Run the catalog load, then append the raw ratings. The append is idempotent only for chunked loads.

    Chunks are ordered by :data:`SOURCE_POSITION_COL` if the ratings have that column, otherwise by row index.
    """
    if sources.ratings is None:
        raise ValueError("the full load needs the ratings source")
    report = run_catalog_load(sources, target, options, report)
    with report.stage("prepare ratings"):
        ratings = (
            with_rating_index(sources.ratings.drop(SOURCE_POSITION_COL))
            if options.row_index
            else sources.ratings
        )
        if options.chunk_rows and options.row_index:
            ratings = ratings.withColumn(SOURCE_POSITION_COL, col("index"))
        elif options.chunk_rows and SOURCE_POSITION_COL not in ratings.columns:
            ratings = with_rating_index(ratings).withColumnRenamed(
                "index", SOURCE_POSITION_COL
            )
    if options.chunk_rows:
        _append_in_chunks(ratings, target, options.chunk_rows, report)
    else:
        report.write(target.append, RATINGS, ratings)
    return report


def run_file_load(
    spark: SparkSession,
    infobox_path: str,
    metadata_path: str,
    ratings_path: str | None,
    target: Target,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadReport:
    """Run the full load from infobox JSON arrays, metadata CSV and ratings CSV.

    Without ``ratings_path``, only the catalog is loaded. Each source is fully parsed once up front, so an
    unreadable source fails the load before any table is modified.
    """
    report = LoadReport()
    with ExitStack() as stack:

        def read_ratings() -> DataFrame:
            if options.chunk_rows:
                return scan_numbered_ratings(spark, ratings_path, SOURCE_POSITION_COL)
            return stack.enter_context(
                target.staged(RATINGS, scan_ratings(spark, ratings_path))
            )

        read_stages = {
            "read infoboxes": lambda: materialize(
                scan_infoboxes(spark, infobox_path), "infoboxes", dense=True
            ),
            "read metadata": lambda: materialize(
                scan_metadata(spark, metadata_path), "metadata", dense=True
            ),
            **({"read ratings": read_ratings} if ratings_path else {}),
        }
        sources = Sources(*report.together(read_stages))
        return (run_full_load if ratings_path else run_catalog_load)(
            sources, target, options, report
        )


def parse_and_quarantine_delivery(
    raw: delivery.Delivery, target: Target, report: LoadReport, once: bool = False
) -> Sources:
    """Parse each delivery source once, quarantine unreadable input, and return the rest with source positions.

    If ``once`` is set, quarantine writes are idempotent: an identical set of rejects is not appended again.
    """

    def read_infoboxes() -> tuple[DataFrame, DataFrame]:
        files = delivery.materialize_infobox_files(raw.infobox_files)
        return delivery.extract_crawl_records(
            files
        ), delivery.get_rejected_infobox_files(files)

    def read_metadata() -> tuple[DataFrame, DataFrame]:
        files = delivery.materialize_metadata_files(raw.metadata_files)
        rows = materialize(
            delivery.extract_metadata_rows(files.filter("has_key")), "metadata"
        )
        return rows, delivery.get_rejected_metadata_files(files)

    def read_ratings() -> tuple[DataFrame, DataFrame]:
        lines = delivery.materialize_rating_lines(raw.rating_lines)
        return delivery.extract_rating_rows(lines), delivery.get_rejected_rating_lines(
            lines
        )

    read_stages = {"read infoboxes": read_infoboxes, "read metadata": read_metadata}
    if raw.rating_lines is not None:
        read_stages["read ratings"] = read_ratings
    accepted, rejected = zip(*report.together(read_stages))
    for table, rejected_df in zip(
        (REJECTED_INFOBOX_FILES, REJECTED_METADATA_FILES, REJECTED_RATING_LINES),
        rejected,
    ):
        report.write(
            partial(append_once, target) if once else target.append, table, rejected_df
        )
    return Sources(*accepted)


def append_once(target: Target, table: str, rows: DataFrame) -> int:
    """Append ``rows`` idempotently, using their content fingerprint as the load ID."""
    return target.append(table, rows, compute_fingerprint(rows).fingerprint)


def run_delivery_load(
    raw: delivery.Delivery, target: Target, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> LoadReport:
    """Run the full load from a partially corrupt delivery, quarantining unreadable input with a reason."""
    report = LoadReport()
    sources = parse_and_quarantine_delivery(raw, target, report)
    return run_full_load(
        sources._replace(ratings=sources.ratings.select(*RATING_TYPES)),
        target,
        options,
        report,
    )


def with_rating_counts(movies: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``stored_ratings`` from ``counts`` (keyed by ``movie_id``) onto ``movies``, defaulting to 0."""
    return fill_nulls(
        left_join_lookup(movies, counts, "kaggle_id", "movie_id"), 0, ["stored_ratings"]
    )


def count_stored_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each film's stored rating count to ``movies``, for validating a load."""
    return with_rating_counts(
        movies, ratings.groupBy("movie_id").agg(count("*").alias("stored_ratings"))
    )


def summarize_loaded_tables(target: Target) -> DataFrame:
    """Count the rows, distinct films and non-null budgets or scores in each loaded table."""

    def summarize_table(table: str, film_id_col: str, value_col: str) -> DataFrame:
        return target.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(film_id_col).alias("n_films"),
            count(value_col).alias("n_valued"),
        )

    return summarize_table(MOVIES, "kaggle_id", "budget").unionByName(
        summarize_table(RATINGS, "movie_id", "rating")
    )
