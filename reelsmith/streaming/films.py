"""Streaming jobs for infoboxes and metadata exports.

These jobs are stateless. The target table deduplicates each film's rows by a sort order, so the
result does not depend on micro-batch boundaries or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsmith.plans.infoboxes import parse_film_records
from reelsmith.plans.upserts import merge_metadata_updates, metadata_table
from reelsmith.sources.keyed import KeyedTable
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import parse_infobox_records
from reelsmith.streaming.runner import StreamOptions, start

FILM_RECORDS = "film_records"


def film_records_table(target: ParquetTarget) -> KeyedTable:
    """Return the keyed table that :func:`maintain_film_records` writes to."""
    return KeyedTable(target, FILM_RECORDS, ["imdb_id"], ["record_pos"])


def maintain_film_records(
    infoboxes: DataFrame, target: ParquetTarget, options: StreamOptions
) -> StreamingQuery:
    """Clean infoboxes as they are crawled, and keep the earliest record of each film as a typed row."""
    table = film_records_table(target)
    films = parse_film_records(parse_infobox_records(infoboxes))
    return start(films, lambda batch_df, _: table.merge(batch_df), options)


def maintain_metadata(
    updates: DataFrame,
    target: ParquetTarget,
    options: StreamOptions,
    has_base: bool = False,
) -> StreamingQuery:
    """Upsert metadata exports into ``upserts.metadata_table`` as they arrive."""
    table = metadata_table(target)
    return start(
        updates,
        lambda batch_df, _: merge_metadata_updates(table, batch_df, has_base),
        options,
    )
