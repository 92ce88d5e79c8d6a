"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelsmith.session import settings

BatchWriter = Callable[[DataFrame, str], object]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location, trigger and state partitioning for a streaming job.

    Without a trigger ``interval``, such as "1 minute", the job processes all available data and stops.
    ``state_partitions`` is fixed by the first run on a checkpoint, and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def start(
    stream: DataFrame, write_batch: BatchWriter, options: StreamOptions
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, with a unique id that is stable on replay."""

    def write_with_batch_id(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch, f"{query_id}-{epoch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_with_batch_id)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=options.checkpoint)


def start_aggregate(
    aggregate: DataFrame,
    write_batch: BatchWriter,
    options: StreamOptions,
    few_groups: bool = False,
) -> StreamingQuery:
    """Start a stateful streaming aggregation using :func:`start`.

    State never expires, because late data is always counted. It is therefore stored in RocksDB rather
    than on the heap, unless ``few_groups`` indicates that the number of groups will stay small.
    """
    spark = aggregate.sparkSession
    n_partitions = options.state_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    # A query copies the session config at startup, so a temporary override is enough.
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(n_partitions),
            **({} if few_groups else _ROCKSDB_STATE_SETTINGS),
        },
    ):
        return start(aggregate, write_batch, options)
