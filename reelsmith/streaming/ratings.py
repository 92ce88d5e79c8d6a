"""Streaming jobs for ratings.

The counting jobs keep one state row per film or day. Each micro-batch is partially aggregated per task
before it reaches the state store, and only the updated rows are upserted into the stored table. Counts
increase monotonically, so the row with the larger count is the newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    current_timestamp,
    desc,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelsmith.functions.basics import is_true
from reelsmith.functions.dates import epoch_to_day
from reelsmith.operators.filters import drop_nulls
from reelsmith.plans.loads import REJECTED_RATING_LINES
from reelsmith.plans.ratings import (
    SCORES,
    has_ids,
    has_valid_score,
    has_valid_timestamp,
    plain_score_name,
)
from reelsmith.scratch import materialize
from reelsmith.sources import delivery
from reelsmith.sources.delivery import BAD, GOOD, SKIPPED, has_status
from reelsmith.sources.keyed import KeyedTable
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import RATING_TYPES
from reelsmith.sources.targets import Target
from reelsmith.streaming.runner import StreamOptions, start_aggregate

RATING_COUNTS = "catalog_rating_counts"
DAILY_RATINGS = "daily_ratings"
DISTINCT_RATINGS = "distinct_ratings"


def rating_counts_table(target: ParquetTarget) -> KeyedTable:
    """Return the table that :func:`count_catalog_ratings` maintains."""
    n_ratings = sum(F.col(plain_score_name(score)) for score in SCORES)
    return KeyedTable(target, RATING_COUNTS, ["kaggle_id"], [n_ratings.desc()])


def count_catalog_ratings(
    ratings: DataFrame,
    catalog: DataFrame,
    target: ParquetTarget,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain rating counts per catalog film and score. The first run fixes the set of films, with zero counts."""
    table = rating_counts_table(target)
    if not table.exists():
        films = drop_nulls(catalog, "kaggle_id").select("kaggle_id")
        table.merge(
            films.withColumns(
                {plain_score_name(score): lit(0).cast("long") for score in SCORES}
            )
        )
    films = materialize(
        target.read(RATING_COUNTS).select("kaggle_id").distinct(), "catalog-films"
    )

    counts = (
        ratings.filter(has_ids() & F.col("rating").isin(*SCORES))
        .groupBy(F.col("movie_id").alias("kaggle_id"))
        .agg(
            *(
                count_if(F.col("rating") == score).alias(plain_score_name(score))
                for score in SCORES
            )
        )
    )

    def upsert_catalog_counts(updates: DataFrame, _: str) -> None:
        table.merge(updates.join(films, "kaggle_id", "left_semi"))

    return start_aggregate(counts, upsert_catalog_counts, options)


def daily_ratings_table(target: ParquetTarget) -> KeyedTable:
    """Return the table that :func:`monitor_daily_ratings` maintains."""
    return KeyedTable(target, DAILY_RATINGS, ["rated_day"], [desc("n_rows")])


def monitor_daily_ratings(
    ratings: DataFrame, target: ParquetTarget, options: StreamOptions
) -> StreamingQuery:
    """Maintain the row count, invalid score count and mean valid score for each event date."""
    daily_stats = (
        ratings.filter(has_valid_timestamp())
        .groupBy(epoch_to_day(F.col("rated_at")).alias("rated_day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_true(has_valid_score())).alias("n_faulty"),
            avg(when(has_valid_score(), F.col("rating"))).alias("mean_rating"),
        )
    )
    table = daily_ratings_table(target)
    return start_aggregate(
        daily_stats, lambda updates, _: table.merge(updates), options, few_groups=True
    )


def append_distinct_ratings(
    lines: DataFrame, target: Target, options: StreamOptions
) -> StreamingQuery:
    """Parse raw rating lines, append the deduplicated ratings, and quarantine malformed lines."""
    parsed = delivery.parse_rating_lines(lines).filter(~has_status(SKIPPED))
    # Keep the source columns only for malformed lines, so they stay distinct and one pass serves both tables.
    dedup_keys = parsed.withColumns(
        {col: when(has_status(BAD), F.col(col)) for col in lines.columns}
    )
    # dropDuplicates would shuffle every copy of a hot key to one task; partial aggregation combines them first.
    # The timestamp is fixed per micro-batch and stable on replay, so a row is new if its min and max are equal.
    timestamped = dedup_keys.withColumn("seen_at", current_timestamp())
    deduplicated = timestamped.groupBy(*dedup_keys.columns).agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )

    def append_ratings_and_rejects(batch: DataFrame, batch_id: str) -> None:
        batch.persist()
        try:
            target.append(
                DISTINCT_RATINGS,
                batch.filter(has_status(GOOD)).select(*RATING_TYPES),
                batch_id,
            )
            rejects = delivery.get_rejected_rating_lines(batch)
            if not rejects.isEmpty():
                target.append(REJECTED_RATING_LINES, rejects, batch_id)
        finally:
            batch.unpersist()

    return start_aggregate(
        deduplicated.filter("is_new"), append_ratings_and_rejects, options
    )
