"""Test the physical plan properties that the jobs rely on to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, nullif

from reelsmith.operators.distributions import describe_numeric
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.operators.joins import join_with_suffixes, left_join_lookup
from reelsmith.plans.ratings import valid_ratings
from reelsmith.queries import analytics, cleaning, deliveries, matching
from reelsmith.session import settings
from reelsmith.sources.keyed import KeyedTable
from reelsmith.streaming.runner import StreamOptions, start_aggregate
from tests.support import get_physical_plan

# Disable auto-broadcast and lower the AQE skew thresholds so that test data is planned like a large job.
LARGE_JOB_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return get_physical_plan(df)


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_JOB_SETTINGS):
        df = spark.range(30_000, numPartitions=8)
        yield df.selectExpr("id", "IF(id % 3 = 0, 0, id) AS k", "sha(string(id)) AS v")


def test_lookup_against_own_aggregate_uses_skew_join(hot_rows):
    counts = hot_rows.groupBy("k").agg(count("*").alias("n"))
    assert "skew=true" not in get_executed_plan(hot_rows.join(counts, "k", "left"))
    assert "skew=true" in get_executed_plan(left_join_lookup(hot_rows, counts, "k"))


def test_join_with_suffixes_uses_skew_join_for_hot_null_key(hot_rows):
    df = hot_rows.withColumn("k", nullif("k", lit(0)))
    deduplicated = deduplicate_keep_first(df, ["k"], ["id"])
    assert "skew=true" in get_executed_plan(
        join_with_suffixes(deduplicated, df, "k", ("_a", "_b"))
    )


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(deduplicate_keep_first(hot_rows, ["k"], ["id"])),
    )


def test_keyed_table_read_uses_one_scan_and_no_shuffle_after_compaction(
    hot_rows, target
):
    keyed_table = KeyedTable(target, "t", ["k"], ["id"])
    keyed_table.merge(hot_rows)
    keyed_table.merge(hot_rows.limit(9))
    assert [
        get_physical_plan(keyed_table.read()).count(node)
        for node in ("FileScan", "Exchange", "Join")
    ] == [1, 1, 0]
    keyed_table.fold()
    assert "Exchange" not in get_physical_plan(keyed_table.read())


def test_quantiles_skip_range_partitioning_for_small_groups(spark, written_plans):
    scores = spark.range(1000).selectExpr("id DIV 10 AS film", "id % 10 AS score")
    describe_numeric(scores, "score", ["film"], max_values_in_task=10)
    assert "rangepartitioning" not in "".join(written_plans)
    describe_numeric(scores, "score", ["film"], max_values_in_task=9)
    assert "rangepartitioning" in "".join(written_plans)


def test_streaming_state_uses_session_shuffle_partitions(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "inbox"))
    counts = (
        spark.readStream.schema("id long")
        .parquet(str(tmp_path / "inbox"))
        .groupBy("id")
        .count()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        query = start_aggregate(
            counts,
            lambda batch, _: batch.count(),
            StreamOptions(str(tmp_path / "checkpoint")),
        )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_catalog_parses_each_record_once_and_pushes_down_filter(spark, sample_dir):
    plan = get_physical_plan(cleaning.build_catalog(spark, sample_dir))
    assert plan.count("from_json(ArrayType(MapType(StringType,VariantType") == 1
    assert plan.count("FileScan") == 2
    assert "EqualTo(adult,False)" in plan


def test_title_audit_prunes_unused_columns_and_fields(spark, sample_dir):
    plan = get_physical_plan(matching.title_disagreements(spark, sample_dir))
    assert (
        "ReadSchema: struct<row_pos:bigint,adult:string,imdb_id:string,title:string>"
        in plan
    )
    assert "Box office" not in plan and "Starring" not in plan


def test_rating_lines_are_split_once_and_never_shuffled(spark, sample_dir):
    plan = get_physical_plan(
        valid_ratings(deliveries.read_rating_lines(spark, sample_dir))
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_ratings_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(analytics.top_films_per_genre(spark, sample_dir))
    assert re.search(
        r"Exchange.*\n.*partial_count.*\n.*Project.*\n.*Filter.*\n.*FileScan.*ratings",
        plan,
    )


@pytest.mark.parametrize(
    "query", [analytics.credit_track_records, cleaning.build_catalog]
)
def test_tables_that_scale_with_film_count_are_not_broadcast(spark, awkward_dir, query):
    assert "Broadcast" not in get_executed_plan(query(spark, awkward_dir))
