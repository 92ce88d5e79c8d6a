"""Test row indexing, prefix sums, sampling, quantiles and sketches against brute force on multi-partition data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc_nulls_last

from reelsmith.operators import distributions, ordering, sketches
from reelsmith.operators.outliers import clip_outliers
from reelsmith.session import settings
from tests.support import assert_rows, rows, table


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_index_is_contiguous_and_ordered(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 7, rng.randrange(500)]) for _ in range(3000)]
    df = table(spark, "v int", zip(values)).repartition(5)
    actual = rows(ordering.with_row_index(df, [desc_nulls_last("v")]))
    assert actual == list(
        enumerate(
            sorted(values, key=lambda value: math.inf if value is None else -value)
        )
    )


def test_duplicate_rows_are_indexed_across_multiple_tasks(spark):
    indexed_df = ordering.with_row_index(
        spark.range(8000, numPartitions=8).selectExpr("id DIV 8000 AS v"), ["v"]
    )
    assert len(indexed_df.inputFiles()) >= 4
    assert rows(indexed_df) == [(index, 0) for index in range(8000)]


@pytest.mark.parametrize("group_by", [[], ["g"]])
def test_prefix_sums_accumulate_across_range_partitions(spark, group_by):
    rng = random.Random(2)
    data = [
        (
            rng.choice([None, "hot", "hot", f"g{rng.randrange(40)}"]),
            pos,
            rng.randrange(4),
        )
        for pos in range(1500)
    ]
    totals, expected = Counter(), []
    for group, pos, weight in data:
        key = group if group_by else "all"
        expected.append((group, pos, weight, totals[key]))
        totals[key] += weight
    df = table(spark, "g string, pos int, w int", data).repartition(4)
    assert_rows(
        ordering.with_exclusive_prefix_sums(
            df, ["pos"], {"before": col("w")}, group_by
        ),
        expected,
    )


@pytest.mark.parametrize(
    "start, stop", [(0, 3), (17, 17), (3600, 3605), (19_998, 20_005), (30_000, 30_001)]
)
def test_slices_are_half_open_at_any_offset(spark, start, stop):
    df = spark.range(20_000, numPartitions=7).selectExpr("-3 * id AS v")
    expected = sorted(-3 * n for n in range(20_000))[start:stop]
    assert [
        row.v for row in ordering.slice_rows(df, start, stop, ["v"]).collect()
    ] == expected


def test_sample_has_exact_size_and_is_uniform(spark):
    df = spark.range(10_000, numPartitions=4)
    sampled_ids = [row.id for row in ordering.sample_rows(df, 1000, "id").collect()]
    assert len(set(sampled_ids)) == 1000
    assert all(
        60 <= n <= 140 for n in Counter(value // 1000 for value in sampled_ids).values()
    )
    assert sampled_ids == [
        row.id for row in ordering.sample_rows(df.repartition(3), 1000, "id").collect()
    ]
    assert sampled_ids != [
        row.id for row in ordering.sample_rows(df, 1000, "id", seed=1).collect()
    ]
    assert ordering.sample_rows(spark.range(3), 5, "id").count() == 3


@pytest.mark.parametrize("max_values_in_task", [0, 10**6], ids=["ranked", "in_task"])
def test_summary_statistics_per_group_are_exact(spark, max_values_in_task):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 1) for _ in range(1001)],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "far": [1e9 + rng.random() for _ in range(50)],
        "four": [1.0, 2.0, 3.0, 4.0],
        None: [2.5],
    }
    data = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    df = table(spark, "g string, v double", data)
    expected = [
        (
            group,
            len(v),
            np.mean(v),
            np.std(v, ddof=1) if len(v) > 1 else None,
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for group, v in groups.items()
    ]
    assert_rows(
        distributions.describe_numeric(
            df, "v", ["g"], max_values_in_task=max_values_in_task
        ),
        expected,
    )
    ungrouped_df = distributions.describe_numeric(
        df.filter("g = 'four'"), "v", max_values_in_task=max_values_in_task
    )
    assert rows(ungrouped_df.select("q25", "q50", "q75")) == [(1.75, 2.5, 3.25)]


@pytest.mark.parametrize("values", [[0.0, 0.5, 1.0, 3.5, 7.0, 10.0, 10.0], [4.0, 4.0]])
def test_histogram_bins_match_numpy(spark, values):
    counts, edges = np.histogram(values, bins=10)
    histogram_df = distributions.compute_histogram(
        table(spark, "v double", zip([*values, None, math.nan])), "v"
    )
    assert_rows(histogram_df, zip(range(10), edges[:-1], edges[1:], counts))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2) THEN -2 WHEN id % 300 = 4 THEN -3 ELSE id END AS v"
    actual = rows(
        sketches.find_frequent_values(
            spark.range(300_000, numPartitions=6).selectExpr(expr), "v", 0.005
        )
    )
    assert [(value, total) for value, _, total in actual] == [
        (-2, 300_000),
        (-1, 300_000),
    ]
    assert [count for _, count, _ in actual] == pytest.approx([2000, 100_000], abs=300)


def test_sigma_clipping_matches_reference_implementation(spark):
    rng = random.Random(4)
    groups = {
        "ladder": [rng.gauss(0, 1) for _ in range(300)]
        + [10.0 * 30**step for step in range(13)],
        "both_sides": [rng.gauss(0, 1) for _ in range(300)] + [-50.0, 60.0, 8.0],
        "equal": [0.1] * 40,
    }
    outliers = defaultdict(list)
    for group, values in groups.items():
        remaining = np.array(values)
        for iteration in range(1, 11):
            is_outlier = (
                np.abs(remaining - remaining.mean()) > 4 * remaining.std()
            ) & (np.ptp(remaining) > 0)
            outliers[group] += [
                (group, value, iteration) for value in remaining[is_outlier]
            ]
            remaining = remaining[~is_outlier]
    assert max(iteration for _, _, iteration in outliers["ladder"]) == 10
    df = table(
        spark,
        "g string, v double",
        [(group, value) for group, values in groups.items() for value in values],
    )
    assert_rows(clip_outliers(df, "v", "g", list(groups)), sum(outliers.values(), []))
