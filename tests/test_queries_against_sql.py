"""Compare every query that has an exact result with its reference SQL on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelsmith.queries import get_all_queries
from reelsmith.queries.expected import load_expected_sql, has_expected_sql
from reelsmith.scratch import materialize
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()

# Matches Python row serialization, joins without a join key, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"Python|Pandas|Cartesian|NestedLoop|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_expected_sql(name)])
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, written_plans, name
):
    def check_query(data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result))
        assert_matches_sql(result, data_dir, load_expected_sql(name))

    # Planning dominates on tables this small and leaves cores idle, so check the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_query, [sample_dir, awkward_dir, empty_dir]))
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, written_plans))


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT a.id FROM range(9) a, range(9)",
        "SELECT row_number() OVER (ORDER BY id) FROM range(0, 9, 1, 3)",
    ],
)
def test_unscalable_plans_are_detected_in_queries_and_writes(
    spark, target, written_plans, statement
):
    unscalable_df = spark.sql(statement)
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(unscalable_df))
    materialize(unscalable_df)
    target.replace("t", unscalable_df)
    assert [bool(UNSCALABLE_PLAN_PATTERN.search(plan)) for plan in written_plans] == [
        True,
        True,
    ]
