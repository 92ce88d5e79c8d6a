"""Test filters, column operations, joins, grouping and profiling on small tables with nulls."""

import logging
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelsmith.operators import columns, filters, grouping, joins, profile
from reelsmith.operators.conversion import ConversionResult, cast_if_lossless
from tests.support import rows, table


def test_negated_filters_include_nulls(spark):
    df = table(
        spark, "a string, b string", [("x", "x"), ("x", None), (None, None), ("", "y")]
    )
    assert rows(filters.filter_column_mismatches(df, "a", "b")) == [
        (None, None),
        ("", "y"),
        ("x", None),
    ]
    assert rows(filters.filter_not_in(df, "a", ["x"])) == [(None, None), ("", "y")]
    assert rows(filters.filter_not_matching(df, "b", ["X", "z"])) == [
        (None, None),
        ("", "y"),
        ("x", None),
    ]
    assert rows(filters.filter_missing(df, "a")) == [(None, None), ("", "y")]
    assert rows(filters.filter_missing(df, "a", blank=False)) == [(None, None)]


def test_bounds_are_exclusive_and_accept_date_strings(spark):
    data = [
        (date(1996, 1, 1), 1),
        (date(1996, 1, 2), 1),
        (date(1997, 1, 1), 2),
        (None, 1),
    ]
    df = table(spark, "day date, n int", data)
    assert rows(filters.filter_bounds(df, {"day": "1996-01-01"}, {"n": 2})) == [
        (date(1996, 1, 2), 1)
    ]


def test_column_operations_support_name_swaps_and_dotted_names(spark):
    df = table(spark, "a int, `b.c` int", [(1, None)])
    swapped = columns.rename_columns(df, {"a": "b.c", "b.c": "a"})
    assert rows(columns.select_ordered(swapped, ["a", "b.c"])) == [(None, 1)]
    assert rows(columns.fill_nulls(df, 0, ["b.c"])) == [(1, 0)]
    assert rows(columns.fill_nulls(df, 0, [])) == [(1, None)]
    assert columns.drop_columns(df, ["b.c"]).columns == ["a"]


@pytest.mark.parametrize("operation", [columns.drop_columns, columns.select_ordered])
def test_missing_column_raises_error(spark, operation):
    with pytest.raises(columns.MissingColumnError, match="nope"):
        operation(spark.range(1), ["nope"])


def test_sparse_column_is_dropped_at_exactly_90_percent_nulls(spark):
    df = spark.range(10).selectExpr(
        "IF(id < 2, 1, NULL) AS two",
        "IF(id < 1, 1, NULL) AS one",
        "double('NaN') AS nan",
    )
    assert columns.drop_sparse_columns(df).columns == ["two"]
    assert columns.drop_sparse_columns(df, keep=["one"]).columns == ["two", "one"]
    assert columns.drop_sparse_columns(df.limit(0)).columns == []


def test_fallback_replaces_zero_but_not_null(spark):
    df = table(
        spark,
        "k int, a double, b double",
        [(0, 0, 7), (1, 5, 7), (2, None, 7), (3, 0, None)],
    )
    assert rows(columns.fallback_on_zero(df, "a", "b")) == [
        (0, 7),
        (1, 5),
        (2, None),
        (3, None),
    ]
    assert rows(
        columns.fallback_on_zero(
            table(spark, "a string, b double", [("0", 7)]), "a", "b"
        )
    ) == [("0",)]


def test_column_is_cast_only_if_all_values_convert(spark, caplog):
    df = table(
        spark,
        "pos int, a string, b string, c string, d string",
        [
            (3, "1", "1", "NA", "2001-03-14"),
            (2, "2", "2.5", "x", ""),
            (1, "NA", None, "y", None),
        ],
    )
    with caplog.at_level(logging.WARNING):
        typed_df, results = cast_if_lossless(
            df, {"a": "number", "b": "number", "c": "number", "d": "date"}, "pos"
        )
    assert [dtype for _, dtype in typed_df.dtypes[1:]] == [
        "bigint",
        "double",
        "string",
        "date",
    ]
    assert rows(typed_df) == [
        (1, None, None, "y", None),
        (2, 2, 2.5, "x", None),
        (3, 1, 1.0, "NA", date(2001, 3, 14)),
    ]
    assert results[2] == ConversionResult("c", 2, 2, "y", "string")
    assert caplog.messages == [
        "2 of 2 values in column c do not convert, such as 'y'; the column stays text"
    ]


def test_null_keys_compare_equal_in_deduplication_and_joins(spark):
    left = table(
        spark,
        "k string, pos int, title string",
        [(None, 2, "b"), (None, 1, "a"), ("x", 3, "c")],
    )
    right = table(
        spark, "k string, Title string", [(None, "d"), (None, "e"), ("y", "f")]
    )
    deduplicated = grouping.deduplicate_keep_first(left.repartition(3), ["k"], ["pos"])
    joined = joins.join_with_suffixes(deduplicated, right, "k", ("_l", "_r"))
    assert joined.columns == ["k", "pos", "title_l", "Title_r"]
    assert rows(joined) == [(None, 1, "a", "d"), (None, 1, "a", "e")]
    assert (
        rows(
            joins.join_with_suffixes(
                deduplicated, right, "k", ("_l", "_r"), match_nulls=False
            )
        )
        == []
    )


def test_lookup_keeps_all_left_rows_and_does_not_match_null_keys(spark):
    left = table(spark, "a int", [(1,), (1,), (2,), (None,)])
    right = table(spark, "b int, v string", [(1, "one"), (None, "none"), (3, "three")])
    assert rows(joins.left_join_lookup(left, right, "a", "b")) == [
        (None, None),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]


def test_salted_join_splits_hot_key_and_matches_unsalted_join(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    lookup_df = spark.range(3000).selectExpr("id AS k", "-id AS v")
    key = joins.SaltedKey.measure(skewed_df, "k", n_partitions=8)
    salted_df = key.spread(skewed_df)
    assert list(key.parts) == [0]
    assert (
        salted_df.groupBy(key.columns).count().agg(F.max("count")).first()[0] < 3000 / 8
    )
    assert rows(
        salted_df.join(key.replicate(lookup_df), key.columns).drop(joins.SALT_COL)
    ) == rows(skewed_df.join(lookup_df, "k"))


def test_pivot_counts_distinguishes_missing_rows_from_null_values(spark):
    ratings = [
        (1, 11, 4.0),
        (1, 11, 4.0),
        (None, 11, 0.5),
        (2, 12, 10.0),
        (3, None, 7.0),
        (3, 13, math.nan),
    ]
    counts = grouping.pivot_counts(
        table(spark, "u int, m int, r double", ratings), "m", "r", "u"
    )
    assert counts.columns == ["m", "0.5", "4.0", "10.0"]
    assert rows(counts) == [(11, 0, 2, None), (12, None, None, 1)]


def test_constant_column_profile_treats_null_as_a_value(spark):
    df = spark.range(2).selectExpr(
        "CAST(NULL AS INT) AS all_null",
        "IF(id = 0, 1, NULL) AS some_null",
        "array(id, 1 - id) AS reordered",
        "map(string(id), 1, string(1 - id), 1) AS same_map",
        "parse_json(IF(id = 0, '\"a\"', '[\"a\"]')) AS mixed",
    )
    assert rows(profile.profile_constant_columns(df)) == [
        ("all_null", True, 2),
        ("mixed", False, 0),
        ("reordered", False, 0),
        ("same_map", True, 0),
        ("some_null", False, 1),
    ]


def test_value_counts_are_sorted_by_descending_frequency(spark):
    df = table(spark, "v string", [("b",), ("a",), ("c",), ("c",), (None,)])
    assert [tuple(row) for row in profile.value_counts(df, "v").collect()] == [
        ("c", 2),
        ("a", 1),
        ("b", 1),
    ]
