"""Test URL filtering with host rules and block lists. All URLs and their embedded credentials are fake."""

import pytest
from pyspark.sql.functions import col, expr

from reelsmith.llm.bloom import BloomFilter
from reelsmith.llm.url_filter import (
    ALLOW,
    BLOCK,
    HostRule,
    canonical_url,
    classify_urls,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, evaluate, rows, table


def make_urls_df(spark, *urls):
    return with_conflicting_columns(
        table(spark, "url string, host int", [(url, 0) for url in urls])
    )


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://a.example/Path?x=1&y=2",
        "https://WWW.A.Example:443/Path/?y=2&utm_source=feed&&x=1#top",
        "http://user:secret@a.example./Path?ref=z&x=1&y=2",
    ]
    other_urls = [
        "http://a.example/path",
        "http://a.example:8080",
        "http://a.example/?utm_id=1",
        "a.example",
        "x://",
        None,
    ]
    expected = ["a.example/Path?x=1&y=2"] * 3 + [
        "a.example/path",
        "a.example:8080",
        "a.example",
        None,
        None,
        None,
    ]
    assert evaluate(spark, canonical_url, equivalent_urls + other_urls) == expected


def test_longest_matching_rule_takes_precedence_over_block_list(spark):
    rules = [
        HostRule(BLOCK, "net"),
        HostRule(ALLOW, "a.net", "/en/"),
        HostRule(ALLOW, "tie"),
        HostRule(BLOCK, "tie"),
    ]
    long_path = "/" + "p/" * 200_000
    expected = [
        (
            "http://X.A.net/en/1?u=http://b/",
            "x.a.net",
            "/en/1",
            "a.net/en/",
            ALLOW,
            True,
        ),
        ("http://aa.net/en/", "aa.net", "/en/", "net/", BLOCK, False),
        ("http://a.net/EN/", "a.net", "/EN/", "net/", BLOCK, False),
        ("http://net/#/en/", "net", "/", "net/", BLOCK, False),
        ("http://a.net?/en/", "a.net", "", None, ALLOW, False),
        ("http://tie/", "tie", "/", "tie/", BLOCK, False),
        ("http://É.planet/a\nb", "É.planet", "/a\nb", None, ALLOW, False),
        *[("https://www.spam.example/1/", "www.spam.example", "/1/", None, BLOCK, True)]
        * 2,
        (f"http://long{long_path}", "long", long_path, None, ALLOW, False),
        *[
            (invalid_url, "", "", None, ALLOW, False)
            for invalid_url in (None, "", "spam.example/1")
        ],
    ]
    block_list_df = make_urls_df(
        spark,
        expected[0][0],
        "http://spam.example/1",
        "http://spam.example/1#again",
        None,
        "",
    )
    classified_df = classify_urls(
        make_urls_df(spark, *(row[0] for row in expected)), block_list_df, rules
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "listed"),
        expected,
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20], ids=["saturated", "roomy"])
def test_join_removes_bloom_filter_false_positives(spark, max_filter_bytes):
    pages_df = spark.range(20_000).selectExpr(
        "id", "concat('http://h.example/', IF(id % 3 = 0, 0, id)) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("id % 7 = 0"), max_filter_bytes=max_filter_bytes
    )
    assert rows(
        classified_df.groupBy(expr("listed = (id % 3 = 0 OR id % 7 = 0)")).count()
    ) == [(True, 20_000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df = spark.range(110_000).filter(
        BloomFilter.of(spark.range(10_000)).might_hold(col("id"))
    )
    n_true_positives, n_false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 1000


def test_handles_empty_input_or_block_list(spark):
    assert (
        rows(classify_urls(make_urls_df(spark), make_urls_df(spark, "http://a/"))) == []
    )
    assert rows(
        classify_urls(make_urls_df(spark, "http://a/"), make_urls_df(spark)).select(
            "verdict"
        )
    ) == [(ALLOW,)]
