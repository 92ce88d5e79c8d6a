"""Tests that wide tables with data-dependent schemas are written with all their columns."""

from reelsmith.plans import infobox_audit, ratings
from tests.support import records, rows

N_COLUMNS = 10_001


def test_writes_one_column_per_infobox_key(spark, target):
    pages = [{f"key {i}": i for i in range(N_COLUMNS)}, {"key 7": "x"}]
    column_stats_df = infobox_audit.write_wide_table(
        records(spark, pages).coalesce(1), target
    )
    fill_counts = rows(column_stats_df.select("n_filled", "source_key"))
    assert (len(fill_counts), fill_counts[0][0], fill_counts[-1]) == (
        N_COLUMNS,
        1,
        (2, "key 7"),
    )
    assert len(target.read(infobox_audit.WIDE_INFOBOXES).columns) == 1 + N_COLUMNS


def test_writes_one_column_per_distinct_rating(spark, target):
    ratings_df = spark.range(N_COLUMNS).selectExpr(
        "1L AS user_id", "id % 2 AS movie_id", "id / 4 AS rating"
    )
    target.replace(
        "t",
        ratings.join_catalog_with_ratings(spark.range(1).toDF("kaggle_id"), ratings_df),
    )
    stored_df = target.read("t")
    assert (len(stored_df.columns), stored_df.columns[-1]) == (
        1 + N_COLUMNS,
        "rating_2500.0",
    )
    assert rows(stored_df.select("`rating_2499.75`", "`rating_2500.0`")) == [(0, 1)]
