"""Analytical reports over the reconciled catalog and the ratings.

``films`` is a catalog with one row per ``kaggle_id``, as returned by ``catalog.build_deduplicated_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    format_string,
    hll_union_agg,
    length,
    lit,
    regexp_extract_all,
    transform,
    trim,
    trunc,
    when,
)

from reelsmith.functions.basics import stack_rows
from reelsmith.functions.dates import epoch_to_day
from reelsmith.operators.distributions import describe_numeric, median_per_group
from reelsmith.operators.grouping import top_k_per_group
from reelsmith.operators.overlap import find_top_overlaps
from reelsmith.operators.sketches import estimate_distinct_count, distinct_sketch
from reelsmith.plans.ratings import FAN_SCORE, has_valid_score, valid_ratings
from reelsmith.scratch import materialize

CREDITS = ("director", "writers", "producers", "starring")

_GENRE_NAME_PATTERN = r"'name': '([^']+)'"


def _select_valid_scores(ratings: DataFrame) -> DataFrame:
    return ratings.filter(has_valid_score()).select(
        col("movie_id").alias("kaggle_id"), "rating"
    )


def _aggregate_film_scores(ratings: DataFrame) -> DataFrame:
    """Count and sum scores per film. The result grows with the catalog, so hint a sort-merge join to avoid a broadcast."""
    totals = (
        _select_valid_scores(ratings)
        .groupBy("kaggle_id")
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("points"))
    )
    return totals.hint("merge")


def compute_film_rating_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every film with the count, mean, exact median and sample standard deviation of its scores."""
    stats = describe_numeric(
        _select_valid_scores(ratings), "rating", ["kaggle_id"], {"median_rating": 0.5}
    )
    return films.join(stats, "kaggle_id", "left").selectExpr(
        "kaggle_id",
        "title",
        "coalesce(n_values, 0) AS n_ratings",
        "mean AS mean_rating",
        "median_rating",
        "std AS std_rating",
    )


def get_top_films_per_genre(
    films: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return the top ``k`` films per genre by mean score, among those with at least ``min_ratings`` ratings."""
    rated_films = films.join(
        _aggregate_film_scores(ratings).filter(col("n_ratings") >= min_ratings),
        "kaggle_id",
    )
    genre = explode(
        array_distinct(regexp_extract_all("genres", lit(_GENRE_NAME_PATTERN), 1))
    )
    film_genres = rated_films.withColumn("genre", genre).withColumn(
        "mean_rating", expr("points / n_ratings")
    )
    top_films = top_k_per_group(
        film_genres, ["genre"], [desc("mean_rating"), desc("n_ratings"), "kaggle_id"], k
    )
    return top_films.select(
        "genre", "place", "kaggle_id", "title", "n_ratings", "mean_rating"
    )


def compute_credit_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the film count, total revenue, rating count and mean rating per credit type and person."""
    unpivoted_credits = stack_rows(
        "credit", ["names"], {credit: [credit] for credit in CREDITS}
    )
    credits = (
        films.join(_aggregate_film_scores(ratings), "kaggle_id", "left")
        .select(unpivoted_credits, "revenue", "n_ratings", "points")
        .withColumn(
            "person",
            explode(array_distinct(transform("names", lambda name: trim(name)))),
        )
    )
    # Name lists also contain annotations such as "(uncredited)".
    valid_credits = credits.filter(
        (col("person") != "") & ~col("person").startswith("(")
    )
    return valid_credits.groupBy("credit", "person").agg(
        count("*").alias("n_films"),
        F.sum(when(col("revenue") > 0, col("revenue"))).alias("total_revenue"),
        coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
        (F.sum("points") / F.sum("n_ratings")).alias("mean_rating"),
    )


def compute_budget_return_by_year(films: DataFrame) -> DataFrame:
    """Compute return on budget by release year and budget digit count, for films with known budget and revenue."""
    group_cols = ["release_year", "budget_digits"]
    rounded = films.selectExpr(
        "year(release_date) AS release_year",
        "round(budget) AS budget",
        "round(revenue) AS revenue",
    ).filter("release_year IS NOT NULL AND budget > 0 AND revenue > 0")
    amounts = materialize(
        rounded.withColumn("budget_digits", length(format_string("%.0f", "budget"))),
        "amounts",
    )
    totals = amounts.groupBy(*group_cols).agg(
        count("*").alias("n_films"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        count_if(col("revenue") > col("budget")).alias("n_profitable"),
    )
    returns = amounts.withColumn("return", col("revenue") / col("budget"))
    return totals.join(
        median_per_group(returns, "return", group_cols, "median_return"), group_cols
    )


def compute_film_rating_history(ratings: DataFrame) -> DataFrame:
    """Compute each film's monthly and cumulative rating count and mean, for months that have ratings."""
    month = trunc(epoch_to_day(col("rated_at")), "month").alias("month_start")
    monthly_totals = (
        valid_ratings(ratings)
        .groupBy("movie_id", month)
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("points"))
    )
    # Ratings are pre-aggregated by month, so each window partition has at most a few thousand rows.
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_count = F.sum("n_ratings").over(cumulative_window)
    return monthly_totals.select(
        "movie_id",
        "month_start",
        "n_ratings",
        expr("points / n_ratings AS mean_rating"),
        cumulative_count.alias("n_so_far"),
        (F.sum("points").over(cumulative_window) / cumulative_count).alias(
            "mean_so_far"
        ),
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return the rating count and approximate distinct user count per film and ``period`` (a year or ``all``)."""
    year = F.year(epoch_to_day(col("rated_at"))).alias("year")
    yearly_sketches = (
        valid_ratings(ratings)
        .groupBy("movie_id", year)
        .agg(
            count("*").alias("n_ratings"),
            distinct_sketch(col("user_id")).alias("users"),
        )
    )
    # Merge the yearly HLL sketches for the all-time estimate to avoid rescanning the ratings.
    period_sketches = yearly_sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    n_ratings = F.sum("n_ratings")
    return period_sketches.groupBy("movie_id", "period").agg(
        n_ratings.alias("n_ratings"),
        estimate_distinct_count(hll_union_agg("users"), n_ratings).alias(
            "approx_users"
        ),
    )


def find_similar_films(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Return each film's ``k`` nearest neighbours by exact Jaccard similarity of the users who rated them highly."""
    high_ratings = ratings.filter(has_valid_score() & (col("rating") >= FAN_SCORE))
    neighbours = find_top_overlaps(high_ratings, "movie_id", "user_id", k, min_common)
    return neighbours.selectExpr(
        "item AS movie_id", "place", "other AS other_id", "n_common", "similarity"
    )
