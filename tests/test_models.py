"""Test the ML jobs against reference implementations, known patterns and held-out data. Small inputs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, islice

import numpy as np
import pytest

from reelsmith.models import rating_bias, recommendations
from reelsmith.models.evaluation import START_OF_2018
from reelsmith.models.false_matches import score_false_matches
from reelsmith.models.key_synonyms import suggest_key_synonyms
from reelsmith.models.rating_bias import predict_later_ratings
from reelsmith.models.recommendations import recommend_films
from reelsmith.models.revenue import estimate_revenue
from reelsmith.plans.metadata import clean_metadata
from reelsmith.plans.ratings import has_valid_score
from reelsmith.queries import get_all_queries, learning
from reelsmith.queries.expected import expand_sql_references, load_expected_sql
from reelsmith.sources.tables import read_records, read_table
from tests.support import assert_rows, records, rows, run_sql, table

MODEL_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ == learning.__name__
]


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_adjusted_scores_match_reference_implementation(spark, awkward_dir):
    ratings = [
        row[:3] for row in run_sql(awkward_dir, load_expected_sql("scored_ratings"))[1]
    ]
    mean = sum(score for _, _, score in ratings) / len(ratings)
    by_film = defaultdict(list)
    by_user = defaultdict(list)
    for user, film, score in ratings:
        by_film[film].append((user, score))
        by_user[user].append((film, score))

    def compute_biases(groups, fixed_bias):
        return {
            k: sum(score - mean - fixed_bias[i] for i, score in obs) / (len(obs) + 5)
            for k, obs in groups.items()
        }

    user_bias = dict.fromkeys(by_user, 0.0)
    for _ in range(10):
        film_bias = compute_biases(by_film, user_bias)
        user_bias = compute_biases(by_user, film_bias)
    expected = [
        (f, len(obs), sum(s for _, s in obs) / len(obs), mean + film_bias[f])
        for f, obs in by_film.items()
    ]
    assert_rows(learning.rater_adjusted_scores(spark, awkward_dir), expected)


def test_biases_are_unchanged_by_disabling_broadcast_and_salting_hot_keys(
    spark, awkward_dir, monkeypatch
):
    ratings_df = read_table(spark, awkward_dir, "ratings").filter(has_valid_score())
    baseline = rating_bias.fit_biases(ratings_df, sweeps=2)
    monkeypatch.setattr(rating_bias, "partitions_for", lambda df, n_rows: 8)
    for max_broadcast_films in (0, 1000):
        salted = rating_bias.fit_biases(
            ratings_df, sweeps=2, max_broadcast_films=max_broadcast_films
        )
        assert_rows(salted.films, rows(baseline.films))
        assert_rows(salted.users, rows(baseline.users))


def split_ratings(data_dir):
    ratings = run_sql(data_dir, load_expected_sql("valid_ratings"))[1]
    return [r[:3] for r in ratings if r[3] < START_OF_2018], [
        r[:3] for r in ratings if r[3] >= START_OF_2018
    ]


def test_predicted_ratings_beat_training_mean_baseline(spark, sample_dir):
    predictions_df, metrics = predict_later_ratings(
        read_table(spark, sample_dir, "ratings")
    )
    _, held_out = split_ratings(sample_dir)
    predictions = rows(predictions_df)
    assert [row[:2] for row in predictions] == sorted({row[:2] for row in held_out})
    predicted = {(user, film): score for user, film, score in predictions}
    assert all(0.5 <= score <= 5 for score in predicted.values())
    rmse = math.sqrt(
        sum((score - predicted[user, film]) ** 2 for user, film, score in held_out)
        / len(held_out)
    )
    assert metrics.model_rmse == pytest.approx(rmse)
    assert rmse <= 0.9 * metrics.constant_rmse


def test_held_out_scores_do_not_leak_into_predictions(spark):
    def predict(held_out_score: float):
        held_out = [
            (user, film, held_out_score, START_OF_2018)
            for user, film in [(1, 1), (1, 1), (1, 9), (9, 9)]
        ]
        return rows(
            predict_later_ratings(
                table(spark, "ratings", [(1, 1, 4.0, 1), (2, 2, 2.0, 1), *held_out])
            )[0]
        )

    predictions = predict(0.5)
    assert predictions == predict(5.0)
    assert predictions[0][2] > predictions[1][2] > predictions[2][2] == 3.0


def test_recommendations_are_complete_and_meet_popularity_baseline_hit_rate(
    spark, sample_dir
):
    training, held_out = split_ratings(sample_dir)
    rated = {(user, film) for user, film, _ in training}
    relevant = {(user, film) for user, film, score in held_out if score >= 4}
    rater_counts = Counter(film for _, film in rated)
    by_popularity = sorted(rater_counts, key=lambda film: (-rater_counts[film], film))
    users = sorted({user for user, _ in rated})
    baseline = {
        (user, f)
        for user in users
        for f in islice((f for f in by_popularity if (user, f) not in rated), 10)
    }

    recommended = rows(learning.recommend_films(spark, sample_dir))
    assert [row[:2] for row in recommended] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    for _, user_rows in groupby(recommended, key=lambda row: row[0]):
        ranking = [(-score, film) for _, _, film, score in user_rows]
        assert ranking == sorted(set(ranking))
    pairs = {(user, film) for user, _, film, _ in recommended}
    assert not pairs & rated
    assert len(pairs & relevant) >= len(baseline & relevant)


@pytest.mark.parametrize("films_per_tile", [None, 150])
def test_recommendations_match_brute_force_scoring(
    spark, sample_dir, monkeypatch, films_per_tile
):
    factors = []
    original_fit = recommendations._fit_factors

    def capture_factors(*args):
        factors.extend(original_fit(*args))
        return factors

    monkeypatch.setattr(recommendations, "_fit_factors", capture_factors)
    if films_per_tile:
        monkeypatch.setattr(recommendations, "_FILMS_PER_TILE", films_per_tile)
    recommended = rows(learning.recommend_films(spark, sample_dir))

    rated = {(user, film) for user, film, _ in split_ratings(sample_dir)[0]}
    films, trends, film_factors = map(
        np.array, zip(*factors[1].select("movie_id", "trend", "traits").collect())
    )
    expected = []
    for user, user_factors in sorted(factors[0].select("user_id", "taste").collect()):
        scores = np.log(trends) + recommendations.PERSONALIZATION_WEIGHT * (
            film_factors * user_factors
        ).sum(axis=1)
        unrated = (
            i for i in np.lexsort((films, -scores)) if (user, films[i]) not in rated
        )
        expected += [
            (user, rank, films[i], scores[i])
            for rank, i in enumerate(islice(unrated, 10), 1)
        ]
    n_matched = len(
        {(row[0], row[2]) for row in recommended}
        & {(row[0], row[2]) for row in expected}
    )
    assert n_matched == len(expected)
    assert [row[:3] for row in recommended] == [row[:3] for row in expected]
    assert [row[3] for row in recommended] == pytest.approx(
        [row[3] for row in expected]
    )


def test_films_that_cannot_reach_top_k_are_pruned_before_tiling(spark, monkeypatch):
    popular = [
        (user, (user + 7 * step) % 30, 4.0, 1)
        for user in range(300)
        for step in range(5)
    ]
    long_tail = [(user, 100 + user, 3.0, 1) for user in range(300)]
    df = table(spark, "ratings", popular + long_tail)
    score_tiles = recommendations._best_of_tiles
    tiled_counts = []
    expected = rows(recommend_films(df, now=1))

    def count_tiled_users(users_df, *args):
        tiled_counts.append(users_df.count())
        return score_tiles(users_df, *args)

    monkeypatch.setattr(recommendations, "_best_of_tiles", count_tiled_users)
    monkeypatch.setattr(recommendations, "_FILMS_PER_TILE", 50)
    assert_rows(recommend_films(df, now=1), expected)
    assert len(expected) == 3000 and sum(tiled_counts) == 0


def test_recommendations_are_personalized_and_limited_to_unrated_films(spark):
    cohorts = [
        (user, film, 5.0, 1)
        for user in range(60)
        for film in ((1, 2) if user < 30 else (3, 4))
    ]
    new_ratings = [
        (100, 1, 5.0, 1),
        (101, 3, 5.0, 1),
        *((102, film, 1.0, 1) for film in (1, 2, 3, 4)),
    ]
    actual = rows(
        recommend_films(table(spark, "ratings", cohorts + new_ratings), now=1).filter(
            "user_id >= 100"
        )
    )
    assert [row[:3] for row in actual] == [
        (100, 1, 2),
        (100, 2, 3),
        (100, 3, 4),
        (101, 1, 4),
        (101, 2, 1),
        (101, 3, 2),
    ]


def test_recommendations_account_for_opposite_preferences_and_dislikes(spark):
    # One cohort prefers odd film IDs and the other prefers even IDs. The odd-ID cohort is larger.
    cohorts = [
        (user, film, 5.0 if (user < 40) == film % 2 else 1.0, 1)
        for user in range(70)
        for film in range(1, 7)
    ]
    new_ratings = [
        (100, 1, 5.0, 1),
        (100, 2, 1.0, 1),
        (101, 1, 1.0, 1),
        (101, 2, 5.0, 1),
        (102, 1, 0.5, 1),
    ]
    df = recommend_films(table(spark, "ratings", cohorts + new_ratings), now=1).filter(
        "user_id >= 100 AND place <= 2"
    )
    assert (
        rows(df.selectExpr("user_id", "movie_id % 2"))
        == [(100, 1)] * 2 + [(101, 0)] * 2 + [(102, 0)] * 2
    )


def test_revenue_estimates_beat_training_mean_baseline(spark, sample_dir):
    estimates_df, metrics = estimate_revenue(
        clean_metadata(read_table(spark, sample_dir, "film_metadata"))
    )
    residuals = [
        math.log(r.revenue / r.predicted_revenue)
        for r in estimates_df.filter("role = 'held_out'").collect()
    ]
    assert metrics.model_rmse == pytest.approx(
        math.sqrt(sum(residual**2 for residual in residuals) / len(residuals))
    )
    assert metrics.n_rows >= 20
    assert metrics.model_rmse <= 0.8 * metrics.constant_rmse


def test_rows_with_positive_budget_get_split_role_and_finite_estimate(
    spark, awkward_dir
):
    roles_sql = """
        SELECT row_pos, if(revenue > 0, if(year(release_date) % 5 = 0, 'held_out', 'train'), 'unknown'), revenue
        FROM ${clean_metadata}
        WHERE budget > 0
    """
    estimates_df = learning.estimate_missing_revenue(spark, awkward_dir)
    assert_rows(
        estimates_df.drop("predicted_revenue"),
        run_sql(awkward_dir, expand_sql_references(roles_sql))[1],
    )
    assert all(0 < row.predicted_revenue < math.inf for row in estimates_df.collect())


@pytest.mark.parametrize(
    "revenues, expected", [(["0"], None), (["0", "50"], pytest.approx(50))]
)
def test_revenue_estimates_with_minimal_training_data(spark, revenues, expected):
    df = table(
        spark,
        "film_metadata",
        [{"adult": "False", "budget": "9", "revenue": revenue} for revenue in revenues],
    )
    assert all(
        row.predicted_revenue == expected
        for row in estimate_revenue(clean_metadata(df))[0].collect()
    )


def test_detects_keys_renamed_in_later_crawl(spark, sample_dir):
    suggested_df = learning.suggest_key_synonyms(spark, sample_dir).filter("suggested")
    assert dict(rows(suggested_df.select("new_key", "field"))) == {
        "Countries": "Country",
        "Greek": "alt_titles",
        "Gross": "Box office",
        "Languages": "Language",
        "Production company": "Production company(s)",
        "Release dates": "Release date",
    }


@pytest.mark.parametrize(
    "known_key, minutes_field", [("Music by", "Running time"), ("Length", None)]
)
def test_keys_match_fields_by_content_unless_they_cooccur(
    spark, sample_dir, known_key, minutes_field
):
    pages = [
        {
            "Q1": f"{90 + n} minutes",
            "Q2": f"May {10 + n}, 2001",
            "Q3": True,
            known_key: "x",
        }
        for n in range(9)
    ]
    suggestions_df = suggest_key_synonyms(
        read_records(spark, sample_dir), records(spark, [*pages, {"Q4": None}])
    )
    matches = {
        row.new_key: row.field if row.suggested else None
        for row in suggestions_df.filter("place = 1").collect()
    }
    assert matches == {
        "Q1": minutes_field,
        "Q2": "Release date",
        "Q3": None,
        "Q4": None,
    }


def test_detects_injected_false_matches_without_labels(spark):
    rng = random.Random(8)

    def make_film() -> list:
        title = "".join(rng.choices("abcdefgh", k=9))
        budget = 10 ** rng.uniform(5, 9)
        revenue = 10 ** rng.uniform(5, 9)
        return [
            title,
            date(rng.randint(1930, 2019), 1, 1),
            rng.uniform(70, 180),
            budget,
            revenue,
        ]

    def add_noise(film: list) -> list:
        title, released, *amounts = film
        noisy = [
            title + rng.choice(["", "", " (film)", "x"]),
            released,
            *(a * rng.gauss(1, 0.03) for a in amounts),
        ]
        return [value if rng.random() < 0.85 else None for value in noisy]

    films = [make_film() for _ in range(600)]
    pairs = [
        (n, n, f"tt{n:07d}", *add_noise(film), *(make_film() if n < 40 else film))
        for n, film in enumerate(films)
    ]
    schema = """
        row_pos long, record_pos long, imdb_id string,
        title_wiki string, release_date_wiki date, running_time double, budget_wiki double, box_office double,
        title_kaggle string, release_date_kaggle date, runtime double, budget_kaggle double, revenue double
    """
    scored = score_false_matches(table(spark, schema, pairs)).collect()
    assert len(scored) == 600
    assert sum(row.likely_false != (row.row_pos < 40) for row in scored) <= 2
    assert sum(row.false_match_probability for row in scored) == pytest.approx(
        40, abs=3
    )
