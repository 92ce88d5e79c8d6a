"""Test the compression-based classifier on held-out labels and edge cases. The small tables are synthetic."""

import zlib
from random import Random

import pytest

from reelsmith.llm import queries
from reelsmith.llm.quality import fit_quality_model, score_quality
from reelsmith.llm.sampling import SampleLimits, sample_texts, text_fingerprint
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, quality int"
VOCABULARY = random_words(Random(0), 200)


def make_high_quality_text(rng, n_words=60):
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def make_low_quality_text(rng, n_words=60):
    return make_high_quality_text(rng, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    docs = [
        (n, make_high_quality_text(rng) if n % 3 else make_low_quality_text(rng))
        for n in range(150)
    ] + [(150, None), (None, "no id")]
    labels = [(n, int(n % 3 > 0)) for n in range(151)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, docs + docs[:9]), table(spark, LABELS_SCHEMA, labels)
    )


def test_held_out_labels_are_predicted_with_calibrated_scores(
    spark, sample_dir, sample_rows
):
    labels = {row["doc_id"]: row["quality"] for row in sample_rows("labels")}
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert len(scored) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out = [
        (row, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert sum(row.predicted == label for row, label in held_out) >= 0.93 * len(
        held_out
    )
    assert sum((row.score - label) ** 2 for row, label in held_out) <= 0.05 * len(
        held_out
    )


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = Random(2)
    high_quality_text = make_high_quality_text(rng)
    texts = [
        None,
        "",
        high_quality_text,
        high_quality_text,
        make_low_quality_text(rng),
        make_high_quality_text(rng, 300_000),
        make_high_quality_text(rng, 900) + make_low_quality_text(rng, 90_000),
    ]
    scores = [
        score
        for _, score in rows(
            score_quality(make_documents_df(spark, enumerate(texts)), model)[
                "doc_id", "score"
            ]
        )
    ]
    assert scores[:3] == [0, 0, scores[3]]
    assert [score > 0.5 for score in scores[3:]] == [True, False, True, False]
    assert rows(score_quality(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(0, 1), (1, 1)], 0.75)],
    ids=["no_labels", "one_class"],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, expected):
    docs_df = make_documents_df(spark, [(0, "one"), (1, "two")])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert rows(scored_df.select("score")) == [(pytest.approx(expected),)] * 2


def test_fits_on_tiny_training_set(spark):
    docs_df = make_documents_df(spark, enumerate(["a", "bb", "!", "??"]))
    fitted_model = fit_quality_model(
        docs_df, table(spark, LABELS_SCHEMA, enumerate([1, 1, 0, 0]))
    )
    assert all(
        0 <= row.score <= 1 for row in score_quality(docs_df, fitted_model).collect()
    )


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rng = Random(3)
    input_rows = [("short", random_text(rng, 2)) for _ in range(900)] + [
        ("long", random_text(rng, 50)) for _ in range(90)
    ]
    texts_df = table(
        spark,
        "label string, text string",
        [*input_rows, *input_rows[:1] * 900, ("long", "x" * 5000), ("rare", "y")],
    )
    limits = SampleLimits(n_texts=40, n_bytes=4000, n_labels=2)
    sample, repartitioned_sample = (
        sample_texts(df, df.select("label", *text_fingerprint(df.text)), limits)
        for df in (texts_df, texts_df.repartition(5))
    )
    assert sample == repartitioned_sample and list(sample) == ["long", "short"]
    assert (
        len(set(sample["short"])) == 20
        and 1000 < len("".join(sample["long"]).encode()) <= 2000
    )
