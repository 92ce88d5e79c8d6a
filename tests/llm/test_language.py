"""Tests for forward-backward against brute force, and language ID on held-out text. The toy languages are synthetic."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from reelsmith.llm import queries
from reelsmith.llm.arrays import concat_ranges
from reelsmith.llm.chain_model import forward_backward
from reelsmith.llm.language import (
    fit_language_model,
    identify_language,
    detect_language_spans,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import rows, table

ALPHABETS = {"aa": "aeiklmnop", "bb": "aeürstvwz", "el": "αβγδεζηθι"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [
        (random_text(rng, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "aa"),
        ("12 34", "bb"),
        ("no label", None),
        *texts[:5],
    ]
    return fit_language_model(table(spark, LABELLED_SCHEMA, texts + edge_cases))


@pytest.mark.parametrize("lengths", [[1], [7], [1, 1, 4, 2, 6, 1, 5, 3]])
def test_marginals_and_transition_counts_match_brute_force(lengths):
    rng = np.random.default_rng(len(lengths))
    emissions = rng.random((sum(lengths), 3)) ** 4
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(sum(lengths)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = emissions[positions, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        np.add.at(marginals, (positions, paths), (weights / weights.sum())[:, None])
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    posterior = forward_backward(
        emissions, transitions, concat_ranges(0, np.array(lengths)) == 0
    )
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.transition_counts() == pytest.approx(transition_counts)


def test_identifies_language_of_held_out_documents(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_detects_language_spans_in_multilingual_text(spark, model):
    rng = Random(2)
    segments = [
        (lang, random_text(rng, 6, ALPHABETS[lang]).title())
        for lang in ("el", "aa", "bb", "aa")
    ]
    text = "«" + ", 42 — ".join(words for _, words in segments) + "!"
    actual = rows(
        detect_language_spans(
            make_documents_df(spark, enumerate([None, text, "?"])), model
        ).select("doc_id", "lang_spans")
    )
    assert (actual[0][1], actual[2][1]) == ([], [])
    assert [
        (lang, text[start:end].lstrip("«")) for lang, start, end in actual[1][1]
    ] == segments


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = Random(3)
    long_text = f"{random_text(rng, 50_000, ALPHABETS['aa'])} {random_text(rng, 150_000, ALPHABETS['bb'])}"
    texts = [
        None,
        "",
        " 1 + 2 = 3 ",
        "— ① 🙂 \u0301",
        long_text,
        "αβγ" * 400_000,
        "漢字",
        "漢字",
    ]
    actual = rows(
        identify_language(make_documents_df(spark, enumerate(texts)), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert [row[1:] for row in actual[:4]] == [("und", 0)] * 4
    assert [row[1:] for row in actual[4:6]] == [
        ("bb", pytest.approx(0.75, abs=0.01)),
        ("el", 1),
    ]
    assert actual[6][1] == actual[7][1] in ALPHABETS
    assert rows(
        identify_language(make_documents_df(spark, [(None, None)]), model).select(
            "lang_pred"
        )
    ) == [("und",)]
    assert rows(identify_language(make_documents_df(spark, []), model)) == []


def test_predicts_undetermined_without_training_labels(spark):
    docs = table(spark, LABELLED_SCHEMA, [("words", None)])
    assert rows(
        identify_language(docs, fit_language_model(docs)).select("lang_pred")
    ) == [("und",)]
