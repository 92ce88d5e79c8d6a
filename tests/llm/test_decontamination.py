"""Tests for benchmark leak detection against a full edit-distance reference. All items and texts are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelsmith.llm import decontamination, queries
from reelsmith.llm.decontamination import (
    LeakCriteria,
    PassageIndex,
    find_leaks,
    flag_contamination,
)
from tests.llm.support import make_documents_df, random_text, with_conflicting_columns
from tests.support import assert_rows, rows, table

ITEMS_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for passage_char in passage:
        candidate_costs = np.r_[
            costs[0] + 1,
            np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != passage_char)),
        ]
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return costs.min()


def mutate_text(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("letters, hits_at_once", [("ab", 300), ("abcé𠇁", 1 << 20)])
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(letters)

    def random_string(length):
        return "".join(rng.choices(letters, k=length))

    passages = [random_string(length) for length in (12, 20, 33, 40, 40)] + ["a" * 30]
    texts = [
        random_string(rng.choice([0, 30]))
        + mutate_text(rng, rng.choice(passages), rng.randrange(9))
        + random_string(rng.choice([0, 30]))
        for _ in range(150)
    ] + ["", passages[3][:20], passages[3][20:]]
    pairs = product(enumerate(texts), enumerate(passages))
    distances = [
        (row, item_id, min_substring_edit_distance(passage, text))
        for (row, text), (item_id, passage) in pairs
    ]
    expected = [
        match for match in distances if match[2] <= 0.15 * len(passages[match[1]])
    ]
    index = PassageIndex(
        list(range(len(passages))), passages, LeakCriteria(40, 12, error_rate=0.15, q=4)
    )
    actual = index.search(pa.array(texts), pa.array(range(len(texts))))
    assert (
        list(zip(*(column.tolist() for column in actual))) == expected
        and 50 < len(expected) < 250
    )


@pytest.mark.parametrize("letters, hits_at_once", [("ab", 300), ("abcé𠇁", 1 << 20)])
def test_long_items_use_minimum_edit_distance_across_passages(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(letters)
    items = ["".join(rng.choices(letters, k=length)) for length in (41, 60, 95)] + [
        "ab" * 25
    ]
    passages = [
        [item[start : start + 40] for start in range(len(item) - 39)] for item in items
    ]
    texts = [
        mutate_text(rng, rng.choice(rng.choice(passages)), rng.randrange(10))
        for _ in range(40)
    ]
    texts += [mutate_text(rng, items[2], n_edits) for n_edits in range(25)] + [
        items[2][:30],
        items[2][37:67],
    ]
    pairs = product(enumerate(texts), enumerate(passages))
    distances = [
        (
            row,
            item_id,
            min(
                min_substring_edit_distance(passage, text) for passage in item_passages
            ),
        )
        for (row, text), (item_id, item_passages) in pairs
    ]
    expected = [match for match in distances if match[2] <= 6]
    index = PassageIndex(
        list(range(len(items))), items, LeakCriteria(40, 12, error_rate=0.15, q=4)
    )
    actual = index.search(pa.array(texts), pa.array(range(len(texts))))
    assert (
        list(zip(*(column.tolist() for column in actual))) == expected
        and len(expected) > 40
    )


def test_detects_excerpt_at_every_item_offset(spark):
    item = random_text(Random(3), 600)[:2200].rstrip()
    excerpts = [
        (start, f"0{item[start : start + 80]}0") for start in range(len(item) - 79)
    ]
    flagged = flag_contamination(
        make_documents_df(spark, excerpts), table(spark, ITEMS_SCHEMA, [(7, item)])
    )
    assert flagged.filter("contaminated").count() == len(excerpts)
    assert_rows(
        flagged.select("doc_id", "leaked_items", "min_edits"),
        [(doc_id, [7], 0) for doc_id, _ in excerpts],
    )


def test_flags_exactly_the_sample_documents_that_quote_a_benchmark_item(
    spark, sample_dir, sample_rows
):
    items = [row["text"].split() for row in sample_rows("benchmark")]
    ngrams = {
        " ".join(words[start : start + 8])
        for words in items
        for start in range(len(words) - 7)
    }
    texts = {
        row["doc_id"]: " ".join(row["text"].split()) for row in sample_rows("documents")
    }
    expected = [
        (doc_id, any(ngram in text for ngram in ngrams))
        for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_handles_excerpts_spelling_variants_and_edge_case_rows(spark):
    rng = Random(1)
    long_item = random_text(rng, 90)
    short_item = "what is the capital of the made up land"
    null_id_item = random_text(rng, 9)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, short_item),
        (None, null_id_item),
        (4, None),
        (5, "the"),
    ]
    expected = [
        (0, f"{random_text(rng, 200_000)} {long_item[200:325]}", True, [1], 0),
        (1, "Q: WHAT is the capitol\nof the  made-up land?", True, [2, 3], 1),
        (1, "what is the capital of some other place", False, [], None),
        *[(None, null_id_item, True, [], 0)] * 2,
        (None, "the", False, [], None),
        (2, None, False, [], None),
        (3, "", False, [], None),
    ]
    benchmark = with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))
    flagged = flag_contamination(
        make_documents_df(spark, [row[:2] for row in expected]), benchmark
    )
    assert_rows(
        flagged.select("doc_id", "text", "contaminated", "leaked_items", "min_edits"),
        expected,
    )


def test_finds_all_leaks_when_benchmark_requires_multiple_scans(spark):
    items = [(n, random_text(Random(n), 7)[:80].ljust(40, "x")) for n in range(5)]
    leaks = find_leaks(
        make_documents_df(spark, items),
        table(spark, ITEMS_SCHEMA, items),
        passages_per_scan=2,
    )
    assert rows(leaks.select("doc", "item_id")) == [(n, n) for n in range(5)]


def test_handles_empty_corpus_or_benchmark(spark):
    single_row = [(1, random_text(Random(2), 20))]
    assert (
        rows(
            flag_contamination(
                make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, single_row)
            )
        )
        == []
    )
    for docs, items in [
        (single_row, []),
        (single_row, [(1, None)]),
        ([(1, None)], single_row),
    ]:
        flagged = flag_contamination(
            make_documents_df(spark, docs), table(spark, ITEMS_SCHEMA, items)
        )
        assert rows(flagged.select("contaminated")) == [(False,)]


def test_rejects_criteria_that_allow_qgram_filter_false_negatives():
    with pytest.raises(ValueError, match="share a q-gram"):
        LeakCriteria(error_rate=0.2)
