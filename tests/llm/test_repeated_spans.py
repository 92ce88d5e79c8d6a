"""Test repeated-span detection and removal against a brute-force count of all windows. All texts are synthetic."""

import hashlib
from collections import Counter
from random import Random

import pytest

from reelsmith.llm import queries
from reelsmith.llm import repeated_spans as graph
from reelsmith.llm.repeated_spans import remove_repeated_spans, find_repeated_spans
from tests.llm.support import make_documents_df, make_near_duplicates, random_text
from tests.support import assert_rows, rows


def reference_span_removal(docs, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    ngrams_per_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for _, words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_per_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def assert_span_removal_matches_reference(spark, docs, window):
    result_rows = remove_repeated_spans(
        make_documents_df(spark, docs), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.kept_text or "").encode().split())
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_span_removal(docs, window), key=repr
    )


def test_sample_corpus_span_removal_matches_reference(spark, sample_dir, sample_rows):
    reference_rows = reference_span_removal(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")], 35
    )
    expected = [
        (*fields, hashlib.sha256(b" ".join(kept_words)).hexdigest())
        for *fields, kept_words in reference_rows
    ]
    assert_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize("window, vocabulary", [(1, 4000), (4, 9), (13, 2)])
def test_handles_graph_with_many_branches_and_cycles(spark, window, vocabulary):
    rng = Random(window)
    texts = [
        " ".join(map(str, rng.choices(range(vocabulary), k=rng.randrange(80))))
        for _ in range(120)
    ]
    assert_span_removal_matches_reference(
        spark,
        list(enumerate([*texts, "p q " * 30, "z " * window, "y " * (window + 1)])),
        window,
    )


def test_handles_edge_case_rows_long_text_and_frequent_passage(spark):
    rng = Random(1)
    frequent_passage = random_text(rng, 40)
    rare_passage = random_text(rng, 25)
    docs = [
        (
            n,
            f"{random_text(rng, n % 30)} {frequent_passage if n % 3 == 0 else ''} {random_text(rng, n % 7)}",
        )
        for n in range(300)
    ]
    docs += [
        (1000, None),
        (1001, ""),
        (1002, " \n"),
        (None, rare_passage),
        (None, random_text(rng, 30)),
        (-1, f"a {rare_passage}"),
    ]
    docs += (
        [(1003, "too short")] * 2
        + [(1004, random_text(rng, 20))] * 2
        + [(1004, random_text(rng, 21))]
    )
    docs += [
        (
            2**62,
            f"{random_text(rng, 100_000)} {frequent_passage} {random_text(rng, 100_000)}",
        )
    ]
    assert_span_removal_matches_reference(spark, docs, 20)


def test_unitigs_end_where_walks_merge_or_fork(spark):
    docs_df = make_documents_df(
        spark, [(1, "s a b c d e f t"), (2, "u a b c d e f v"), (3, "w c d x")]
    )
    spans = [
        (doc_id, start, end)
        for doc_id in (1, 2)
        for start, end in [(1, 4), (3, 5), (4, 7)]
    ]
    assert rows(find_repeated_spans(docs_df, 2).drop("version")) == [*spans, (3, 1, 3)]


def test_preserves_whitespace_in_kept_text_and_extra_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, " One\n\ntwo x y\tz three \n"),
            (2, "x\ny z"),
            (3, " as  it\nwas "),
            (4, None),
        ],
    )
    assert rows(
        remove_repeated_spans(docs_df, 3).select("doc_id", "kept_text", "found")
    ) == [
        (1, "One\n\ntwo three", "extra"),
        (2, "", "extra"),
        (3, " as  it\nwas ", "extra"),
        (4, None, "extra"),
    ]


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no_rows", "no_words"])
def test_handles_empty_input(spark, docs):
    assert_span_removal_matches_reference(spark, docs, 5)


def test_passages_in_different_contexts_emit_far_fewer_rows_than_windows(
    spark, monkeypatch
):
    rng = Random(2)
    original_glue = graph._glue
    piece_counts = []
    passages = [random_text(rng, 54) for _ in range(60)]
    docs = list(
        enumerate(
            f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}"
            for passage in passages * 2
        )
    )

    def glue_spy(pieces_df):
        piece_counts.append(pieces_df.count())
        return original_glue(pieces_df)

    monkeypatch.setattr(graph, "_glue", glue_spy)
    spans_df = find_repeated_spans(make_documents_df(spark, docs), 35)
    assert rows(spans_df.drop("version")) == [(doc_id, 30, 84) for doc_id, _ in docs]
    assert piece_counts[0] < 20 * len(docs) / 4


def test_hot_minimizers_exceeding_bucket_size_lose_no_spans(spark, monkeypatch):
    monkeypatch.setattr(graph, "_STRANDS_PER_BUCKET", 25)
    rng = Random(3)
    texts = [
        "".join(
            f"{rng.randrange(9)}{rng.choice([' ', '  ', chr(10)])}" for _ in range(40)
        )
        for _ in range(120)
    ]
    assert_span_removal_matches_reference(spark, list(enumerate(texts)), 4)


def test_hot_passage_exceeding_bucket_size_emits_far_fewer_rows_than_windows(
    spark, monkeypatch, n_pieces
):
    monkeypatch.setattr(graph, "_STRANDS_PER_BUCKET", 25)
    rng = Random(4)
    passage = random_text(rng, 94)
    docs = [
        (
            n,
            f"{random_text(rng, 30)} before{n} {passage} after{n} {random_text(rng, 30)}",
        )
        for n in range(200)
    ]
    spans_df = find_repeated_spans(make_documents_df(spark, docs), 35)
    assert rows(spans_df.drop("version")) == [(doc_id, 31, 125) for doc_id, _ in docs]
    assert n_pieces[0] < 60 * len(docs) / 4


def test_detects_repeats_merges_and_forks_across_buckets(spark, monkeypatch):
    rng = Random(5)
    texts = [" ".join(map(str, rng.choices(range(5), k=30))) for _ in range(30)]
    docs_df = make_documents_df(
        spark,
        [*enumerate(texts), *[(None, texts[0])] * 9, *[(99, random_text(rng, 9))] * 3],
    )
    single_bucket_spans = Counter(find_repeated_spans(docs_df, 4).collect())
    monkeypatch.setattr(graph, "_STRANDS_PER_BUCKET", 2)
    assert Counter(find_repeated_spans(docs_df, 4).collect()) == single_bucket_spans


@pytest.mark.parametrize("bucket_size", [25, 4096])
def test_heavily_branching_near_duplicates_emit_far_fewer_rows_than_windows(
    spark, monkeypatch, n_pieces, bucket_size
):
    monkeypatch.setattr(graph, "_STRANDS_PER_BUCKET", bucket_size)
    docs = list(enumerate(make_near_duplicates(Random(6), 134, 200)))
    assert_span_removal_matches_reference(spark, docs, 35)
    assert n_pieces[0] < 100 * len(docs) / 4


def test_duplicate_texts_produce_one_walk_even_for_identical_rows(spark, monkeypatch):
    rng = Random(7)
    original_dealt_walks = graph._dealt_walks
    walk_counts = []
    passage = random_text(rng, 20)

    def walks_spy(*args):
        walks_df = original_dealt_walks(*args)
        walk_counts.append(walks_df.count())
        return walks_df

    monkeypatch.setattr(graph, "_dealt_walks", walks_spy)
    assert_span_removal_matches_reference(
        spark, [*enumerate([passage] * 50), *[(None, f"{passage} end")] * 50], 20
    )
    assert walk_counts == [2]
