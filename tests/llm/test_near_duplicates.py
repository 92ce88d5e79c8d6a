"""Test near-duplicate grouping against a brute-force all-pairs reference. All texts are synthetic."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from reelsmith.llm import chosen_path, near_duplicates, queries
from reelsmith.llm.arrays import mix64
from reelsmith.llm.chosen_path import ChosenPathForest, minhash_signatures
from reelsmith.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from reelsmith.llm.parity import may_reach_threshold, parity_bitmaps
from tests.llm.support import make_documents_df, random_text, random_words
from tests.support import assert_rows, rows


def reference_duplicate_groups(docs, shingle_size, threshold_pct=80):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            set_a
            and 100 * min(len(set_a), len(set_b))
            >= threshold_pct * max(len(set_a), len(set_b))
            and b not in groups[a]
        ):
            n_common = len(set_a & set_b)
            if 100 * n_common >= threshold_pct * (len(set_a) + len(set_b) - n_common):
                merged = groups[a] | groups[b]
                groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def mutate_words(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return words


def test_sample_corpus_groups_match_reference(spark, sample_dir, sample_rows):
    expected = reference_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")], 4
    )
    assert not all(is_kept for *_, is_kept in expected)
    assert_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_handles_edge_case_texts_exact_threshold_and_transitive_matches(spark):
    rng = Random(1)
    words = random_words(rng, 104)
    long_words = random_words(rng, 200_000)
    chain = [random_words(rng, 200)]
    for _ in range(8):
        chain.append(mutate_words(rng, chain[-1], 3))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "Two WORDS",
        "two\x0bwords ",
        "two",
        "É b",
        "é b",
        "a\xa0b",
    ]
    texts += ["x " * 9, "x " * 50]
    texts += map(
        " ".join,
        [
            words,
            words[:84],
            words[21:],
            long_words,
            mutate_words(rng, long_words, 99),
            *chain,
        ],
    )
    docs = [(2**62 - 2**58 * i, text) for i, text in enumerate(texts)]
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs)),
        reference_duplicate_groups(docs, 5),
    )


def test_oversized_nodes_are_branched_and_tiled_without_losing_edges(spark):
    rng = Random(2)
    base = random_words(rng, 120)
    variants = [mutate_words(rng, base, 7) for _ in range(40)]
    docs = list(
        enumerate(
            " ".join(mutate_words(rng, variant, 2))
            for variant in variants
            for _ in range(2)
        )
    )
    forest = ChosenPathForest(threshold=0.7, max_depth=5, leaf_size=2, block_size=4)
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs), 4, forest),
        reference_duplicate_groups(docs, 4, 70),
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    original_confirm = near_duplicates._confirm
    candidate_counts = []
    base = random_words(rng, 150)
    docs = list(
        enumerate(" ".join(mutate_words(rng, base, i % 12)) for i in range(1, 600))
    )

    def confirm_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirm(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs), 4),
        reference_duplicate_groups(docs, 4),
    )
    assert sum(candidate_counts) < len(docs) ** 2 / 50


def test_merges_large_similar_groups_without_enumerating_pairs(spark, monkeypatch):
    words = random_words(Random(6), 400)
    original_map_slices = chosen_path.map_slices
    pair_counts = []
    docs = [(n, " ".join([*words[n % 6 * 18 :][:200], f"own{n}"])) for n in range(600)]

    def map_slices_spy(*args):
        result_df = original_map_slices(*args)
        if result_df.columns[:2] == ["a", "b"]:
            pair_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(chosen_path, "map_slices", map_slices_spy)
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs)),
        [(n, 197, 0, n == 0) for n, _ in docs],
    )
    assert 0 < sum(pair_counts) < 10 * len(docs)


def test_deferred_pairs_are_compared_while_groups_remain_unmerged(spark):
    rng = Random(7)
    base = random_words(rng, 150)
    docs = list(
        enumerate(" ".join(mutate_words(rng, base, 2 + i % 2)) for i in range(500))
    )
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, docs)),
        reference_duplicate_groups(docs, 5),
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a = random_text(Random(4), 30)
    text_b = random_text(Random(5), 30)
    docs_df = make_documents_df(
        spark,
        [
            (None, text_a),
            (None, text_a),
            (1, text_a),
            (1, text_a),
            (2, text_a),
            (2, text_b),
            (3, text_b),
            (4, None),
        ],
    )
    expected = [
        *[(None, 26, None, True), (1, 26, 1, True), (2, 26, 1, False)] * 2,
        (3, 26, 1, False),
        (4, 0, 4, True),
    ]
    assert_rows(near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pairs_at_threshold_reach_max_depth_with_target_recall(threshold):
    forest = ChosenPathForest(threshold, recall=0.9, max_depth=6)
    n_pairs = 600
    n_common = int(100 * threshold)
    set_size = (100 + n_common) // 2
    elements = mix64(np.arange(100 * n_pairs)).reshape(n_pairs, 100)
    signatures = minhash_signatures(
        np.hstack([elements[:, :set_size], elements[:, -set_size:]]).ravel(),
        np.full(2 * n_pairs, set_size),
    )
    set_ids = np.arange(2 * n_pairs).repeat(forest.n_trees())
    nodes = mix64(
        set_ids // 2 * 1000 + np.tile(np.arange(forest.n_trees()), 2 * n_pairs)
    )
    for _ in range(forest.max_depth):
        nodes, set_ids = forest.branch(nodes, set_ids, signatures)
    matched_ids = np.unique(
        set_ids[(set_ids % 2 == 0) & np.isin(nodes, nodes[set_ids % 2 == 1])]
    )
    assert 0.87 <= len(matched_ids) / n_pairs < 0.99


def test_parity_bitmaps_prune_only_pairs_below_threshold():
    sets = [
        mix64(np.arange(start, start + size))
        for start in range(0, 90, 3)
        for size in (230, 256, 257, 290)
    ]
    sizes = np.array([len(elements) for elements in sets])
    pairs = np.array(list(combinations(range(len(sets)), 2)))
    is_candidate = may_reach_threshold(
        0.8, pairs, parity_bitmaps(np.concatenate(sets), sizes), sizes
    )
    similarity = np.array(
        [
            len(np.intersect1d(sets[a], sets[b])) / len(np.union1d(sets[a], sets[b]))
            for a, b in pairs
        ]
    )
    assert is_candidate[similarity >= 0.8].all()
    assert not is_candidate[similarity < 0.75].any()
