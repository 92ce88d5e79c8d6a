"""Test subword sampling: distribution, determinism and encode/decode round trips. All texts are synthetic."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsmith.llm import queries
from reelsmith.llm.arrays import mix64
from reelsmith.llm.pieces import decode_pieces, encode_pieces
from tests.llm.support import make_documents_df
from tests.support import rows, table


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.1, 1])
def test_sampled_segmentations_match_exact_distribution(model, processor, alpha):
    n_samples = 40_000
    paths = enumerate_segmentations(processor, "▁thé▁and")
    weights = {
        path: math.exp(alpha * model.log_probabilities[list(path)].sum())
        for path in paths
    }
    counts = Counter(
        map(
            tuple,
            model.sample(
                pa.array(["thé and"] * n_samples), mix64(np.arange(n_samples)), alpha
            ).tolist(),
        )
    )
    assert len(weights) > 20 and set(counts) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(counts[path] - expected) <= 5 * math.sqrt(expected) + 2


@settings(max_examples=100)
@given(st.lists(st.none() | st.text() | st.text(" \n▁ab<s>é𠇁"), min_size=1))
def test_encoding_round_trips_and_is_independent_of_other_rows(model, texts):
    text_array = pa.array(texts, pa.string())
    seeds = np.arange(len(texts))
    ids = model.sample(text_array, seeds, 0.2)
    assert model.decode(ids).cast(pa.string()).tolist() == texts
    assert model.sample(text_array[-1:], seeds[-1:], 0.2).tolist() == ids[-1:].tolist()


def test_sentencepiece_decodes_sampled_pieces(
    spark, sample_dir, sample_rows, processor
):
    encoded = queries.sampled_pieces(spark, sample_dir).collect()
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in encoded)
    decoded = {row.doc_id: processor.decode(row.piece_ids) for row in encoded}
    assert decoded == {row["doc_id"]: row["text"] for row in sample_rows("documents")}


def test_sampling_is_deterministic_given_key_and_seed(spark, model):
    text = "internationalization is unquestionably complicated " * 5
    docs_df = make_documents_df(spark, [(key, text) for key in (None, None, 1, 1, 2)])

    def sample_piece_ids(df, seed):
        return rows(encode_pieces(df, model, seed=seed).select("doc_id", "piece_ids"))

    baseline = sample_piece_ids(docs_df, 0)
    assert (
        baseline
        == sample_piece_ids(docs_df.repartition(4), 0)
        != sample_piece_ids(docs_df, 1)
    )
    assert len({tuple(ids) for _, ids in baseline}) == 3


def test_edge_case_texts_round_trip_in_spark(spark, model):
    texts = [None, "", " ", "  a ", "</s>▁\0", "word " * 400_000, "a" * 20_000]
    decoded = (
        decode_pieces(
            encode_pieces(make_documents_df(spark, enumerate(texts)), model), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in decoded] == texts and all(
        row.lossless for row in decoded
    )
    assert [(row.piece_ids, row.n_pieces) for row in decoded[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert (
        rows(decode_pieces(encode_pieces(make_documents_df(spark, []), model), model))
        == []
    )


def test_special_and_invalid_ids_decode_to_empty_string_or_replacement_character(
    spark, model, processor
):
    word_id, lead_byte_id = processor.piece_to_id(["▁the", "<0xC3>"])
    ids_df = table(
        spark,
        "piece_ids array<long>",
        [([1, word_id, 2, 0, None, -5, 2**40, lead_byte_id],)],
    )
    assert rows(decode_pieces(ids_df, model).select("decoded")) == [
        ("the" + "\ufffd" * 5,)
    ]
