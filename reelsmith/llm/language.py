"""Identify the language of words and documents with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes and character n-grams, plus lexicon features: the word
itself and the languages in which it is frequent. Learned transition weights penalize switching
language. Corpora only have document-level labels, so the CRF is trained on synthetic code-switched
sequences, built by concatenating runs of words from documents with different labels.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from reelsmith.llm.arrays import (
    to_code_points,
    list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    sum_rows_by_group,
)
from reelsmith.llm.batches import Columns, cast_to_string, with_arrow_columns
from reelsmith.llm.chain_model import Posterior, forward_backward, potentials
from reelsmith.llm.sampling import SampleLimits, sample_texts, text_fingerprint
from reelsmith.llm.words import RollingHasher, Words, split_words

UNDETERMINED = "und"

# Byte lookup table matching ASCII letters and all non-ASCII bytes. Non-letters are stripped later, per distinct word.
_LETTER_BYTES = np.isin(np.arange(256), list(string.ascii_letters.encode())) | (
    np.arange(256) > 127
)

_FEATURE_BITS = 18
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
_LEXICON_WORDS = 300

_MAX_RUN_WORDS = 40
_RUNS_PER_SEQUENCE = 4
_RUNS_PER_STEP = 256
_N_STEPS = 80
_FEATURE_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


class _Tokens(NamedTuple):
    """Words containing at least one letter. ``types`` holds each word's index into the lowercased ``spellings``."""

    words: Words
    types: np.ndarray
    spellings: pa.Array


def _tokenize(texts: pa.Array) -> _Tokens:
    words = split_words(texts, _LETTER_BYTES)
    encoded = words.to_arrow().dictionary_encode()
    spellings = encoded.dictionary.view(pa.string())
    has_non_letters = pc.invert(pc.utf8_is_alpha(spellings))
    letters_only = pc.replace_substring_regex(
        spellings.filter(has_non_letters), r"^\PL+|[^\pL\pM]+", ""
    )
    spellings = pc.utf8_lower(
        pc.replace_with_mask(spellings, has_non_letters, letters_only)
    )
    type_ids = encoded.indices.to_numpy()
    non_empty_indices = np.flatnonzero(pc.binary_length(spellings).to_numpy()[type_ids])
    return _Tokens(
        words.only(non_empty_indices), type_ids[non_empty_indices], spellings
    )


class _Vocabulary:
    """Distinct words as code point ranges, with a rolling hasher for their substrings."""

    def __init__(self, spellings: pa.Array) -> None:
        code_points, offsets = to_code_points(spellings)
        self.hasher = RollingHasher(code_points.astype(np.uint64))
        self.starts = offsets[:-1]
        self.ends = offsets[1:]
        self.lengths = np.diff(offsets)
        self.hashes = self.hasher.between(self.starts, self.ends)


class Lexicon(NamedTuple):
    """Sorted hashes of frequent words, each with a code for the set of languages in which it is frequent."""

    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, tokens: _Tokens, labels: np.ndarray, n_languages: int) -> Lexicon:
        hashes, hash_indices = np.unique(
            _Vocabulary(tokens.spellings).hashes, return_inverse=True
        )
        codes = np.zeros(len(hashes), np.uint64)
        for language, code in enumerate(mix64(np.arange(1, n_languages + 1))):
            counts = np.bincount(hash_indices[tokens.types[labels == language]])
            most_frequent = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
            codes[most_frequent[counts[most_frequent] > 0]] += code
        return cls(hashes[codes > 0], codes[codes > 0])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        return np.where(self.words[indices] == hashes, self.codes[indices], 0)


def _extract_features(
    spellings: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word ids and hashed feature ids, with one entry per feature occurrence."""
    vocab = _Vocabulary(spellings)
    word_ids = np.arange(len(spellings))
    word_id_by_char = parent_indices(vocab.lengths)
    templates = [(word_ids, vocab.hashes), (word_ids, lexicon.look_up(vocab.hashes))]
    for length in _AFFIX_LENGTHS:
        affix_lengths = np.minimum(length, vocab.lengths)
        templates.append(
            (word_ids, vocab.hasher.between(vocab.starts, vocab.starts + affix_lengths))
        )
        templates.append(
            (word_ids, vocab.hasher.between(vocab.ends - affix_lengths, vocab.ends))
        )
    for length in _GRAM_LENGTHS:
        ngrams = vocab.hasher.sliding(length)
        within_word = word_id_by_char[: len(ngrams)] == word_id_by_char[length - 1 :]
        templates.append(
            (word_id_by_char[length - 1 :][within_word], ngrams[within_word])
        )
    salts = mix64(np.arange(1, len(templates) + 1)) | np.uint64(1)
    feature_ids = [
        (values + salt) * salt >> np.uint64(64 - _FEATURE_BITS)
        for (_, values), salt in zip(templates, salts)
    ]
    return np.concatenate([ids for ids, _ in templates]), np.concatenate(
        feature_ids
    ).view(np.int64)


def _sequence_start_mask(lengths: np.ndarray) -> np.ndarray:
    return concat_ranges(0, lengths) == 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, languages: tuple[str, ...], lexicon: Lexicon) -> LanguageModel:
        n_labels = len(languages)
        weights = np.zeros((1 << _FEATURE_BITS, n_labels), np.float32)
        return cls(languages, lexicon, weights, np.zeros((n_labels, n_labels)))

    def infer(
        self,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
        type_ids: np.ndarray,
        start_mask: np.ndarray,
    ) -> Posterior:
        """Score each distinct word once from its features, then run forward-backward over the sequences."""
        scores = sum_rows_by_group(
            self.weights.take(feature_ids, axis=0),
            word_ids,
            word_ids.max(initial=0) + 1,
        )
        return forward_backward(
            potentials(scores).take(type_ids, axis=0),
            np.exp(self.transitions),
            start_mask,
        )

    def _word_marginals(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words, type_ids, spellings = _tokenize(texts)
        return (
            words,
            self.infer(
                *_extract_features(spellings, self.lexicon),
                type_ids,
                _sequence_start_mask(words.counts),
            ).marginals(),
        )

    def identify(self, texts: pa.Array) -> Columns:
        words, marginals = self._word_marginals(texts)
        mean_marginals = (
            sum_rows_by_group(marginals, parent_indices(words.counts), len(texts))
            / np.maximum(words.counts, 1)[:, None]
        )
        predictions = np.where(
            words.counts > 0, mean_marginals.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            predictions
        ), mean_marginals.max(axis=1).clip(0, 1)

    def segment(self, texts: pa.Array) -> Columns:
        words, marginals = self._word_marginals(texts)
        rows = parent_indices(words.counts)
        labels = marginals.argmax(axis=1)
        first_word = run_starts(rows * len(self.languages) + labels)
        last_word = first_word + np.diff(first_word, append=len(labels)) - 1
        char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)
        doc_start = char_offsets[words.offsets[rows[first_word]]]
        start = char_offsets[words.starts[first_word]] - doc_start
        end = char_offsets[words.ends[last_word]] - doc_start
        span_languages = pa.array(self.languages).take(labels[first_word])
        spans = pa.StructArray.from_arrays(
            [span_languages, start, end], ["lang", "start", "end"]
        )
        return [list_array(spans, np.bincount(rows[first_word], minlength=len(texts)))]


def _sample_training_sequences(
    rng: np.random.Generator, doc_offsets: np.ndarray, doc_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample runs of words, weighting languages equally. Return the word positions and a sequence start mask."""
    n_words = np.diff(doc_offsets)
    doc_weights = (n_words > 0) / np.bincount(doc_labels, n_words > 0).clip(min=1)[
        doc_labels
    ]
    doc_indices = rng.choice(
        len(n_words), _RUNS_PER_STEP, p=doc_weights / doc_weights.sum()
    )
    lengths = np.minimum(
        rng.integers(1, _MAX_RUN_WORDS, len(doc_indices), endpoint=True),
        n_words[doc_indices],
    )
    starts = doc_offsets[doc_indices] + rng.integers(
        0, n_words[doc_indices] - lengths, endpoint=True
    )
    return concat_ranges(starts, lengths), _sequence_start_mask(
        lengths.reshape(-1, _RUNS_PER_SEQUENCE).sum(axis=1)
    )


def train_language_model(texts_by_language: dict[str, list[str]]) -> LanguageModel:
    """Train the CRF with AdaGrad, maximizing the conditional likelihood of synthetic code-switched sequences."""
    tokens = _tokenize(
        pa.array(
            [text for texts in texts_by_language.values() for text in texts],
            pa.string(),
        )
    )
    if not len(tokens.types):
        return LanguageModel.untrained(
            (UNDETERMINED,), Lexicon(np.zeros(1, np.uint64), np.zeros(1, np.uint64))
        )
    doc_labels = parent_indices([len(texts) for texts in texts_by_language.values()])
    labels = np.repeat(doc_labels, tokens.words.counts)
    model = LanguageModel.untrained(
        tuple(texts_by_language), Lexicon.of(tokens, labels, len(texts_by_language))
    )
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    rng = np.random.default_rng(0)
    for _ in range(_N_STEPS):
        positions, start_mask = _sample_training_sequences(
            rng, tokens.words.bounds, doc_labels
        )
        batch_types, type_ids = np.unique(tokens.types[positions], return_inverse=True)
        word_ids, feature_ids = _extract_features(
            tokens.spellings.take(batch_types), model.lexicon
        )
        posterior = model.infer(word_ids, feature_ids, type_ids, start_mask)

        targets = np.eye(len(texts_by_language))[labels[positions]]
        errors = sum_rows_by_group(
            targets - posterior.marginals(), type_ids, len(batch_types)
        )
        batch_features, feature_ids = np.unique(feature_ids, return_inverse=True)
        gradient = sum_rows_by_group(errors[word_ids], feature_ids, len(batch_features))
        weight_accumulator[batch_features] += gradient**2
        model.weights[batch_features] += (
            _FEATURE_LEARNING_RATE
            * gradient
            / np.sqrt(weight_accumulator[batch_features])
        )

        gradient = (
            targets[:-1].T @ (targets * ~start_mask[:, None])[1:]
            - posterior.transition_counts()
        )
        transition_accumulator += gradient**2
        model.transitions[:] += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )
    return model


def fit_language_model(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(2000, 4 << 20),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model that predicts ``lang_col`` on a sample of the labelled documents, capped by ``limits``.

    Rows with a null language or no text are ignored, and duplicate texts count once. If there is no
    training data, the model's only language is ``und``.
    """
    texts_df = docs.select(
        cast_to_string(text_col).alias("text"), cast_to_string(lang_col).alias("label")
    )
    return train_language_model(
        sample_texts(
            texts_df, texts_df.select("label", *text_fingerprint(texts_df.text)), limits
        )
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the language with the largest expected fraction of words, and ``score``, that fraction.

    Texts that are null or have no letters get ``und`` and 0. Ties go to the language that sorts first. Texts
    may have any length, rows are scored independently, empty input gives empty output, and existing columns
    with the output names are replaced. No shuffle is required.
    """
    return with_arrow_columns(
        docs,
        model.identify,
        [make_valid_utf8(cast_to_string(text_col))],
        "lang_pred string, score double",
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``: runs of consecutive words with the same predicted language, as code point offsets.

    A text without letters has no spans. Other edge cases are handled as in :func:`identify_language`.
    """
    output_schema = "lang_spans array<struct<lang: string, start: long, end: long>>"
    return with_arrow_columns(
        docs, model.segment, [make_valid_utf8(cast_to_string(text_col))], output_schema
    )
