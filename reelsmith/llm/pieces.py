"""Sample SentencePiece segmentations using forward filtering and backward sampling, and decode them.

A segmentation is sampled with probability proportional to the product of its piece probabilities, each
raised to ``alpha`` (Kudo, "Subword Regularization", 2018). The lattice splits into independent chunks wherever
no piece spans two adjacent bytes, so the forward pass runs once per distinct chunk and backward sampling runs
once per occurrence. Each random draw depends only on the seed, the row key and the byte position, so results
are deterministic regardless of partitioning, batching and retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    to_byte_buffer,
    uniform,
)
from reelsmith.llm.batches import Columns, cast_to_string, with_arrow_columns

_SPACE_MARK = "▁"
_REPLACEMENT = "�".encode()
_NO_PIECE = -1


class _Lattice(NamedTuple):
    """Forward-filtered lattices for a batch of chunks. Byte ``j`` of a chunk maps to column ``levels[j] + ranks[chunk]``.

    Row ``n`` of a column describes the piece of ``n + 1`` bytes ending at that position: its id, and the
    cumulative probability that the piece ending there is at most ``n + 1`` bytes long.
    """

    ranks: np.ndarray
    levels: np.ndarray
    ids: np.ndarray
    cumulative: np.ndarray


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE merge ranks to log probabilities using Zipf's law."""
    if not np.array_equal(scores, scores.round()):
        return scores
    frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(frequencies / frequencies.sum())


@dataclass(frozen=True)
class PieceModel:
    """An array-backed SentencePiece vocabulary. Arrays indexed by id have an extra sentinel entry for "no piece"."""

    surfaces: pa.Array
    log_probabilities: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    spanned_pairs: np.ndarray
    trie_edges: pd.Index
    trie_ids: np.ndarray
    max_bytes: int
    adds_space: bool

    @classmethod
    def load(cls, model_file: str) -> PieceModel:
        """Load a unigram or BPE model with byte fallback. The model's normalization is skipped because it is lossy."""
        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocab_size = processor.get_piece_size()
        surfaces = [_REPLACEMENT] * (vocab_size + 1)
        id_by_surface = {}
        byte_ids = np.full(256, _NO_PIECE, np.int32)
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(vocab_size)))
        ):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes([int(piece[1:-1], 16)])
                byte_ids[surfaces[piece_id][0]] = piece_id
            elif processor.is_control(piece_id):
                surfaces[piece_id] = b""
            elif not (processor.is_unknown(piece_id) or processor.is_unused(piece_id)):
                surfaces[piece_id] = piece.replace(_SPACE_MARK, " ").encode()
                id_by_surface[surfaces[piece_id]] = piece_id
        if _NO_PIECE in byte_ids:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )

        ids = list(id_by_surface.values())
        log_probabilities = np.zeros(vocab_size + 1)
        is_character = np.zeros(vocab_size + 1, dtype=bool)
        log_probabilities[ids] = _log_probabilities(np.array(processor.get_score(ids)))
        log_probabilities[byte_ids] = log_probabilities.min()
        is_character[ids] = [len(surface.decode()) == 1 for surface in id_by_surface]

        prefixes = sorted(
            {
                surface[:end]
                for surface in id_by_surface
                for end in range(len(surface) + 1)
            }
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        spanned_pairs = np.zeros(1 << 16, dtype=bool)
        spanned_pairs[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True
        return cls(
            surfaces=pa.array(surfaces, pa.binary()),
            log_probabilities=log_probabilities,
            is_character=is_character,
            byte_ids=byte_ids,
            spanned_pairs=spanned_pairs,
            trie_edges=pd.Index(
                [
                    node_by_prefix[prefix[:-1]] << 8 | prefix[-1]
                    for prefix in prefixes[1:]
                ]
            ),
            trie_ids=np.array(
                [id_by_surface.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
            ),
            max_bytes=max(map(len, id_by_surface)),
            adds_space=processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK),
        )

    def _match(
        self, data: np.ndarray, chunk_ends: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Find lattice piece ids with a vectorized trie search from every byte. Unknown characters use byte fallback."""
        ids = np.full((self.max_bytes, len(data)), _NO_PIECE, np.int32)
        in_vocab = np.zeros(len(data), dtype=bool)
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for row in range(self.max_bytes):
            nodes = self.trie_edges.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            ids[row, columns[positions]] = matched_ids = self.trie_ids[nodes]
            in_vocab[
                positions[self.is_character[matched_ids], None] - np.arange(row + 1)
            ] = True
            has_next = positions + 1 < chunk_ends[positions]
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        ids[0, columns[~in_vocab]] = self.byte_ids[data[~in_vocab]]
        return ids

    def _filter_forward(self, chunks: pa.Array, alpha: float) -> _Lattice:
        """Run the forward pass on all chunks at once, longest first. Sums are rescaled at each byte to avoid underflow."""
        data, offsets = to_byte_buffer(chunks)
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        depths = concat_ranges(0, lengths)
        levels = lengths_to_offsets(np.bincount(depths))
        ids = self._match(
            data,
            np.repeat(offsets[1:], lengths),
            levels[depths] + np.repeat(ranks, lengths),
        )

        weights = np.exp(alpha * self.log_probabilities)
        weights[_NO_PIECE] = 0
        cumulative = np.ones(ids.shape, np.float32)
        forward_probs = np.ones((1, len(chunks)))
        for start, end in zip(levels, levels[1:]):
            forward_probs = forward_probs[: self.max_bytes, : end - start]
            sums = np.cumsum(
                weights[ids[: len(forward_probs), start:end]] * forward_probs, axis=0
            )
            # Avoid dividing by zero inside a multi-byte character, where no piece ends.
            scale = np.where(sums[-1] > 0, sums[-1], 1)
            cumulative[: len(forward_probs), start:end] = sums / scale
            forward_probs = np.concatenate([sums[-1:], forward_probs]) / scale
        return _Lattice(ranks, levels, ids, cumulative)

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a list of piece ids for each text using its 64-bit seed."""
        data, offsets = to_byte_buffer(texts)
        if self.adds_space:
            has_text = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][has_text], ord(" "))
            offsets = offsets + lengths_to_offsets(has_text)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = ~self.spanned_pairs[
            data[:-1].astype(np.int64) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        lattice = self._filter_forward(chunks.dictionary, alpha)

        base_states = (
            seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        )
        base_states = np.repeat(
            base_states, np.diff(np.searchsorted(boundaries, offsets))
        )
        starts, depths, ranks = (
            boundaries[:-1],
            np.diff(boundaries) - 1,
            lattice.ranks[chunks.indices.to_numpy()],
        )
        id_by_end = np.full(len(data), _NO_PIECE, np.int32)
        while len(starts):
            positions = starts + depths
            columns = lattice.levels[depths] + ranks
            rows = _sample_categorical(
                lattice.cumulative,
                columns,
                uniform(base_states + positions.view(np.uint64) * GOLDEN_GAMMA),
            )
            id_by_end[positions] = lattice.ids[rows, columns]
            depths -= rows + 1
            active = np.flatnonzero(depths >= 0)
            starts, depths, ranks, base_states = (
                values[active] for values in (starts, depths, ranks, base_states)
            )
        ends = np.flatnonzero(id_by_end != _NO_PIECE)
        return _propagate_nulls(
            texts, list_array(id_by_end[ends], np.diff(np.searchsorted(ends, offsets)))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        sentinel_id = len(self.surfaces) - 1
        data, piece_offsets = to_byte_buffer(
            self.surfaces.take(
                np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
            )
        )
        texts = binary_array(
            data, piece_offsets[lengths_to_offsets(list_lengths(id_lists))]
        )
        if self.adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return _propagate_nulls(id_lists, texts)


def _sample_categorical(
    cumulative: np.ndarray, columns: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """For each given column, return the first row whose cumulative probability exceeds the uniform random draw."""
    rows = np.zeros(len(columns), np.int64)
    active = np.arange(len(columns))
    for thresholds in cumulative:
        active = active[thresholds[columns[active]] <= draws[active]]
        if not len(active):
            break
        rows[active] += 1
    return rows


def _propagate_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    return (
        pc.if_else(inputs.is_valid(), results, pa.scalar(None, results.type))
        if inputs.null_count
        else results
    )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, adding sampled ``piece_ids``, ``n_pieces`` and ``lossless`` (whether the text round-trips).

    ``alpha`` ranges from 0 (uniform over all segmentations) to 4 (close to the most probable one). Change ``seed``
    to draw a different sample, e.g. per epoch. Null keys are treated like any other key, and rows with the same
    key and text get the same ids. Null text yields null ids and empty text an empty list; both have 0 pieces. Texts
    may be any length, empty input returns no rows, and existing columns with the output names are overwritten.
    """
    if not 0 <= alpha <= 4:
        raise ValueError("alpha must lie between 0 and 4")

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> Columns:
        ids = model.sample(texts, seeds.to_numpy(), alpha)
        return (
            ids,
            list_lengths(ids),
            pc.equal(model.decode(ids), texts.cast(pa.binary())).fill_null(True),
        )

    inputs = [cast_to_string(text_col), xxhash64(lit(seed), named(key_col))]
    return with_arrow_columns(
        docs,
        encode_batch,
        inputs,
        "piece_ids array<int>, n_pieces long, lossless boolean",
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a ``decoded`` text column, overwriting any existing column of that name.

    Null lists decode to null and control ids are skipped. Null, unknown and out-of-range ids, as well as
    invalid UTF-8 bytes, are replaced with U+FFFD.
    """
    decoded = with_arrow_columns(
        df,
        lambda ids: [model.decode(ids)],
        [named(ids_col).cast("array<long>")],
        "decoded binary",
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
