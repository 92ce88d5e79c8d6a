"""Detect benchmark passages in a corpus using approximate string matching.

By the q-gram lemma, a text that matches a passage of m characters within k edits shares at least
m - q + 1 - k * q of its q-grams, and they lie within k + 1 adjacent diagonals of the alignment matrix
(Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding All Epsilon-Matches over a Given
Length", 2006). An item's shared q-grams are counted in the band starting at each diagonal. In bands that meet
the bound, they are recounted for the passage at each offset of the item, and only passages that also meet
it are aligned. The filter has no false negatives.

Texts are lowercased before comparison, and each run of non-alphanumeric characters is collapsed to one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    sort_array,
)

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    to_code_points,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from reelsmith.llm.batches import (
    Columns,
    alias_columns,
    arrow_schema,
    map_slices,
    row_key,
    unique_column_name,
    cast_to_string,
)
from reelsmith.llm.bloom import bloom_left_join
from reelsmith.llm.words import RollingHasher
from reelsmith.scratch import materialize

_LEAKS_SCHEMA = "doc long, version int, item_id long, n_edits int"
_SPACE = ord(" ")
_MAX_BUCKET_BITS = 23
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_PER_BATCH = 4096

# Long items are indexed in overlapping sections so that every passage is fully contained in one section.
_PASSAGES_PER_SECTION = 1024

# Each hit is packed into one integer: the diagonal in these low bits and the section index in the high bits.
_DIAGONAL_BITS = 36


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for a leak: a match to a benchmark passage with at most ``error_rate`` edits per character.

    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is a single
    passage, and items shorter than ``min_chars`` are ignored as insufficient evidence.
    """

    passage_chars: int = 80
    min_chars: int = 30
    error_rate: float = 0.08
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if (
            self.q < 1
            or self.error_rate < 0
            or not len(lengths)
            or self.min_shared(lengths).min() < 1
        ):
            raise ValueError(
                "matches must share a q-gram at every passage length: lower q or the error rate"
            )

    def max_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def min_shared(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.max_edits(lengths) + 1)


def _normalize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts for comparison and return their concatenated code points and offsets."""
    codes, offsets = to_code_points(texts)
    counts = np.bincount(codes)
    unique_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), np.uint32)
    lookup[unique_codes] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, unique_codes)
    ]
    codes = lookup[codes]
    after_space = np.append(True, codes == _SPACE)
    after_space[offsets] = True
    is_extra_space = after_space[:-1] & (codes == _SPACE)
    return codes[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _split_into_sections(
    criteria: LeakCriteria, texts: pa.Array, item_ids: pa.Array
) -> Columns:
    codes, offsets = _normalize(texts)
    rows, sections = [], []
    for row, item_codes in enumerate(np.split(codes, offsets[1:-1])):
        text = "".join(map(chr, item_codes.tolist())).rstrip()
        if len(text) >= criteria.min_chars:
            for start in range(
                0, max(len(text) - criteria.passage_chars, 0) + 1, _PASSAGES_PER_SECTION
            ):
                rows.append(row)
                sections.append(
                    text[
                        start : start
                        + _PASSAGES_PER_SECTION
                        + criteria.passage_chars
                        - 1
                    ]
                )
    return item_ids.take(np.array(rows, np.int64)), sections


def _batch_sections(sections: Iterable[Row], max_chars: int) -> Iterator[list[Row]]:
    """Batch consecutive sections up to ``max_chars`` characters. A longer section gets its own batch."""
    batch, n_chars = [], 0
    for row in sections:
        if batch and n_chars + len(row.section) > max_chars:
            yield batch
            batch, n_chars = [], 0
        batch.append(row)
        n_chars += len(row.section)
    if batch:
        yield batch


def _argmin_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of a minimum value in each group, ordered by group."""
    order = np.lexsort((values, groups))
    return order[run_starts(groups[order])]


class PassageIndex:
    """An inverted index from hashed q-grams to positions in item sections. Collisions can only inflate hit counts."""

    def __init__(
        self, item_ids: list[int | None], sections: list[str], criteria: LeakCriteria
    ) -> None:
        self.characters, self.offsets = to_code_points(pa.array(sections))
        self.q, self.item_ids, self.lengths = (
            criteria.q,
            pa.array(item_ids, pa.int64()),
            np.diff(self.offsets),
        )
        self.passage_chars = np.minimum(self.lengths, criteria.passage_chars)
        self.max_edits = criteria.max_edits(self.passage_chars)
        self.min_shared = criteria.min_shared(self.passage_chars)

        n_grams = self.lengths - self.q + 1
        self.bucket_bits = min(int(16 * n_grams.sum()).bit_length(), _MAX_BUCKET_BITS)
        self.grams = self._buckets(self.characters).astype(np.int32)
        buckets = self.grams[concat_ranges(self.offsets[:-1], n_grams)]
        bucket_sizes = np.bincount(buckets, minlength=1 << self.bucket_bits)
        self.occupied = bucket_sizes > 0
        self.bucket_offsets = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self.entries = (
            (parent_indices(n_grams) << _DIAGONAL_BITS) - concat_ranges(0, n_grams)
        )[np.argsort(buckets)]

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        gram_hashes = RollingHasher(codes.astype(np.uint64)).sliding(self.q)
        return (gram_hashes * GOLDEN_GAMMA >> np.uint64(64 - self.bucket_bits)).view(
            np.int64
        )

    def _filter(self, buckets: np.ndarray) -> np.ndarray:
        """Return the first hit of each diagonal band whose hit count meets the q-gram lemma's bound."""
        positions = np.flatnonzero(self.occupied[buckets])
        # A hash collision in the padding before the first text would produce a negative diagonal.
        positions = positions[np.searchsorted(positions, self.lengths.max()) :]
        starts = self.bucket_offsets[buckets[positions]]
        counts = self.bucket_offsets[buckets[positions] + 1] - starts
        min_hits = self.min_shared.min()
        max_span = self.max_edits.max()
        bands = [np.zeros(0, np.int64)]
        for batch in bounded_slices(counts, _HITS_AT_ONCE):
            # Overlap batches by the maximum match length so that no match is lost at a boundary.
            batch = slice(
                batch.start,
                np.searchsorted(
                    positions,
                    positions[batch.stop - 1] + self.passage_chars.max() + max_span,
                ),
            )
            hits = np.sort(
                self.entries[concat_ranges(starts[batch], counts[batch])]
                + np.repeat(positions[batch], counts[batch])
            )
            hits = np.append(
                hits, np.full(self.min_shared.max(), np.iinfo(np.int64).max)
            )
            n_hits = len(hits) - self.min_shared.max()
            # Prefilter with the loosest bound, which needs no per-hit lookup, so few hits need the per-section check.
            band_starts = np.flatnonzero(
                hits[min_hits - 1 :][:n_hits] - hits[:n_hits] <= max_span
            )
            sections = hits[band_starts] >> _DIAGONAL_BITS
            spans = (
                hits[band_starts + self.min_shared[sections] - 1] - hits[band_starts]
            )
            bands.append(
                np.unique(hits[band_starts[spans <= self.max_edits[sections]]])
            )
        return np.unique(np.concatenate(bands))

    def _passages(
        self, buckets: np.ndarray, sections: np.ndarray, diagonals: np.ndarray
    ) -> Columns:
        """Find candidate passages that meet the q-gram lemma's bound within the given bands.

        Returns each passage's section, offset in the section, position in the text and edit distance lower bound.
        """
        n_grams = self.lengths[sections] - self.q + 1
        expected = self.grams[concat_ranges(self.offsets[sections], n_grams)]
        positions = concat_ranges(diagonals, n_grams)
        missing = np.ones(len(positions), bool)
        for shift in range(self.max_edits.max() + 1):
            missing &= buckets.take(positions + shift, mode="clip") != expected
        missing_cumsum = lengths_to_offsets(missing)

        n_passages = self.lengths[sections] - self.passage_chars[sections] + 1
        bands = parent_indices(n_passages)
        starts = concat_ranges(0, n_passages)
        sections = sections[bands]
        first_gram = lengths_to_offsets(n_grams)[bands] + starts
        n_missing = (
            missing_cumsum[first_gram + self.passage_chars[sections] - self.q + 1]
            - missing_cumsum[first_gram]
        )
        lower_bounds = (n_missing + self.q - 1) // self.q
        is_candidate = lower_bounds <= self.max_edits[sections]
        return (
            sections[is_candidate],
            starts[is_candidate],
            diagonals[bands[is_candidate]] + starts[is_candidate],
            lower_bounds[is_candidate],
        )

    def _align(
        self,
        codes: np.ndarray,
        sections: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's minimum edit distance to a substring of the text, in a band around its position."""
        radius = self.max_edits.max()
        lengths = self.passage_chars[sections]
        band = np.arange(2 * radius + 1, dtype=np.int32)[:, None]
        patterns = self.characters.take(
            np.arange(lengths.max())[:, None] + self.offsets[sections] + starts,
            mode="clip",
        )
        text = codes.take(
            np.arange(-radius, len(patterns) + radius)[:, None] + positions, mode="clip"
        )
        costs = np.zeros((len(band), len(sections)), np.int32)
        distances = np.zeros(len(sections), np.int32)
        for row, characters in enumerate(patterns):
            next_costs = costs + (text[row : row + len(band)] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band) + band
            distances[lengths == row + 1] = costs[:, lengths == row + 1].min(axis=0)
        return distances

    def _closest(
        self, codes: np.ndarray, offsets: np.ndarray, passages: Columns
    ) -> np.ndarray:
        """Return a two-row array of the matching (text, section) pair ids and their minimum edit distances."""
        sections, starts, positions, lower_bounds = passages
        rows = (
            np.searchsorted(
                offsets, positions + self.passage_chars[sections] // 2, side="right"
            )
            - 1
        )
        pairs, pair_indices = np.unique(
            rows * len(self.lengths) + sections, return_inverse=True
        )
        max_edits = self.max_edits[pairs % len(self.lengths)]
        edits = max_edits + 1
        # Align each pair's best candidate first, then only those whose lower bound could improve on the result.
        best_candidates = _argmin_by_group(pair_indices, lower_bounds)
        for pending in (
            best_candidates,
            np.delete(np.arange(len(sections)), best_candidates),
        ):
            while len(
                pending := pending[lower_bounds[pending] < edits[pair_indices[pending]]]
            ):
                batch, pending = np.split(pending, [_ALIGNMENTS_PER_BATCH])
                np.minimum.at(
                    edits,
                    pair_indices[batch],
                    self._align(
                        codes, sections[batch], starts[batch], positions[batch]
                    ),
                )
        return np.stack([pairs, edits])[:, edits <= max_edits]

    def search(self, texts: pa.Array, *keys: pa.Array) -> Columns:
        """Return the text's keys, the item id and the minimum edit distance for each matching (text, section) pair."""
        codes, offsets = _normalize(texts)
        # Pad with non-matching characters so that alignments cannot cross text boundaries or go out of bounds.
        gap = self.max_edits.max() + 1
        padding = 2 * self.lengths.max()
        codes = np.pad(np.insert(codes, np.repeat(offsets[1:], gap), 0), padding)
        offsets = offsets + padding + gap * np.arange(len(offsets))

        buckets = self._buckets(codes)
        sections, diagonals = np.divmod(self._filter(buckets), 1 << _DIAGONAL_BITS)
        matches = [np.zeros((2, 0), np.int64)]
        for batch in bounded_slices(self.lengths[sections], _HITS_AT_ONCE):
            matches.append(
                self._closest(
                    codes,
                    offsets,
                    self._passages(buckets, sections[batch], diagonals[batch]),
                )
            )
        pairs, edits = np.concatenate(matches, axis=1)
        best = _argmin_by_group(pairs, edits)
        rows, sections = np.divmod(pairs[best], len(self.lengths))
        return (
            *(key.take(rows) for key in keys),
            self.item_ids.take(sections),
            edits[best],
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
    passages_per_scan: int = 50_000,
) -> DataFrame:
    """Find benchmark passages that have leaked into ``docs``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Each output row has ``doc``, ``version`` (see
    :func:`row_key`), ``item_id`` and the closest passage's ``n_edits``. A long item produces one row for each
    section that a document matches.

    The corpus is never shuffled. Its tasks receive an index covering up to
    ``passages_per_scan * criteria.passage_chars`` characters, and larger benchmarks require multiple scans.
    """
    spark = docs.sparkSession
    texts = docs.select(
        make_valid_utf8(cast_to_string(text_col)).alias("text"),
        *alias_columns(row_key(id_col, text_col)),
    )
    items = benchmark.select(
        make_valid_utf8(cast_to_string("text")).alias("text"),
        named("item_id").cast("long"),
    )
    sections = map_slices(
        items, partial(_split_into_sections, criteria), "item_id long, section string"
    ).distinct()
    section_rows = materialize(sections, "sections").toLocalIterator()
    scans = []
    for batch in _batch_sections(
        section_rows, passages_per_scan * criteria.passage_chars
    ):
        index = PassageIndex(
            [row.item_id for row in batch], [row.section for row in batch], criteria
        )
        scans.append(
            materialize(map_slices(texts, index.search, _LEAKS_SCHEMA), "leaks")
        )
    return (
        reduce(DataFrame.union, scans)
        if scans
        else spark.createDataFrame(arrow_schema(_LEAKS_SCHEMA).empty_table())
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, sorted ``leaked_items`` and the closest passage's ``min_edits`` (or null) to ``docs``.

    Null and empty texts are never flagged, and null or too-short items match nothing. An item with a null id still
    flags documents but is not listed. Document ids are integers and may be null or duplicated; each row is evaluated
    on its own text, regardless of length. Duplicate items count once. An empty benchmark flags no documents, an
    empty corpus returns no rows, and existing columns with the same names as the new ones are overwritten.
    """
    leaks = find_leaks(docs, benchmark, criteria, id_col, text_col).groupBy(
        "doc", "version"
    )
    doc_leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("items"),
        F.min("n_edits").alias("min_edits"),
    )
    match_col = unique_column_name(docs, "found")
    output_cols = {
        "contaminated": col(match_col).isNotNull(),
        "leaked_items": coalesce(col(match_col)["items"], array()),
        "min_edits": col(match_col)["min_edits"],
    }
    joined = bloom_left_join(
        docs,
        materialize(doc_leaks, "contaminated"),
        row_key(id_col, text_col),
        match_col,
    )
    return joined.withColumns(output_cols).drop(match_col)
