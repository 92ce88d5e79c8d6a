"""Remove passages that occur more than once in a corpus, using De Bruijn graph compaction.

Each k-mer (a window of k words) is an edge from its first k - 1 words to its last k - 1, and each
document is a walk. A repeated passage is a path of edges that are traversed more than once.

1. Split walks into *strands* (super-k-mers): runs of edges that share a minimizer, as in Chikhi, Limasset and
   Medvedev, "Compacting de Bruijn graphs from sequencing data quickly and in low memory" (2016).
   Equal edges have equal minimizers, so a strand with a unique minimizer contains no repeats, and strands
   that are all identical already form a non-branching repeated path. Neither case is expanded into edges.
2. Where a minimizer's strands differ, shuffle one representative of each distinct strand (*kind*) to a bucket of
   bounded size. Each bucket counts its edges, records whether walks merge before or fork after them, and
   compacts them into pieces that apply to every copy of the strand. A minimizer too frequent for one bucket
   is salted across several, and the edges those buckets share are reconciled first.
3. Merge adjacent repeated pieces into paths. With many near duplicates almost every edge branches, so pieces
   and paths are not split and instead record their branch points as *cuts*. The segments between cuts are
   *unitigs*: any walk that enters one traverses all of it.
4. Verify each unitig against the words at its source position. It counts as repeated only if their SHA-256
   digest also occurs at another position, so collisions in the short hashes cannot cause false removals.

Skew from frequent passages is handled by partial aggregation and by joins that Spark can split.
"""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lag,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from reelsmith.llm.arrays import (
    list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from reelsmith.llm.batches import (
    Columns,
    alias_columns,
    map_slices,
    row_key,
    unique_column_name,
    cast_to_string,
    with_arrow_columns,
)
from reelsmith.llm.bloom import BloomFilter, bloom_left_join
from reelsmith.llm.words import NOT_SPACE, RollingHasher, split_words
from reelsmith.operators.joins import join_null_safe
from reelsmith.scratch import materialize, release_scratch_tables

_KEY_COLUMNS = ["doc", "version"]
_POSITION_SCHEMA = "doc long, version int, start int"
_STRAND_KEY_COLUMNS = ["scatter", "content"]
_WALK_SCHEMA = (
    "scatter int, content long, copied boolean, n_parts long, edges array<long>"
)
_PIECE_SCHEMA = "scatter int, content long, step int, n_edges int, cuts array<int>"

_STRANDS_PER_BUCKET = 1 << 12

# A single minimizer may grow its bucket to this size before it is salted, if it is a small fraction of all strands.
_MAX_STRANDS_PER_MINIMIZER = 1 << 16
_MAX_FRACTION_PER_MINIMIZER = 0.0005


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the first minimum in each sliding window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _extract_strands(
    k: int, texts: pa.Array, docs: pa.Array, versions: pa.Array
) -> Columns:
    """Split texts into strands, each with its minimizer and a content hash that includes one word on either side."""
    words = split_words(texts)
    hasher = RollingHasher(words.hashes())
    seed_words = k // 3 + 1
    seed_hashes = mix64(hasher.sliding(seed_words))
    edges = concat_ranges(words.bounds[:-1], np.maximum(words.counts - k + 1, 0))
    minimizer_idx = _find_minimizers(seed_hashes, k - seed_words + 1)[edges]

    strand_starts = run_starts(minimizer_idx)
    first = edges[strand_starts]
    n_edges = np.diff(strand_starts, append=len(edges))
    row_idx = np.searchsorted(words.bounds, first, side="right") - 1
    end = first + n_edges + k - 1
    has_prev = first > words.bounds[row_idx]
    has_next = end < words.bounds[row_idx + 1]
    content_hash = hasher.between(first - has_prev, end + has_next) + (
        has_prev + 2 * has_next
    ).astype(np.uint64)
    return (
        docs.take(row_idx),
        versions.take(row_idx),
        first - words.bounds[row_idx],
        n_edges,
        seed_hashes[minimizer_idx[strand_starts]],
        content_hash,
    )


def _build_walks(k: int, texts: pa.Array, paths: pa.Array) -> Columns:
    """Return each path's extra fields and edge hashes, including one edge on either side (0 if outside the text)."""
    words = split_words(texts)
    starts, n_edges, *extra_fields = (
        field.to_numpy(zero_copy_only=False) for field in paths.flatten().flatten()
    )
    row_idx = parent_indices(list_lengths(paths))
    lengths = n_edges + 2
    edge_starts = concat_ranges(words.bounds[row_idx] + starts - 1, lengths)
    edge_rows = row_idx.repeat(lengths)
    in_bounds = (edge_starts >= words.bounds[edge_rows]) & (
        edge_starts + k <= words.bounds[edge_rows + 1]
    )
    edges = np.where(
        in_bounds,
        RollingHasher(words.hashes()).sliding(k).take(edge_starts, mode="clip"),
        0,
    )
    return *extra_fields, list_array(edges.view(np.int64), lengths)


class _DeBruijnGraph(NamedTuple):
    """Graph of one bucket of :func:`_build_walks` output. The first three arrays are per step, the rest per distinct edge."""

    walk: np.ndarray
    step: np.ndarray
    edge: np.ndarray
    hashes: np.ndarray
    before: np.ndarray
    after: np.ndarray
    repeated: np.ndarray
    merges: np.ndarray
    forks: np.ndarray


def _build_graph(bucket: pa.Table) -> _DeBruijnGraph:
    """Build a bucket's graph. Edges are sorted by hash, and each stores the neighbours of one of its occurrences."""
    walks = bucket["edges"].combine_chunks()
    hashes = walks.flatten().to_numpy()
    lengths = list_lengths(walks)
    walk = parent_indices(lengths - 2)
    step = concat_ranges(0, lengths - 2)
    positions = lengths_to_offsets(lengths)[walk] + 1 + step
    distinct_hashes, edge, counts = np.unique(
        hashes[positions], return_inverse=True, return_counts=True
    )
    representative = np.empty(len(counts), np.int64)
    representative[edge] = positions
    before = hashes[representative - 1]
    after = hashes[representative + 1]
    merges, forks = (
        np.bincount(edge, hashes[positions + offset] != neighbours[edge]) > 0
        for offset, neighbours in ((-1, before), (1, after))
    )
    repeated = counts + np.bincount(edge, bucket["copied"].to_numpy()[walk]) > 1
    return _DeBruijnGraph(
        walk, step, edge, distinct_hashes, before, after, repeated, merges, forks
    )


def _find_repeated_runs(bucket: pa.Table, graph: _DeBruijnGraph) -> pa.Table:
    """Find each walk's runs of repeated edges, with a cut before every merge edge and after every fork edge."""
    repeated, merges, forks = (
        flags[graph.edge] for flags in (graph.repeated, graph.merges, graph.forks)
    )
    continues_run = np.zeros(len(repeated) + 1, dtype=bool)
    continues_run[1:-1] = repeated[:-1] & (repeated & (graph.step > 0))[1:]
    first = np.flatnonzero(repeated & ~continues_run[:-1])
    last = np.flatnonzero(repeated & ~continues_run[1:])

    # A merge immediately after a fork marks the same cut, so emit it only once.
    positions, cut_offsets = np.nonzero(
        np.column_stack([merges & ~(continues_run[:-1] & np.roll(forks, 1)), forks])
    )
    cuts = list_array(
        (graph.step[positions] + cut_offsets).astype(np.int32),
        np.diff(np.searchsorted(positions, first), append=len(positions)),
    )
    run_extents = np.array([graph.step[first], last - first + 1], np.int32)
    columns = [
        *bucket.select(_STRAND_KEY_COLUMNS).take(graph.walk[first]).columns,
        *run_extents,
        cuts,
    ]
    return pa.table(columns, [*_STRAND_KEY_COLUMNS, "step", "n_edges", "cuts"])


def _compact_bucket(bucket: pa.Table) -> pa.Table:
    """Run :func:`_find_repeated_runs` on a bucket that contains every occurrence of its edges."""
    return _find_repeated_runs(bucket, _build_graph(bucket))


def _distinct_edges(bucket: pa.Table) -> pa.Table:
    """Return a bucket's distinct edges with the neighbours and branch flags needed to reconcile them across buckets."""
    graph = _build_graph(bucket)
    bucket_ids = pa.repeat(bucket["bucket"][0], len(graph.hashes))
    columns = [
        bucket_ids,
        graph.hashes,
        graph.before,
        graph.after,
        graph.merges,
        graph.forks,
    ]
    return pa.table(columns, ["bucket", "edge", "before", "after", "merges", "forks"])


def _compact_partial_bucket(bucket: pa.Table, common: pa.Table) -> pa.Table:
    """Run :func:`_find_repeated_runs` on a salted bucket, taking merge and fork flags for shared edges from ``common``."""
    graph = _build_graph(bucket)
    shared_idx = np.searchsorted(graph.hashes, common["edge"].to_numpy())
    graph.repeated[shared_idx] = True
    graph.merges[shared_idx], graph.forks[shared_idx] = (
        common["merges"].to_numpy(),
        common["forks"].to_numpy(),
    )
    return _find_repeated_runs(bucket, graph)


def _find_unitigs(bounds: np.ndarray, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split paths at their cuts and return each unitig's start (as a batch-wide word index) and edge count."""
    starts, n_edges, cuts = paths.flatten().flatten()
    doc_offsets = bounds[parent_indices(list_lengths(paths))]
    path_idx = parent_indices(list_lengths(cuts))
    path_starts = doc_offsets + starts.to_numpy()
    cut_positions = doc_offsets[path_idx] + cuts.flatten().to_numpy()
    path_ends = path_starts + n_edges.to_numpy()
    inner_cuts = cut_positions[
        (path_starts[path_idx] < cut_positions) & (cut_positions < path_ends[path_idx])
    ]
    unitig_starts = np.union1d(path_starts, inner_cuts)
    return unitig_starts, np.union1d(path_ends, inner_cuts) - unitig_starts


def _digest_unitigs(
    k: int, texts: pa.Array, docs: pa.Array, versions: pa.Array, paths: pa.Array
) -> Columns:
    """Return each unitig in ``paths`` with the SHA-256 digest of its source words, joined by single spaces."""
    words = split_words(texts)
    in_word = NOT_SPACE.take(words.data)
    lengths = words.ends - words.starts
    normalized = np.where(in_word, words.data, ord(" "))[
        in_word | np.append(False, in_word[:-1])
    ].tobytes()
    word_offsets = lengths_to_offsets(
        lengths[:-1] + (words.starts[1:] > words.ends[:-1])
    )

    first, n_edges = _find_unitigs(words.bounds, paths)
    row_idx = np.searchsorted(words.bounds, first, side="right") - 1
    last = first + n_edges + k - 2
    byte_ranges = zip(
        word_offsets[first].tolist(), (word_offsets[last] + lengths[last]).tolist()
    )
    digests = [
        hashlib.sha256(normalized[start:end]).digest() for start, end in byte_ranges
    ]
    return (
        docs.take(row_idx),
        versions.take(row_idx),
        first - words.bounds[row_idx],
        n_edges,
        digests,
    )


def _join_paths(texts: DataFrame, paths: DataFrame, *extra_fields: Column) -> DataFrame:
    """Inner join ``texts`` to the list of ``paths`` for each document, adding ``extra_fields`` to each path struct."""
    path_set = collect_set(struct("start", "n_edges", *extra_fields)).alias("paths")
    paths_by_doc = materialize(paths.groupBy(*_KEY_COLUMNS).agg(path_set), "paths")
    candidates = texts.filter(
        BloomFilter.of(paths_by_doc.select(*_KEY_COLUMNS)).might_hold(
            *map(col, _KEY_COLUMNS)
        )
    )
    return candidates.join(paths_by_doc.hint("shuffle_hash"), _KEY_COLUMNS).select(
        "text", *_KEY_COLUMNS, "paths"
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _filter_duplicate_keys(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, add the per-key ``aggregates`` and drop the key column."""
    groups = df.groupBy(key).agg(count("*").alias("n_rows"), *alias_columns(aggregates))
    return join_null_safe(
        df, groups.filter("n_rows > 1").hint("shuffle_hash"), [key]
    ).drop(key, "n_rows")


def _dealt_walks(
    texts: DataFrame, kinds: DataFrame, n_kinds: int, k: int, part: Column
) -> DataFrame:
    """Build one walk per distinct strand in ``kinds`` and assign its ``bucket`` by minimizer hash plus the salt ``part``."""
    sources = _join_paths(
        texts.dropDuplicates(_KEY_COLUMNS),
        kinds,
        *map(col, [*_STRAND_KEY_COLUMNS, "copied", "n_parts"]),
    )
    bucket = pmod(
        col("scatter").cast("long") + part, lit(n_kinds // _STRANDS_PER_BUCKET + 1)
    ).cast("int")
    return map_slices(
        sources.select("text", "paths"), partial(_build_walks, k), _WALK_SCHEMA
    ).withColumn("bucket", bucket)


def _find_pieces_by_bucket(
    texts: DataFrame, kinds: DataFrame, n_kinds: int, k: int
) -> DataFrame:
    """Find the repeated pieces in ``kinds``, shuffling each distinct strand as a single row to its minimizer's bucket."""
    return (
        _dealt_walks(texts, kinds, n_kinds, k, lit(0))
        .groupBy("bucket")
        .applyInArrow(_compact_bucket, _PIECE_SCHEMA)
    )


def _find_shared_edges(walks: DataFrame) -> DataFrame:
    """Return each bucket's edges that also occur in other buckets, with merge and fork flags computed across all of them."""
    schema = (
        "bucket int, edge long, before long, after long, merges boolean, forks boolean"
    )
    edges = walks.groupBy("bucket").applyInArrow(_distinct_edges, schema)
    edge_window = Window.partitionBy("edge")
    branch_flags = {
        flag: F.max(flag).over(edge_window)
        | (F.min(neighbour).over(edge_window) != F.max(neighbour).over(edge_window))
        for flag, neighbour in (("merges", "before"), ("forks", "after"))
    }
    edge_stats = edges.select(
        "bucket",
        "edge",
        *alias_columns(branch_flags),
        count("*").over(edge_window).alias("n_buckets"),
    )
    return edge_stats.filter("n_buckets > 1").drop("n_buckets")


def _find_pieces_across_buckets(
    texts: DataFrame, kinds: DataFrame, n_kinds: int, k: int
) -> DataFrame:
    """Find the repeated pieces in ``kinds``, salting each minimizer across ``n_parts`` buckets to handle skew."""
    walks = materialize(
        _dealt_walks(texts, kinds, n_kinds, k, pmod(xxhash64("content"), "n_parts")),
        "walks",
    )
    return (
        walks.groupBy("bucket")
        .cogroup(_find_shared_edges(walks).groupBy("bucket"))
        .applyInArrow(_compact_partial_bucket, _PIECE_SCHEMA)
    )


def _find_branching_pieces(texts: DataFrame, strands: DataFrame, k: int) -> DataFrame:
    """Find the repeated pieces in ``strands``. Only the first of identical strands is expanded; results are joined back."""
    representative = F.min(
        struct(*_KEY_COLUMNS, "start", "n_edges", "crowded", "n_parts")
    ).alias("example")
    grouped = strands.groupBy(*_STRAND_KEY_COLUMNS).agg(
        representative, (count("*") > 1).alias("copied")
    )
    distinct_strands = materialize(
        grouped.select(*_STRAND_KEY_COLUMNS, "copied", "example.*"), "kinds"
    )
    is_skewed = col("crowded")
    n_unskewed, n_skewed = distinct_strands.agg(
        count_if(~is_skewed), count_if(is_skewed)
    ).first()
    pieces = _find_pieces_by_bucket(
        texts, distinct_strands.filter(~is_skewed), n_unskewed, k
    )
    if n_skewed:
        pieces = pieces.union(
            _find_pieces_across_buckets(
                texts, distinct_strands.filter(is_skewed), n_skewed, k
            )
        )

    joined = join_null_safe(
        strands.select(*_STRAND_KEY_COLUMNS, *_KEY_COLUMNS, "start"),
        pieces.hint("shuffle_hash"),
        _STRAND_KEY_COLUMNS,
    )
    shifted = joined.withColumn(
        "cuts", transform("cuts", lambda cut: col("start") + cut)
    )
    return shifted.select(
        *_KEY_COLUMNS, (col("start") + col("step")).alias("start"), "n_edges", "cuts"
    )


def _glue(pieces: DataFrame) -> DataFrame:
    """Merge adjacent repeated pieces into paths, keeping all their cuts. Pieces from duplicate rows count once."""
    doc_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("start")
    start = col("start")
    end = col("start") + col("n_edges")
    with_path_starts = pieces.withColumn(
        "head", when(start > lag(end, default=-1).over(doc_window), start)
    )
    forward_filled = with_path_starts.select(
        *_KEY_COLUMNS,
        F.max("head").over(doc_window).alias("start"),
        end.alias("end"),
        "cuts",
    )
    paths = forward_filled.groupBy(*_KEY_COLUMNS, "start").agg(
        F.max("end").alias("end"), collect_set("cuts").alias("cuts")
    )
    return paths.select(
        *_KEY_COLUMNS,
        "start",
        (col("end") - start).alias("n_edges"),
        flatten("cuts").alias("cuts"),
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc``, ``version``, ``start`` and ``end`` for every occurrence of a repeated unitig.

    Positions are zero-based word offsets, and ``end`` is exclusive. Together the spans cover exactly the words of
    all windows that also occur at another position in any document. The document key comes from :func:`row_key`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(
        cast_to_string(text_col).alias("text"),
        *alias_columns(row_key(id_col, text_col)),
    )
    raw_strands = map_slices(
        texts,
        partial(_extract_strands, window),
        f"{_POSITION_SCHEMA}, n_edges int, minimizer long, content long",
    )
    strands = materialize(raw_strands, "strands")
    skew_threshold = max(
        _STRANDS_PER_BUCKET,
        min(
            _MAX_STRANDS_PER_MINIMIZER,
            int(_MAX_FRACTION_PER_MINIMIZER * strands.count()),
        ),
    )
    has_branches = _has_multiple_values("content")
    aggregates = {
        "branches": has_branches,
        "crowded": count("*") > skew_threshold,
        "scatter": when(has_branches, F.hash("minimizer")),
    }
    n_parts = ceil(count("*") / _STRANDS_PER_BUCKET)
    candidates = _filter_duplicate_keys(
        strands, "minimizer", **aggregates, n_parts=n_parts
    )
    pruned = candidates.withColumn("content", when(col("branches"), col("content")))
    shared_strands = materialize(pruned, "shared")
    release_scratch_tables(strands)

    pieces = shared_strands.filter("NOT branches").select(
        *_KEY_COLUMNS, "start", "n_edges", array().cast("array<int>").alias("cuts")
    )
    branching_strands = shared_strands.filter("branches")
    if not branching_strands.isEmpty():
        pieces = pieces.union(_find_branching_pieces(texts, branching_strands, window))
    sources = _join_paths(texts, _glue(pieces), col("cuts"))
    release_scratch_tables(shared_strands)

    unitigs = materialize(
        map_slices(
            sources,
            partial(_digest_unitigs, window),
            f"{_POSITION_SCHEMA}, n_edges int, digest binary",
        )
    )
    # Very few unitigs fail verification, so an anti join against the failures avoids shuffling the rest.
    false_positives = materialize(
        unitigs.groupBy("digest").count().filter("count = 1").select("digest"), "lone"
    )
    end = col("start") + col("n_edges") + window - 1
    return unitigs.join(false_positives, "digest", "left_anti").select(
        *_KEY_COLUMNS, "start", end.alias("end")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    words = split_words(texts)
    n_words = words.counts
    n_spans = list_lengths(spans)
    starts, ends = (
        words.bounds[parent_indices(n_spans)] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    size = len(words.starts) + 1
    in_span = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )

    kept_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row_idx in np.flatnonzero(n_spans):
        doc_start, doc_end = words.bounds[row_idx : row_idx + 2]
        kept_ranges = doc_start + np.flatnonzero(
            np.diff(in_span[doc_start:doc_end], prepend=True, append=True)
        ).reshape(-1, 2)
        segments = (
            words.data[
                words.starts[start] : (
                    words.starts[end] if end < doc_end else words.ends[end - 1]
                )
            ]
            for start, end in kept_ranges
        )
        kept_texts[row_idx], n_removed[row_idx] = (
            b"".join(segments).rstrip(),
            in_span[doc_start:doc_end].sum(),
        )
    return pa.array(kept_texts, pa.binary()).view(pa.string()), n_words, n_removed


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans`, adding ``kept_text``, ``n_words`` and ``n_removed``.

    Words are split on ASCII whitespace and compared without normalization. Every occurrence is removed, including
    the first. Texts with no repeats are returned unchanged; otherwise each remaining word except the last keeps its
    trailing whitespace. Null text has no words and stays null. Ids are integers and may be null or duplicated: each
    row is a separate document, so identical rows at least one window long lose all their words. Texts may be any
    length, empty input returns no rows, and existing columns with the output names are overwritten.
    """
    spans = find_repeated_spans(docs, window, id_col, text_col)
    spans_by_doc = materialize(
        spans.groupBy(*_KEY_COLUMNS).agg(
            collect_set(struct("start", "end")).alias("spans")
        ),
        "spans",
    )
    match_col = unique_column_name(docs, "found")
    joined = bloom_left_join(docs, spans_by_doc, row_key(id_col, text_col), match_col)
    inputs = [cast_to_string(text_col), col(match_col)["spans"]]
    return with_arrow_columns(
        joined, _remove_spans, inputs, "kept_text string, n_words long, n_removed long"
    ).drop(match_col)
