"""Format tables of conversation turns as training texts with a loss mask and a list of attachments."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
)

from reelsmith.llm.batches import SLICE_SIZE, arrow_schema, record_batch, cast_to_string
from reelsmith.llm.chat_template import ChatTemplate, Transcript, parse_part

# All supported message part fields. An input table only needs the fields its parts use.
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, milliseconds: int, pages: int>"

_FORMATTED_SCHEMA = """
    conv_id long, section long, chunk int, n_turns long, text string,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, uri: string, start: long, n_tokens: long>>, n_media_tokens long
"""
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_ROWS_PER_BATCH = 256
_DIGEST_ROW_BYTES = 160

_Rows = Iterator[dict[str, Any]]
_SizedRows = Iterator[tuple[int, tuple]]


def text_parts(text_col: str) -> Column:
    """Wrap a plain text column in an array containing a single text part."""
    return array(
        struct(
            lit("text").alias("type"),
            make_valid_utf8(cast_to_string(text_col)).alias("text"),
        )
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> _Rows:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(
    sized_rows: _SizedRows, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for size, row in sized_rows:
        buffer.append(row)
        buffer_size += size
        if buffer_size >= SLICE_SIZE:
            yield record_batch(list(zip(*buffer)), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield record_batch(list(zip(*buffer)), schema)


def _map_partition_rows(
    df: DataFrame, transform: Callable[[_Rows], _SizedRows], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which must yield ``(size, row)`` tuples."""
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: _iter_batches(transform(_iter_rows(batches)), schema), ddl
    )


def _chunks(
    turns: _Rows, template: ChatTemplate, chunk_chars: int
) -> Iterator[Transcript]:
    transcript = Transcript(template)
    for turn in turns:
        if transcript.n_turns and transcript.n_chars >= chunk_chars:
            yield transcript
            transcript = Transcript(template)
        transcript.add_turn(
            turn["role"], [parse_part(part) for part in turn["parts"] or () if part]
        )
    yield transcript


def _format_partition(
    template: ChatTemplate, chunk_chars: int, turns: _Rows
) -> _SizedRows:
    for key, section_rows in groupby(turns, itemgetter("conv_id", "section")):
        for chunk_index, chunk in enumerate(
            _chunks(section_rows, template, chunk_chars)
        ):
            n_media_tokens = sum(
                attachment["n_tokens"] for attachment in chunk.attachments
            )
            content = (
                chunk.n_turns,
                chunk.text,
                chunk.loss_spans,
                chunk.attachments,
                n_media_tokens,
            )
            yield chunk.n_chars, (*key, chunk_index, *content)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    section_turns: int = 128,
    chunk_chars: int = 1 << 20,
) -> DataFrame:
    """Render conversation turns as training texts using a chat template.

    ``turns`` has integer ``conv_id`` and ``turn`` columns, ``role``, and ``parts`` (an array of :data:`PART_SCHEMA`).
    Each output row has the ``text``, ``loss_spans`` covering the assistant's text, and ``attachments`` with each
    placeholder's offset, URI and expanded token count.

    A conversation usually produces one row. Very large ones are never collected whole: turns are partitioned by
    ``section``, a range of ``section_turns`` turn numbers, and a new ``chunk`` starts once the text reaches
    ``chunk_chars`` characters. Turns are never split or dropped, regardless of length.

    Turns are sorted by turn number, then by role and parts. Null turn numbers go last, in a null section, and
    duplicate rows are kept. A null role, text or parts array is treated as empty, null parts are skipped, and null
    ids form one conversation. Empty input returns no rows, and other columns are ignored.
    """
    turn = col("turn").cast("long")
    keyed_turns = turns.select(
        col("conv_id").cast("long"),
        call_function("div", turn, lit(section_turns)).alias("section"),
        turn,
        coalesce(make_valid_utf8(cast_to_string("role")), lit("")).alias("role"),
        "parts",
    )
    sort_cols = "conv_id", "section", "turn", "role", "parts"
    sorted_turns = keyed_turns.repartition("conv_id", "section").sortWithinPartitions(
        *sort_cols
    )
    return _map_partition_rows(
        sorted_turns,
        partial(_format_partition, template, chunk_chars),
        _FORMATTED_SCHEMA,
    )


def _digest_partition(template: ChatTemplate, chunks: _Rows) -> _SizedRows:
    for conv_id, conv_chunks in groupby(chunks, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for chunk in conv_chunks:
            n_chars += len(chunk["text"])
            for role, text in template.read_turns(chunk["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in chunk["loss_spans"]:
                loss_text = template.unescape(
                    chunk["text"][span["start"] : span["end"]]
                )
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield _DIGEST_ROW_BYTES, (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )


def digest_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute checksums from the formatted texts and loss masks alone, for reconciliation with the source.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each role and text, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss spans), and ``formatted_chars``.
    Hashing is sequential, so a conversation's chunks are streamed through a single task in small batches.
    """
    chunks = formatted.select(
        "conv_id", "section", "chunk", "text", "loss_spans"
    ).repartition("conv_id")
    sorted_chunks = chunks.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "chunk"
    )
    return _map_partition_rows(
        sorted_chunks, partial(_digest_partition, template), _DIGEST_SCHEMA
    )
