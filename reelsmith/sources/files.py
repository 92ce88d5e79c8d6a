"""Fail-fast readers for source files. Use ``delivery`` to quarantine malformed input instead.

JSON arrays and multi-line CSV files are not splittable, so their read parallelism depends on the number
of files. JSON Lines and single-line CSV files, such as the ratings, are splittable at any size.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelsmith.functions.basics import named
from reelsmith.functions.casts import cast_strict, null_if_missing
from reelsmith.functions.csv_text import (
    BETWEEN_RECORDS,
    QUOTING_STATES,
    quote_state_transitions,
)
from reelsmith.functions.json_text import split_json_array
from reelsmith.operators.chunks import StorageLayout, register_layout
from reelsmith.operators.columns import require_columns
from reelsmith.operators.ordering import with_exclusive_prefix_sums
from reelsmith.operators.records import RECORD_COL, parse_records
from reelsmith.scratch import escape_glob_path, materialize
from reelsmith.sources.delivery import Delivery
from reelsmith.sources.tables import (
    METADATA_FIELDS,
    RATING_HEADER,
    RATING_TYPES,
    Sources,
)

# Quotes are escaped by doubling, and every file's header is checked against the expected one.
CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}

RATING_FILE_SCHEMA = dict(zip(RATING_HEADER, RATING_TYPES.values(), strict=True))

_JSON_LINES_NAME = re.compile(r"\.(jsonl|ndjson)(\.\w+)?$")


def scan_file_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its path as ``file_id`` and its contents as ``file_text``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_id", "value AS file_text"
    )


def _add_row_positions(
    source_df: DataFrame, columns: Sequence[Column], position_col: str, per_file: bool
) -> DataFrame:
    """Select a zero-based ``position_col`` and ``columns`` from a file scan, numbering rows in file path order.

    With ``per_file``, positions restart in each file and ``file_id`` is included as the first column.
    Large files are read in splits, so each split is offset by the row count of the preceding splits.
    """
    split_keys = ["file_id", "split_start"]
    split_cols = [
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]
    # Generated IDs depend on how splits are packed into tasks, so materialize them before use.
    row_id = monotonically_increasing_id().alias("serial")
    materialized = materialize(
        source_df.select(*split_cols, row_id, *columns), "numbered", dense=True
    )
    rows = materialized.withColumn("part_file", F.col("_metadata.file_name"))
    sizes = rows.groupBy(*split_keys, "part_file").agg(
        F.min("serial").alias("first_serial"), count("*").alias("n_rows")
    )
    group_keys = ["file_id"] if per_file else []
    starts = with_exclusive_prefix_sums(
        sizes,
        [*split_keys, "first_serial"],
        {"rows_before": F.col("n_rows")},
        group_keys,
    )
    starts = materialize(starts, "splits")
    offset = F.col("serial") - F.col("first_serial")
    # Broadcast explicitly: there is one row per split, but Spark overestimates the size and would shuffle the source.
    joined = (
        rows.drop(*split_keys)
        .join(broadcast(starts), "part_file")
        .filter(offset.between(0, F.col("n_rows") - 1))
    )
    position = (F.col("rows_before") + offset).alias(position_col)
    indexed = joined.select(
        *group_keys, position, *map(named, materialized.columns[-len(columns) :])
    )
    return (
        indexed
        if per_file
        else register_layout(indexed, StorageLayout(rows.drop(*split_keys), starts))
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line, with the file path as ``file_id``, a one-based ``line_no`` and ``line_text``."""
    lines = _add_row_positions(
        spark.read.text(path),
        [F.col("value").alias("line_text")],
        "line_no",
        per_file=True,
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def _require_non_empty_files(spark: SparkSession, path: str) -> int:
    """Return the file count, or raise on a zero-byte file. Spark skips those, which would hide a failed transfer."""
    files = spark.read.format("binaryFile").load(path)
    n_files = len(files.inputFiles())
    if files.count() < n_files:
        raise ValueError(f"there is an empty file in {path}")
    return n_files


def _raise_if_null(parsed: Column, message: str) -> Column:
    return coalesce(parsed, raise_error(concat(lit(f"{message}: "), "file_id")))


def scan_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ``record_pos`` and ``record`` from files that each contain one JSON array of objects.

    ``record_pos`` orders the records by file path and then by array index. If there are too few files
    to use the whole cluster, the records are repartitioned before parsing.
    """
    files = scan_file_texts(spark, path)
    n_files = _require_non_empty_files(spark, path)
    elements = _raise_if_null(
        split_json_array(F.col("file_text")), "not a well-formed JSON array"
    )
    objects = files.select(
        "file_id", posexplode(elements).alias("item_no", "text")
    ).dropna(subset="text")
    if n_files < spark.sparkContext.defaultParallelism:
        objects = objects.repartition("file_id", "item_no")
    return parse_records(objects, "text").select(
        struct("file_id", "item_no").alias("record_pos"), RECORD_COL
    )


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_json_records`, but for files with one JSON object per line."""
    lines = scan_lines(spark, path).filter(trim("line_text") != "")
    return parse_records(lines, "line_text").select(
        struct("file_id", "line_no").alias("record_pos"),
        _raise_if_null(F.col(RECORD_COL), "a line is not a JSON object").alias(
            RECORD_COL
        ),
    )


def cast_to_schema(raw_df: DataFrame, schema: Mapping[str, str]) -> list[Column]:
    """Return expressions that strictly cast string columns to the types in ``schema``, matching by name."""
    require_columns(raw_df, schema, "the CSV header")
    return [
        cast_strict(named(col), dtype, col).alias(col) for col, dtype in schema.items()
    ]


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group CSV files by header line. Raise if a file is empty or has an unterminated quoted field.

    Spark's reader would merge subsequent records into such a field. Each file split is reduced independently
    to a mapping from initial to final quote state, and only these summaries are collected to the driver.
    """
    raw_df = spark.read.text(path)
    line = F.col("value")
    lines = raw_df.selectExpr(
        "_metadata.*", "monotonically_increasing_id() AS serial", "value"
    ).filter("value != ''")
    step = when(
        line.contains('"'), struct("serial", quote_state_transitions(line).alias("to"))
    )
    transitions = aggregate(
        sort_array(collect_list(step)),
        lit(list(QUOTING_STATES)).cast("array<int>"),
        _apply_transition,
    )
    splits = (
        lines.groupBy("file_path", "file_block_start")
        .agg(min_by(line, "serial"), transitions)
        .collect()
    )

    headers = {}
    states = defaultdict(lambda: BETWEEN_RECORDS)
    for file, _, first_line, end_states in sorted(splits):
        headers.setdefault(file, first_line)
        states[file] = end_states[states[file]]
    if len(headers) < len(raw_df.inputFiles()) or not headers:
        raise ValueError(f"there is an empty file, or none, in {path}")
    files_by_header = defaultdict(list)
    for file, header in headers.items():
        if states[file] != BETWEEN_RECORDS:
            raise ValueError(f"a quoted field is not closed properly: {file}")
        files_by_header[header].append(escape_glob_path(unquote(file)))
    return files_by_header


def _apply_transition(states: Column, step: Column) -> Column:
    return transform(states, lambda state: step["to"][state])


def _build_string_schema(header: str) -> StructType:
    """Build an all-string schema from a header line. Empty and duplicate names get a column index suffix."""
    names = {}
    for index, name in enumerate(next(csv.reader([header]))):
        unique_name = name if name and name.lower() not in names else f"{name}_c{index}"
        names[unique_name.lower()] = unique_name
    return StructType([StructField(name, StringType()) for name in names.values()])


def _scan_single_line_csv(spark: SparkSession, path: str) -> DataFrame:
    _require_non_empty_files(spark, path)
    return spark.read.options(**CSV_OPTIONS).csv(path, mode="FAILFAST")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with headers. Missing-value markers such as ``NA`` become null, and an empty file fails the job.

    Without ``schema``, all columns are strings and each file is read using its own header, which must include
    the ``required`` columns. Quoted fields may span lines but must be closed, and short records are padded.
    With a ``schema`` of column types, all files share one header, each line is a record, and any record that
    does not match the schema fails the job.
    """
    if schema is not None:
        raw_df = _scan_single_line_csv(spark, path)
        return raw_df.select(*cast_to_schema(raw_df, schema))
    files_by_header = _group_files_by_header(spark, path)
    dfs = []
    for header, files in files_by_header.items():
        reader = spark.read.schema(_build_string_schema(header)).options(**CSV_OPTIONS)
        dfs.append(
            reader.csv(
                files if len(files_by_header) > 1 else path,
                multiLine=True,
                enforceSchema=True,
            )
        )
        require_columns(dfs[-1], required, files[0])
    raw_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    return raw_df.select(
        *(null_if_missing(named(col)).alias(col) for col in raw_df.columns)
    )


def scan_infoboxes(spark: SparkSession, path: str) -> DataFrame:
    """Read infobox records as JSON Lines if all files have a JSON Lines extension, otherwise as JSON arrays."""
    files = spark.read.text(path).inputFiles()
    is_json_lines = files and all(_JSON_LINES_NAME.search(file) for file in files)
    return (scan_json_lines if is_json_lines else scan_json_records)(spark, path)


def scan_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata fields as strings. Extra columns are ignored; missing columns raise an error."""
    return scan_csv(spark, path, required=METADATA_FIELDS).select(*METADATA_FIELDS)


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ratings, casting and renaming columns to match the ratings table."""
    return scan_csv(spark, path, RATING_FILE_SCHEMA).toDF(*RATING_TYPES)


def scan_numbered_ratings(
    spark: SparkSession, path: str, position_col: str
) -> DataFrame:
    """Like :func:`scan_ratings`, but read eagerly and prepend a zero-based ``position_col`` in file order."""
    raw_df = _scan_single_line_csv(spark, path)
    typed_cols = zip(
        cast_to_schema(raw_df, RATING_FILE_SCHEMA), RATING_TYPES, strict=True
    )
    return _add_row_positions(
        raw_df,
        [column.alias(name) for column, name in typed_cols],
        position_col,
        per_file=False,
    )


def load_sources(
    spark: SparkSession, infobox_path: str, metadata_path: str, ratings_path: str
) -> Sources:
    """Read the infoboxes, metadata and ratings. Each path may be a file, a directory or a glob."""
    return Sources(
        scan_infoboxes(spark, infobox_path),
        scan_metadata(spark, metadata_path),
        scan_ratings(spark, ratings_path),
    )


def load_delivery(
    spark: SparkSession, infobox_path: str, metadata_path: str, ratings_path: str
) -> Delivery:
    """Read the three sources as raw text, for jobs that quarantine malformed files and lines."""
    return Delivery(
        scan_file_texts(spark, infobox_path),
        scan_file_texts(spark, metadata_path),
        scan_lines(spark, ratings_path),
    )
