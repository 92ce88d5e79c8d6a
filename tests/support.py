"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelsmith.sources.tables import SCHEMAS, parse_infobox_records, table_path

_ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "timestamp_ntz": "timestamp[us]",
}


def _to_arrow_table(rows: Iterable[dict | Sequence], schema: pa.Schema) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all source tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (col, _ARROW_TYPES[dtype])
                for col, dtype in map(str.split, ddl.split(", "))
            ]
        )
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def table(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a source table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def records(spark: SparkSession, infoboxes: Iterable[dict | str]) -> DataFrame:
    """Create a DataFrame of parsed infobox records with zero-based positions. Strings are treated as raw JSON."""
    json_strings = (
        infobox if isinstance(infobox, str) else json.dumps(infobox)
        for infobox in infoboxes
    )
    return parse_infobox_records(table(spark, "infoboxes", enumerate(json_strings)))


def evaluate(
    spark: SparkSession, column_fn, inputs: Iterable, dtype: str = "string"
) -> list:
    """Apply a column function to each input and return the results in input order."""
    result_df = table(spark, f"place int, value {dtype}", enumerate(inputs)).select(
        "place", column_fn(F.col("value"))
    )
    return [
        result for _, result in sorted(result_df.collect(), key=lambda row: row.place)
    ]


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], label: str = "result"
) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within floating-point tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{label}: got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{label}: got {len(actual)} rows, wanted {len(expected)}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create(name)
        result = conn.execute(statement)
        return [col[0] for col in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert df.columns == columns, f"got {df.columns}, wanted {columns}"
    assert_rows(df, expected, data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
