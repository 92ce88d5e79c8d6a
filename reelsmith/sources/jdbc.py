"""Parallel reads and writes of SQL database tables over JDBC.

Spark commits each partition separately, so a failed job leaves a partial write and a retried task can
insert duplicates. Rows are therefore written to a staging table and only published to the target table
once the row count is verified. Appends do this in chunks, with one transaction per chunk.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, to_json, when
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from reelsmith.functions.basics import named
from reelsmith.functions.casts import is_finite
from reelsmith.operators.chunks import Chunk, iter_chunks
from reelsmith.operators.ordering import with_row_index
from reelsmith.scratch import materialize_with_count, release_scratch_tables
from reelsmith.sources.targets import Target

logger = logging.getLogger(__name__)

# Prefix of the Spark config keys for the database connection: ``url``, ``user``, ``password`` and so on.
SETTINGS_PREFIX = "spark.reelsmith.jdbc."

MAX_CHUNK_ROWS = 1_000_000

# Control table that tracks the committed chunks of each append that has a load ID.
LEDGER_TABLE = "reelsmith_loads"
_LEDGER_COLUMNS = """
    table_name VARCHAR(128) NOT NULL, load_id VARCHAR(255) NOT NULL, rows_to DECIMAL(19) NOT NULL,
    n_rows DECIMAL(19) NOT NULL, PRIMARY KEY (table_name, load_id, rows_to)
"""

# Databases whose floating-point columns support NaN and infinity, which standard SQL does not.
_NON_FINITE_URL_PREFIXES = (
    "jdbc:postgresql:",
    "jdbc:h2:",
    "jdbc:duckdb:",
    "jdbc:snowflake:",
    "jdbc:databricks:",
)

_ROWS_PER_STATEMENT = 10_000
_MAX_WRITE_ATTEMPTS = 3
_LOAD_POSITION_COLUMN = "_place_in_load"


def get_connection_settings(spark: SparkSession) -> tuple[str | None, dict[str, str]]:
    """Return the JDBC URL, if set, and the other connection properties under :data:`SETTINGS_PREFIX`."""
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    return settings.pop("url", None), settings


def _as_json_if_nested(field: StructField) -> Column:
    is_nested = isinstance(
        field.dataType, ArrayType | MapType | StructType | VariantType
    )
    return (
        to_json(named(field.name)).alias(field.name) if is_nested else named(field.name)
    )


def _prepare_statement(connection: Any, statement: str, *parameters: str) -> Any:
    prepared = connection.prepareStatement(statement)
    for index, parameter in enumerate(parameters, start=1):
        prepared.setString(index, parameter)
    return prepared


class JdbcTarget(Target):
    """A target backed by the database at ``url``. ``properties`` holds credentials and any Spark JDBC options.

    ``chunk_rows`` limits the rows per commit, and ``max_connections`` limits concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        chunk_rows: int = MAX_CHUNK_ROWS,
        max_connections: int = 16,
    ):
        if not 0 < chunk_rows <= MAX_CHUNK_ROWS:
            raise ValueError(f"chunk_rows must lie between 1 and {MAX_CHUNK_ROWS}")
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.chunk_rows = chunk_rows
        self.max_connections = max_connections
        self._spark_jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcTarget:
        """Create a target from the Spark config, falling back to an empty :meth:`embedded` database."""
        url, properties = get_connection_settings(spark)
        return cls(spark, url, properties) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcTarget:
        """Create an in-memory Derby database for test runs. It has no server, so only this process can access it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(
            spark,
            f"jdbc:derby:memory:reelsmith-{uuid4().hex};create=true",
            max_connections=2,
        )

    def _options(self, table: str) -> Any:
        settings = self.spark._jvm.PythonUtils.toScalaMap(self.properties)
        return self._spark_jdbc.JdbcOptionsInWrite(self.url, table, settings)

    def _connect(self, table: str) -> closing:
        """Open a connection using Spark's JDBC connection factory."""
        return closing(
            self._dialect.createConnectionFactory(self._options(table)).apply(-1)
        )

    @contextmanager
    def _transaction(self, table: str) -> Iterator[Any]:
        """Yield a connection, committing on success and rolling back on failure."""
        with self._connect(table) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _execute(self, table: str, *statements: str | tuple) -> None:
        """Run statements in one transaction. A tuple is a statement followed by its parameters."""
        with self._transaction(table) as connection:
            for statement in statements:
                _prepare_statement(
                    connection,
                    *(statement if isinstance(statement, tuple) else [statement]),
                ).executeUpdate()

    def _select(self, query: str, *parameters: str) -> list[list[str | None]]:
        with self._transaction(LEDGER_TABLE) as connection:
            result_set = _prepare_statement(
                connection, query, *parameters
            ).executeQuery()
            rows = []
            column_indices = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append([result_set.getString(index) for index in column_indices])
            return rows

    def _numbers(self, query: str, *parameters: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with 0 for null."""
        return [int(value or 0) for value in self._select(query, *parameters)[0]]

    def exists(self, table: str) -> bool:
        with self._connect(table) as connection:
            return self._spark_jdbc.JdbcUtils.tableExists(
                connection, self._options(table)
            )

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read the table, in parallel if ``split_on`` names an integer partition column."""
        if split_on is None:
            return self.spark.read.jdbc(self.url, table, properties=self.properties)
        col = self._dialect.quoteIdentifier(split_on)
        low, high = self._numbers(f"SELECT MIN({col}), MAX({col}) FROM {table}")
        return self.spark.read.jdbc(
            self.url,
            table,
            split_on,
            low,
            high,
            self.max_connections,
            None,
            self.properties,
        )

    def count_by(self, table: str, key: str, count_col: str) -> DataFrame:
        """Count rows per integer ``key`` as ``count_col``. The aggregation is pushed down to the database."""
        col, alias = map(self._dialect.quoteIdentifier, (key, count_col))
        counts = self.read(
            f"(SELECT {col}, COUNT(*) AS {alias} FROM {table} GROUP BY {col}) counts",
            split_on=key,
        )
        return counts.withColumn(count_col, named(count_col).cast("long"))

    def load_ids(self, table: str) -> set[str]:
        if not (self.exists(table) and self.exists(LEDGER_TABLE)):
            return set()
        completed = self._select(
            f"SELECT load_id FROM {LEDGER_TABLE} WHERE table_name = ? AND rows_to = n_rows",
            table,
        )
        return {load_id for load_id, in completed}

    @contextmanager
    def _outbound(self, table: str, df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Convert ``df`` to values the database supports and yield it with its row count.

        The result is materialized first so that the connection limit does not throttle upstream computation.
        """
        float_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, DoubleType | FloatType)
        ]
        finite_only = (
            {}
            if self.url.startswith(_NON_FINITE_URL_PREFIXES)
            else {col: named(col) for col in float_cols}
        )
        metrics = Observation()
        if finite_only:
            df = df.observe(
                metrics,
                *(
                    count_if(~is_finite(value)).alias(col)
                    for col, value in finite_only.items()
                ),
            )
            df = df.withColumns(
                {
                    col: when(is_finite(value), value)
                    for col, value in finite_only.items()
                }
            )
        output_df, n_rows = materialize_with_count(
            df.select(*map(_as_json_if_nested, df.schema)), "outbound"
        )
        for col, n_nulled in metrics.get.items() if finite_only and n_rows else ():
            if n_nulled:
                logger.warning(
                    "the database cannot hold %d values of %s.%s; they become null",
                    n_nulled,
                    table,
                    col,
                )
        try:
            yield output_df, n_rows
        finally:
            release_scratch_tables(output_df)

    def _chunks(self, df: DataFrame, start: int, n_rows: int) -> Iterable[Chunk]:
        """Split the rows from offset ``start`` into chunks, in an order that is deterministic across retries."""
        if not start and n_rows <= self.chunk_rows:
            return [Chunk(df, 0, n_rows)]
        indexed = with_row_index(
            df, list(map(named, df.columns)), _LOAD_POSITION_COLUMN
        )
        return iter_chunks(
            indexed, _LOAD_POSITION_COLUMN, start, n_rows, self.chunk_rows
        )

    @contextmanager
    def _temporary_table(self) -> Iterator[str]:
        name = f"staging_{uuid4().hex[:16]}"
        try:
            yield name
        finally:
            if self.exists(name):
                self._execute(name, f"DROP TABLE {name}")

    def _add_chunk(self, table: str, chunk: Chunk, *extra_statements: tuple) -> None:
        """Stage a chunk, retrying on a row count mismatch, then publish it to ``table``.

        ``extra_statements`` run in the same transaction as the publish step.
        """
        writer = chunk.rows.write.options(
            batchsize=_ROWS_PER_STATEMENT, numPartitions=self.max_connections
        )
        cols = ", ".join(map(self._dialect.quoteIdentifier, chunk.rows.columns))
        n_rows = chunk.stop - chunk.start
        with self._temporary_table() as staging_table:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                writer.jdbc(self.url, staging_table, "overwrite", self.properties)
                if self._numbers(f"SELECT COUNT(*) FROM {staging_table}") == [n_rows]:
                    break
            else:
                raise RuntimeError(
                    f"the database did not receive exactly the {n_rows} rows that were sent"
                )
            insert_sql = (
                f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}"
            )
            publish_sql = (
                insert_sql
                if self.exists(table)
                else self._rename_statement(staging_table, table)
            )
            self._execute(table, publish_sql, *extra_statements)

    def _rename_statement(self, table: str, new_name: str) -> str:
        with self._connect(table) as connection:
            metadata = connection.getMetaData()
            stores_upper = metadata.storesUpperCaseIdentifiers()
            stores_lower = metadata.storesLowerCaseIdentifiers()
        # The dialect quotes these names, so match the case the database uses for unquoted identifiers.
        names = (
            name.upper() if stores_upper else name.lower() if stores_lower else name
            for name in (table, new_name)
        )
        identifier = self.spark._jvm.org.apache.spark.sql.connector.catalog.Identifier
        empty_namespace = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.java.lang.String, 0
        )
        return self._dialect.renameTable(
            *(identifier.of(empty_namespace, name) for name in names)
        )

    def replace(self, table: str, df: DataFrame) -> int:
        with self._temporary_table() as new_table, self._outbound(table, df) as (
            output_df,
            n_rows,
        ):
            for chunk in self._chunks(output_df, 0, n_rows):
                self._add_chunk(new_table, chunk)
            drop_statements = [f"DROP TABLE {table}"] if self.exists(table) else []
            self._execute(
                table, *drop_statements, self._rename_statement(new_table, table)
            )
        return n_rows

    def _progress(self, table: str, load_id: str) -> tuple[int, bool]:
        """Return a load's committed row count and whether the load is complete."""
        if not self.exists(LEDGER_TABLE):
            self._execute(
                LEDGER_TABLE, f"CREATE TABLE {LEDGER_TABLE} ({_LEDGER_COLUMNS})"
            )
        query = f"SELECT COUNT(*), MAX(rows_to), MAX(n_rows) FROM {LEDGER_TABLE} WHERE table_name = ? AND load_id = ?"
        n_chunks, n_committed, n_rows = self._numbers(query, table, load_id)
        return n_committed, n_chunks > 0 and n_committed == n_rows

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> int:
        """See :meth:`Target.append`. Committed chunks survive a failure; retry with the same ``load_id`` to resume."""
        if not self.exists(table) and self.exists(LEDGER_TABLE):
            self._execute(
                LEDGER_TABLE,
                (f"DELETE FROM {LEDGER_TABLE} WHERE table_name = ?", table),
            )
        n_committed, is_complete = (
            (0, False) if load_id is None else self._progress(table, load_id)
        )
        if is_complete:
            return n_committed
        with self._outbound(table, df) as (output_df, n_rows):
            for chunk in self._chunks(output_df, n_committed, n_rows):
                ledger_insert = (
                    f"INSERT INTO {LEDGER_TABLE} VALUES (?, ?, {chunk.stop}, {n_rows})",
                    table,
                    load_id,
                )
                self._add_chunk(
                    table, chunk, *([] if load_id is None else [ledger_insert])
                )
        return n_rows
