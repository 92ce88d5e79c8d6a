"""Source table schemas, and readers that load the tables from a directory of Parquet datasets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelsmith.operators.records import parse_records
from reelsmith.scratch import resolve_hadoop_path

# The fields of the metadata export, in its usual order.
METADATA_FIELDS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)

# Column names and types of the ratings table, and the corresponding CSV header names.
RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
RATING_HEADER = ("userId", "movieId", "rating", "timestamp")

_METADATA_COLUMNS = ", ".join(
    f"{field} {'bigint' if field == 'id' else 'string'}" for field in METADATA_FIELDS
)

SCHEMAS = {
    "infoboxes": "record_pos bigint, infobox string",
    "film_metadata": f"row_pos bigint, {_METADATA_COLUMNS}",
    "ratings": ", ".join(f"{col} {dtype}" for col, dtype in RATING_TYPES.items()),
    "metadata_updates": f"row_pos bigint, exported_at timestamp_ntz, {_METADATA_COLUMNS}",
    "infobox_files": "file_id bigint, file_text string",
    "metadata_files": "file_id bigint, file_text string",
    "rating_lines": "file_id bigint, line_no bigint, line_text string",
}

_BYTES_PER_ROW_GROUP = 128 << 20
_MIN_BYTES_PER_TASK = 256 << 10


class Sources(NamedTuple):
    """Inputs to a load: infobox records, raw metadata and ratings (omitted for catalog-only loads)."""

    records: DataFrame
    metadata: DataFrame
    ratings: DataFrame | None = None


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in :data:`SCHEMAS`. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source ``path`` has too few splits to use the cluster. Large tables are unaffected."""
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    summary = file_system.getContentSummary(hadoop_path)
    n_splits = max(summary.getFileCount(), summary.getLength() // _BYTES_PER_ROW_GROUP)
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        summary.getLength() // _MIN_BYTES_PER_TASK,
    )
    return df.repartition(n_tasks, df[0]) if n_tasks >= 2 * n_splits > 0 else df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small. Use for long text that costs far more to parse than to shuffle."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def parse_infobox_records(infoboxes: DataFrame) -> DataFrame:
    """Parse a batch or streaming DataFrame of infoboxes into ``record_pos`` and ``record``."""
    return parse_records(infoboxes, "infobox").drop("infobox")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``infoboxes`` table and parse it with :func:`parse_infobox_records`."""
    return parse_infobox_records(read_for_parsing(spark, data_dir, "infoboxes"))


def read_film_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the infobox records and the raw metadata."""
    return read_records(spark, data_dir), read_table(spark, data_dir, "film_metadata")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(
        *read_film_sources(spark, data_dir), read_table(spark, data_dir, "ratings")
    )
