"""Test Parquet targets, JDBC targets on an embedded database, and keyed tables."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import desc

from reelsmith import scratch
from reelsmith.session import settings
from reelsmith.sources.jdbc import SETTINGS_PREFIX, JdbcTarget
from reelsmith.sources.keyed import KeyedTable
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.targets import TableExistsError
from tests.support import get_physical_plan, rows, table


@pytest.fixture(params=["parquet", "jdbc"])
def any_target(spark, tmp_path, request):
    if request.param == "jdbc":
        return JdbcTarget.embedded(spark)
    return ParquetTarget(spark, str(tmp_path / "odd [name] {1}"))


def test_replace_overwrites_rows_and_schema(spark, any_target):
    assert not any_target.exists("t")
    assert any_target.replace("t", spark.range(3)) == 3
    assert (
        any_target.replace(
            "t", any_target.read("t").filter("id > 0").selectExpr("string(id) AS `a.b`")
        )
        == 2
    )
    assert (any_target.read("t").columns, rows(any_target.read("t"))) == (
        ["a.b"],
        [("1",), ("2",)],
    )


@pytest.mark.parametrize("action", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, any_target, action):
    any_target.create("t", spark.range(2))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "IF(id < 7, id, raise_error('broken row')) AS id"
    )
    with pytest.raises(Exception, match="broken row"):
        getattr(any_target, action)("t", failing_df)
    assert rows(any_target.read("t")) == [(0,), (1,)]
    any_target.replace("t", spark.range(1))
    assert rows(any_target.read("t")) == [(0,)]


def test_create_raises_if_table_exists(spark, any_target):
    any_target.create("t", spark.range(0))
    with pytest.raises(TableExistsError, match="table t"):
        any_target.create("t", spark.range(1))
    assert rows(any_target.read("t")) == []


def test_append_creates_missing_table_then_adds_rows(spark, any_target):
    assert [any_target.append("t", spark.range(2)) for _ in range(2)] == [2, 2]
    assert rows(any_target.read("t")) == [(0,), (0,), (1,), (1,)]


def test_append_rejects_schema_mismatch(spark, any_target):
    any_target.create("t", spark.range(1))
    with pytest.raises(Exception, match="extra"):
        any_target.append("t", spark.range(1).selectExpr("id", "id AS extra"))
    assert rows(any_target.read("t")) == [(0,)]


def test_append_is_idempotent_per_load_id(spark, any_target):
    for load_id in ["a~1", "a~1", "1", "*/x", "1"]:
        assert any_target.append("t", spark.range(2), load_id) == 2
    any_target.append("t", spark.range(1))
    assert (any_target.read("t").count(), any_target.load_ids("t")) == (
        7,
        {"a~1", "1", "*/x"},
    )


def test_current_version_is_readable_as_plain_parquet(spark, target):
    target.replace("t", spark.range(9))
    target.replace("t", spark.range(2))
    target.append("t", spark.range(1))
    assert rows(spark.read.parquet(target.location("t")).select("id")) == [
        (0,),
        (0,),
        (1,),
    ]
    assert rows(ParquetTarget(spark, target.root).read("t")) == [(0,), (0,), (1,)]


def test_jdbc_preserves_long_text_and_stores_arrays_as_json(spark):
    text = "𠇁 é " * 30_000
    database = JdbcTarget.embedded(spark)
    films = [(1, text, ['a"b']), (None, None, None)]
    database.replace(
        "t", table(spark, "k long, text string, names array<string>", films)
    )
    assert rows(database.read("t", split_on="k")) == [
        (None, None, None),
        (1, text, '["a\\"b"]'),
    ]


def test_jdbc_task_retry_does_not_duplicate_rows(spark, monkeypatch):
    original_jdbc, modes = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        if not modes:
            original_jdbc(writer, url, name, "append", properties)
        modes.append(mode)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = JdbcTarget.embedded(spark)
    database.append("t", spark.range(3))
    assert (len(modes), rows(database.read("t"))) == (2, [(0,), (1,), (2,)])


def test_jdbc_commits_bounded_chunks_and_replays_only_missing_chunks(
    spark, monkeypatch
):
    database = JdbcTarget(spark, JdbcTarget.embedded(spark).url, chunk_rows=4)
    original_add_chunk = database._add_chunk
    chunk_sizes = []

    def fail_third_chunk(name, chunk, *args):
        chunk_sizes.append(chunk.rows.count())
        if len(chunk_sizes) == 3:
            raise OSError("connection lost")
        original_add_chunk(name, chunk, *args)

    monkeypatch.setattr(database, "_add_chunk", fail_third_chunk)
    duplicates_df = spark.range(10).selectExpr("id % 3 AS k")
    with pytest.raises(OSError, match="connection lost"):
        database.append("t", duplicates_df, "it's")
    assert (database.read("t").count(), database.load_ids("t")) == (8, set())
    assert database.append("t", duplicates_df.repartition(3), "it's") == 10
    assert (chunk_sizes, database.load_ids("t")) == ([4, 4, 2, 2], {"it's"})
    assert rows(database.count_by("t", "k", "n")) == [(0, 4), (1, 3), (2, 3)]
    assert "Aggregate" not in get_physical_plan(database.count_by("t", "k", "n"))


def test_jdbc_nulls_non_finite_values_with_warning_only_if_unsupported(spark, caplog):
    scores = table(spark, "score double", [(1.0,), (None,), (math.inf,), (math.nan,)])
    database = JdbcTarget.embedded(spark)
    database.append("t", scores)
    assert rows(database.read("t")) == [(None,), (None,), (None,), (1.0,)]
    # Dummy URL; no connection is opened.
    with JdbcTarget(spark, "jdbc:postgresql://db.example/films")._outbound(
        "t", scores
    ) as (outbound_df, _):
        assert outbound_df.dropna().filter("score > 1").count() == 1
    assert caplog.messages == [
        "the database cannot hold 2 values of t.score; they become null"
    ]


def test_jdbc_connection_is_configured_from_session_settings(spark):
    # Dummy URL and credentials; no connection is opened.
    config = {
        "url": "jdbc:postgresql://db.example/films",
        "user": "loader",
        "password": "not-a-password",
    }
    with settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in config.items()}
    ):
        database = JdbcTarget.from_settings(spark)
    assert {"url": database.url, **database.properties} == config
    with pytest.raises(ValueError, match="chunk_rows"):
        JdbcTarget(spark, database.url, chunk_rows=1_000_001)


@pytest.mark.parametrize("limits", [{}, {"min_fold_bytes": 0}, {"max_change_loads": 2}])
def test_keyed_table_keeps_latest_row_regardless_of_merge_order(spark, target, limits):
    keyed_table = KeyedTable(target, "t", ["k"], [desc("at")], **limits)
    batches = [
        [("a", 5), ("a", 1), (None, 1), ("z", 1)],
        [("a", 3), ("b", 1)],
        [(None, 2)],
        [("a", 3), ("b", 1)],
        [],
    ]
    for batch in batches:
        keyed_table.merge(table(spark, "k string, at int", batch))
    assert rows(keyed_table.read()) == [(None, 2), ("a", 5), ("b", 1), ("z", 1)]
    assert (target.version("t") > 1) == bool(limits)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    materialized_df, n_rows = scratch.materialize_with_count(spark.range(5))
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR)).as_uri()
    assert n_rows == materialized_df.count() == 5
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())


def test_released_scratch_table_is_deleted_and_session_conf_is_unchanged(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        retained, released = pool.map(
            scratch.materialize, [spark.range(5), spark.range(5).distinct()]
        )
    scratch.release_scratch_tables(released)
    assert [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in (retained, released)
    ] == [True, False]
    assert spark.conf.getAll == original_conf


def test_cluster_without_shared_storage_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.new_scratch_path(cluster_session, "step")
    with pytest.raises(RuntimeError, match="every executor"):
        JdbcTarget.embedded(cluster_session)
