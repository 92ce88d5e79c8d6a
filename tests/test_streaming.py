"""Test streaming jobs across stops, restarts and replayed batches. All rows are synthetic."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from reelsmith import cli
from reelsmith.plans import upserts
from reelsmith.plans.loads import REJECTED_RATING_LINES, LoadError
from reelsmith.sources.jdbc import JdbcTarget
from reelsmith.sources.parquet import ParquetTarget
from reelsmith.sources.tables import RATING_TYPES, SCHEMAS
from reelsmith.streaming import films, ratings
from reelsmith.streaming.incremental import load_rating_chunks
from reelsmith.streaming.runner import StreamOptions
from tests.support import rows, table

SECONDS_PER_DAY = 86_400


class CrashingTarget(ParquetTarget):
    """Target that fails right after a write, before the stream commits the batch to its checkpoint."""

    def append(self, table, df, load_id=None):
        super().append(table, df, load_id)
        raise OSError("connection lost")


@pytest.fixture
def feed(spark, tmp_path, target):
    """Yield a helper that runs ``job`` on one batch, injects a failure on a second, and restarts the job."""

    def run(source: str, first_batch: list, second_batch: list, job) -> None:
        input_dir = str(tmp_path / "inbox")
        options = StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)

        def run_job(sink: ParquetTarget) -> None:
            job(
                spark.readStream.schema(SCHEMAS[source]).parquet(input_dir),
                sink,
                options,
            ).awaitTermination()

        table(spark, source, first_batch).write.parquet(input_dir)
        run_job(target)
        table(spark, source, second_batch).write.parquet(input_dir, mode="append")
        with pytest.raises(StreamingQueryException, match="connection lost"):
            run_job(CrashingTarget(spark, target.root))
        run_job(target)

    original_conf = spark.conf.getAll
    yield run
    assert spark.conf.getAll == original_conf


def test_rating_counts_match_catalog_and_count_each_batch_once(spark, feed, target):
    catalog = table(spark, "kaggle_id long", [(1,), (1,), (2,), (None,)])
    feed(
        "ratings",
        [(7, 1, 0.5, 1), (7, 1, 0.5, 1), (None, 1, 0.5, 1), (7, 9, 5.0, 1)],
        [(8, 1, 0.5, None), (8, 1, 5.0, 1), (8, 2, 7.0, 1)],
        lambda stream, sink, options: ratings.count_catalog_ratings(
            stream, catalog, sink, options
        ),
    )
    counts = ratings.rating_counts_table(target).read()
    assert rows(counts.select("kaggle_id", "rating_0_5", "rating_5_0")) == [
        (1, 3, 1),
        (2, 0, 0),
    ]


def test_late_ratings_are_aggregated_by_event_date(feed, target):
    feed(
        "ratings",
        [
            (1, 1, 4.0, SECONDS_PER_DAY - 1),
            (1, 1, 2.0, 9000 * SECONDS_PER_DAY),
            (1, 1, 2.0, 0),
        ],
        [(1, 1, 1.0, 5), (None, 1, 5.0, 6), (1, 1, 7.0, SECONDS_PER_DAY)],
        ratings.monitor_daily_ratings,
    )
    assert rows(ratings.daily_ratings_table(target).read()) == [
        (date(1970, 1, 1), 3, 1, 2.5),
        (date(1970, 1, 2), 1, 1, None),
        (date(1994, 8, 23), 1, 0, 2.0),
    ]


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, target):
    input_dir = str(tmp_path / "inbox")
    table(spark, "ratings", []).write.parquet(input_dir)
    stream = spark.readStream.schema(SCHEMAS["ratings"]).parquet(input_dir)
    query = ratings.monitor_daily_ratings(
        stream, target, StreamOptions(str(tmp_path / "checkpoint"), "0.1 seconds", 1)
    )
    try:
        for n_rows in (1, 2):
            table(spark, "ratings", [(1, 1, 4.0, 1)]).write.parquet(
                input_dir, mode="append"
            )
            query.processAllAvailable()
            assert ratings.daily_ratings_table(target).read().first().n_rows == n_rows
    finally:
        query.stop()


def test_ratings_are_deduplicated_across_restarts(feed, target):
    feed(
        "rating_lines",
        [(1, 1, "1,2,4,5"), (1, 2, "1,2,4,5"), (1, 3, ",,,"), (1, 4, "bad")],
        [
            (2, 1, '"1",2,4.0,5'),
            (2, 2, "NA,,,"),
            (2, 3, "1,2,4,6"),
            (2, 4, "bad"),
            (2, 5, ""),
        ],
        ratings.append_distinct_ratings,
    )
    assert rows(target.read(ratings.DISTINCT_RATINGS)) == [
        (None, None, None, None),
        (1, 2, 4.0, 5),
        (1, 2, 4.0, 6),
    ]
    assert rows(target.read(REJECTED_RATING_LINES).drop("reason")) == [
        (1, 4, "bad"),
        (2, 4, "bad"),
    ]


def test_earliest_record_is_kept_regardless_of_arrival_order(feed, target):
    def make_page(link, title):
        return json.dumps({"Director": "Ana Bel", "imdb_link": link, "title": title})

    feed(
        "infoboxes",
        [
            (5, make_page("tt0000001", "later")),
            (6, make_page("tt0000002", "first")),
            (7, make_page(None, "no id")),
            (8, "not JSON"),
        ],
        [
            (1, make_page("tt0000001", "earlier")),
            (9, make_page("tt0000002", "second")),
            (2, make_page("tt1", "short id")),
        ],
        films.maintain_film_records,
    )
    stored = films.film_records_table(target).read().select("imdb_id", "title")
    assert rows(stored) == [
        (None, "short id"),
        ("tt0000001", "earlier"),
        ("tt0000002", "first"),
    ]


def test_stale_export_does_not_overwrite_newer_rows_or_tombstones(feed, target):
    def make_update(row_pos, film_id, day, adult="False"):
        return {
            "row_pos": row_pos,
            "id": film_id,
            "exported_at": day and datetime(2020, 1, day),
            "adult": adult,
        }

    feed(
        "metadata_updates",
        [
            make_update(1, 1, 9),
            make_update(2, 2, 9, "True"),
            make_update(3, 3, None),
            make_update(4, 4, 1, "True"),
            make_update(5, None, 9),
        ],
        [
            make_update(6, 1, 2),
            make_update(7, 2, 2),
            make_update(8, 3, None),
            make_update(9, 4, 2),
        ],
        films.maintain_metadata,
    )
    current = upserts.drop_tombstones(upserts.metadata_table(target).read())
    assert rows(current.select("id", "row_pos")) == [(1, 1), (3, 8), (4, 9)]


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes a ratings CSV to ``inbox`` with the given modification time in epoch seconds."""
    (tmp_path / "inbox").mkdir()

    def write_csv(mtime: int, *lines: str) -> None:
        path = tmp_path / "inbox" / f"{mtime}.csv"
        path.write_text("\n".join(["userId,movieId,rating,timestamp", *lines]))
        os.utime(path, (mtime, mtime))

    return write_csv


@pytest.mark.parametrize("into_database", [False, True])
def test_chunked_load_writes_each_row_exactly_once(
    spark, tmp_path, target, deliver, into_database
):
    sink = JdbcTarget.embedded(spark) if into_database else target

    def load() -> list[int]:
        report = load_rating_chunks(
            spark, str(tmp_path / "inbox"), sink, str(tmp_path / "checkpoint"), 1
        )
        return [write.n_rows for write in report.writes]

    deliver(900 * SECONDS_PER_DAY, "1,2,4.0,5", "1,2,4.0,5")
    deliver(901 * SECONDS_PER_DAY, ",NA,10,")
    assert load() == [2, 1]
    deliver(SECONDS_PER_DAY, "3,3,3,3")
    assert load() == [1]
    assert load() == []
    stored = rows(sink.read("ratings").select(*RATING_TYPES))
    assert stored == [
        (None, None, 10.0, None),
        (1, 2, 4.0, 5),
        (1, 2, 4.0, 5),
        (3, 3, 3.0, 3),
    ]


def test_chunked_load_fails_on_malformed_file_and_resumes_after_fix(
    spark, tmp_path, target, deliver
):
    def load() -> None:
        load_rating_chunks(
            spark, str(tmp_path / "inbox"), target, str(tmp_path / "checkpoint"), 1
        )

    deliver(1, "1,1,1,1")
    deliver(2, "2,2,2,2", "2,2,x,2")
    deliver(3, "3,3,3,3")
    with pytest.raises(LoadError, match="rating is no double: x"):
        load()
    assert rows(target.read("ratings").select("user_id")) == [(1,)]
    deliver(2, "2,2,2,2", "2,2,2,2")
    load()
    assert rows(target.read("ratings").select("user_id")) == [(1,), (2,), (2,), (3,)]


def test_new_checkpoint_reloads_source_files(spark, tmp_path, target, deliver):
    deliver(1, "1,1,1,1")
    command = [
        "load-ratings",
        "--source",
        str(tmp_path / "inbox"),
        "--target",
        target.root,
    ]
    for checkpoint in ("one", "one", "two"):
        assert cli.main([*command, "--checkpoint", str(tmp_path / checkpoint)]) == 0
    assert target.read("ratings").count() == 2
