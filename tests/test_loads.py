"""End-to-end load tests on a few films written to real files. All test data is synthetic."""

import csv
import json
import logging
from collections import Counter

import pytest

from reelsmith import cli
from reelsmith.operators.chunks import compute_fingerprint, iter_chunks
from reelsmith.operators.columns import MissingColumnError
from reelsmith.plans import catalog, loads, metadata, rating_files, refresh, upserts
from reelsmith.plans.infoboxes import clean_infobox
from reelsmith.session import settings
from reelsmith.sources import files
from reelsmith.sources.delivery import Delivery, read_delivery
from reelsmith.sources.jdbc import JdbcTarget
from reelsmith.sources.tables import METADATA_FIELDS, read_sources, read_table
from tests.support import get_physical_plan, rows, table

OVERVIEW = ' Says "no", twice\\\nand leaves 𠇁 '
HEADER = "userId,movieId,rating,timestamp"


def page(film_id: int, director_key: str = "Director", **extra_fields) -> dict:
    fields = {key.replace("_", " "): value for key, value in extra_fields.items()}
    return {
        "imdb_link": f"/title/tt{film_id:07d}/",
        "url": f"page-{film_id}",
        director_key: "Ana Bel",
        **fields,
    }


PAGES = [
    page(
        1,
        "Directed by",
        Budget="$10–12 million",
        Box_office="$30,500,000",
        Running_time="1h 42m",
    ),
    page(1, Budget="$1 million", Running_time="80 min"),
    page(2, Box_office="$2 million", Running_time="95 minutes"),
    page(3, Budget="$4 million", Release_date="June 1999", Running_time="90 min"),
    {**page(4), "No. of episodes": 8},
    page(5, "Narrated by"),
    page(6),
]
FILMS = [
    dict(
        zip(
            ("imdb_id", "id", "adult", "budget", "revenue", "runtime", "release_date"),
            film,
        ),
        overview=OVERVIEW,
    )
    for film in [
        ("tt0000001", 11, "False", 0, 0, 0, "2001-03-14"),
        ("tt0000002", 12, "False", 0, "", 97, "1960-05-20"),
        ("tt0000003", 13, "False", 500, 900, 118, "1953-08-05"),
        ("tt0000004", 14, "False", 1, 1, 1, "2000-01-01"),
        ("tt0000005", 15, "False", 1, 1, 1, "2000-01-01"),
        ("tt0000006", 16, "True", 1, 1, 1, "2000-01-01"),
        ("", "junk", "stray text", "junk", "", "", "junk"),
    ]
]
RATINGS = [
    HEADER,
    "1,11,4.0,10",
    "2,11,4.0,NA",
    "3,11,0.5,30",
    "1,13,4.0,40",
    "1,99,5.0,50",
]


def write_metadata(path, fields=METADATA_FIELDS[::-1], films=FILMS):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, fields, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(films)


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "pages.json").write_text(json.dumps(PAGES, indent=1))
    write_metadata(tmp_path / "films.csv")
    (tmp_path / "scores.csv").write_text("\n".join(RATINGS))
    return [str(tmp_path / name) for name in ("pages.json", "films.csv", "scores.csv")]


def test_full_load_reconciles_sources_and_counts_ratings(spark, paths, target):
    report = loads.run_file_load(
        spark, *paths, target, loads.LoadOptions(rating_counts=True)
    )
    assert [write[:2] for write in report.writes] == [
        ("movies", 3),
        ("movies_with_ratings", 3),
        ("ratings", 5),
    ]
    assert report.seconds > sum(write.seconds for write in report.writes) > 0
    assert tuple(target.read("movies").columns) == catalog.CATALOG_COLUMNS
    assert rows(target.read("movies").select("overview", "director").distinct()) == [
        (OVERVIEW, ["Ana Bel"])
    ]

    rated_df = target.read("movies_with_ratings")
    assert rated_df.columns[31:] == ["rating_0.5", "rating_4.0", "rating_5.0"]
    assert rows(
        rated_df.select(
            "kaggle_id",
            "runtime",
            "budget",
            "revenue",
            rated_df.colRegex("`rating_.*`"),
        )
    ) == [
        (11, 102, 12e6, 30.5e6, 1, 2, 0),
        (12, 97, None, None, 0, 0, 0),
        (13, 118, 500, 900, 0, 1, 0),
    ]


def test_first_load_drops_bad_matches_adds_index_and_rejects_rerun(
    spark, paths, target
):
    sources = files.load_sources(spark, *paths)
    options = loads.LoadOptions(drop_bad_matches=True, first_load=True, row_index=True)
    loads.run_full_load(sources, target, options)
    with pytest.raises(loads.LoadError, match="movies already exists"):
        loads.run_full_load(sources, target, options)
    assert rows(target.read("movies").select("index", "kaggle_id")) == [
        (0, 11),
        (1, 12),
    ]
    assert rows(target.read("ratings").select("index")) == [
        (index,) for index in range(5)
    ]


@pytest.mark.parametrize(
    "stage, damage",
    [
        (
            "read infoboxes",
            lambda folder: (folder / "pages.json").write_text(json.dumps(PAGES)[:-9]),
        ),
        ("read infoboxes", lambda folder: (folder / "pages.json").write_text("")),
        ("read metadata", lambda folder: (folder / "films.csv").write_text("")),
        (
            "read metadata",
            lambda folder: write_metadata(folder / "films.csv", ["id", "adult"]),
        ),
        (
            "read ratings",
            lambda folder: (folder / "scores.csv").write_text(
                "\n".join([*RATINGS, "1,2,good,4"])
            ),
        ),
        (
            "read ratings",
            lambda folder: (folder / "scores.csv").write_text(
                "\n".join([*RATINGS, "1,2"])
            ),
        ),
    ],
)
def test_unreadable_source_fails_before_any_write(
    spark, paths, target, tmp_path, stage, damage
):
    damage(tmp_path)
    with pytest.raises(loads.LoadError) as exc_info:
        loads.run_file_load(spark, *paths, target)
    assert exc_info.value.stage == stage
    assert not target.exists("movies") and not target.exists("ratings")


@pytest.mark.parametrize(
    "name, text, stage",
    [
        (
            "films-2.csv",
            f'{",".join(METADATA_FIELDS)}\nFalse,"never closed\nFalse,x\n',
            "read metadata",
        ),
        (
            "films-2.csv",
            f'{",".join(METADATA_FIELDS)}\nFalse,"open\nFalse,"x"\nFalse,"open\n',
            "read metadata",
        ),
        ("films-2.csv", "id,adult\n1,False\n", "read metadata"),
        ("films-2.csv", "", "read metadata"),
        ("scores-2.csv", "", "read ratings"),
    ],
    ids=[
        "unclosed_quote",
        "two_unclosed_quotes",
        "no_link_id",
        "empty_metadata",
        "empty_ratings",
    ],
)
def test_single_corrupt_file_leaves_existing_tables_unchanged(
    spark, paths, target, tmp_path, name, text, stage
):
    target.create("movies", spark.range(100))
    (tmp_path / name).write_text(text)
    with pytest.raises(loads.LoadError) as exc_info:
        loads.run_file_load(
            spark, *(path.replace(".csv", "*.csv") for path in paths), target
        )
    assert exc_info.value.stage == stage
    assert target.read("movies").count() == 100
    assert not list(tmp_path.glob("tables/ratings/*"))


def test_each_metadata_file_is_parsed_with_its_own_header(
    spark, paths, target, tmp_path
):
    folder = tmp_path / "odd [name] 100%"
    folder.mkdir()
    write_metadata(folder / "a.csv", METADATA_FIELDS, FILMS[:1])
    write_metadata(folder / "b c.csv", METADATA_FIELDS[::-1], FILMS[1:2])
    write_metadata(folder / "{d}.csv", ("status", *METADATA_FIELDS), FILMS[2:])
    loads.run_file_load(spark, paths[0], str(tmp_path / "odd*"), None, target)
    assert rows(target.read("movies")) == rows(
        catalog.build_catalog(*files.load_sources(spark, *paths)[:2])
    )


def test_quoted_csv_fields_are_parsed_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "n,text\n" + '5" disk,"one\n""two"", three\n"\n' * 100
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "333"}):
        assert (
            rows(files.scan_csv(spark, str(tmp_path)))
            == [('5" disk', 'one\n"two", three\n')] * 100
        )


def test_file_load_parses_each_source_once_and_writes_ratings_once(
    spark, paths, target, written_plans
):
    loads.run_file_load(spark, *paths, target)
    assert [sum(path in plan for plan in written_plans) for path in paths] == [1, 1, 1]
    assert sum("rated_at" in plan for plan in written_plans) == 1
    assert rows(spark.read.parquet(target.location("ratings")).select("user_id")) == [
        (1,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]


def test_delivery_load_parses_each_source_once(
    spark, awkward_dir, target, written_plans
):
    loads.run_delivery_load(read_delivery(spark, awkward_dir), target)
    assert [
        sum(f"{name}.parquet" in plan for plan in written_plans)
        for name in Delivery._fields
    ] == [1, 1, 1]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_chunked_load_keeps_committed_chunks_and_resumes_with_any_chunk_size(
    spark, paths, target, monkeypatch, kind
):
    target = target if kind == "parquet" else JdbcTarget.embedded(spark)
    original_append = target.append

    def fail_second_chunk(name, df, load_id):
        if target.exists(name):
            raise OSError("disk full")
        return original_append(name, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(
        loads.LoadError, match="write ratings after 2 rows"
    ):
        patch.setattr(target, "append", fail_second_chunk)
        loads.run_file_load(spark, *paths, target, loads.LoadOptions(chunk_rows=2))
    assert rows(target.read("ratings")) == [(1, 11, 4.0, 10), (2, 11, 4.0, None)]
    reports = [
        loads.run_file_load(spark, *paths, target, loads.LoadOptions(chunk_rows=9))
        for _ in range(2)
    ]
    assert [[chunk[:2] for chunk in report.chunks] for report in reports] == [
        [(2, 5)],
        [],
    ]
    assert rows(target.read("ratings")) == rows(files.scan_ratings(spark, paths[2]))


def test_refresh_is_idempotent_and_rejects_catalog_it_cannot_rebuild(
    spark, awkward_dir, target
):
    delivery = read_delivery(spark, awkward_dir)
    target.create("movies", spark.range(1))
    with pytest.raises(loads.LoadError, match="check target"):
        refresh.apply_delivery(delivery, target)
    refresh.load_base(read_sources(spark, awkward_dir), target)

    def apply_and_fingerprint():
        refresh.apply_delivery(delivery, target)
        return [
            compute_fingerprint(target.read(name))
            for name in ("movies", "ratings", loads.REJECTED_RATING_LINES)
        ]

    assert apply_and_fingerprint() == apply_and_fingerprint()


def test_load_without_required_ratings_writes_nothing(spark, paths, target):
    sources = files.load_sources(spark, *paths)._replace(ratings=None)
    with pytest.raises(ValueError, match="needs the ratings"):
        loads.run_full_load(sources, target)
    with pytest.raises(ValueError, match="needs the ratings"):
        loads.run_catalog_load(sources, target, loads.LoadOptions(rating_counts=True))
    assert not target.exists("movies")


def test_failed_catalog_build_preserves_existing_catalog_and_aborts_load(
    spark, paths, target, tmp_path
):
    target.create("movies", spark.range(1))
    (tmp_path / "pages.json").write_text(json.dumps(PAGES)[:-9])
    with pytest.raises(loads.LoadError, match="write movies"):
        loads.run_full_load(files.load_sources(spark, *paths), target)
    assert rows(target.read("movies")) == [(0,)]
    assert not target.exists("ratings")


def test_failed_jdbc_write_reports_table_name(spark, paths):
    jdbc_target = JdbcTarget.embedded(spark)
    jdbc_target.create("ratings", spark.range(1))
    with pytest.raises(loads.LoadError, match="write ratings"):
        loads.run_full_load(files.load_sources(spark, *paths), jdbc_target)
    assert len(jdbc_target.read("movies").columns) == 31
    assert rows(jdbc_target.read("ratings")) == [(0,)]


def test_missing_join_key_error_reports_column_name(spark, paths):
    sources = files.load_sources(spark, *paths)
    with pytest.raises(MissingColumnError, match="imdb_id"):
        catalog.build_catalog(sources.records, sources.metadata.drop("imdb_id"))


def test_reconcile_does_not_fill_column_kept_as_string(spark, paths):
    sources = files.load_sources(spark, *paths)
    lossless_df, _ = metadata.clean_metadata_lossless(
        sources.metadata.replace("500", "five hundred", "budget")
    )
    movies_df = catalog.reconcile(
        catalog.join_cleaned_sources(clean_infobox(sources.records), lossless_df)
    )
    assert rows(movies_df.select("runtime", "budget")) == [
        (97, "0"),
        (102, "0"),
        (118, "five hundred"),
    ]


def test_json_lines_order_is_preserved_across_splits(spark, tmp_path):
    for name, numbers in (("a.jsonl", range(300)), ("b.jsonl", range(300, 900))):
        (tmp_path / name).write_text("".join(f'{{"n": {n}}}\n\n' for n in numbers))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        ordered_df = files.scan_infoboxes(spark, str(tmp_path)).orderBy("record_pos")
        actual = ordered_df.selectExpr(
            "CAST(record['n'] AS INT)", "record_pos.line_no"
        ).collect()
    assert list(map(tuple, actual)) == list(
        enumerate([*range(1, 600, 2), *range(1, 1200, 2)])
    )


def test_delivery_load_quarantines_invalid_input_with_reasons(spark, target):
    exports = ["id,adult,imdb_id\n11,False,tt0000001", "id,adult\n12,False", ""]
    delivery = Delivery(
        table(
            spark,
            "infobox_files",
            [(1, json.dumps(PAGES)), (2, None), (3, "[{"), (4, "<html>")],
        ),
        table(spark, "metadata_files", enumerate(exports, start=1)),
        table(
            spark,
            "rating_lines",
            [(1, 1, HEADER), (1, 2, "1,11,4,5"), (1, 3, "1;11"), (1, 4, "1,11,x,5")],
        ),
    )
    loads.run_delivery_load(delivery, target)
    assert rows(target.read("movies").select("kaggle_id")) == [(11,)]
    assert rows(target.read("ratings")) == [(1, 11, 4.0, 5)]
    assert rows(target.read(loads.REJECTED_INFOBOX_FILES)) == [
        (2, None, "empty file"),
        (3, "[{", "malformed or cut-off JSON array"),
        (4, "<html>", "not a JSON array"),
    ]
    assert rows(target.read(loads.REJECTED_METADATA_FILES)) == [
        (2, "id,adult\n12,False", "header lacks imdb_id"),
        (3, "", "empty file"),
    ]
    assert rows(target.read(loads.REJECTED_RATING_LINES)) == [
        (1, 3, "1;11", "wrong number of fields"),
        (1, 4, "1,11,x,5", "malformed field"),
    ]


def test_rating_append_stops_at_invalid_file_and_resumes_without_duplicates(
    spark, target, monkeypatch
):
    lines_df = table(
        spark,
        "rating_lines",
        [(2, 1, "1,1,1,1"), (5, 1, "2,2,2,2"), (5, 2, "bad"), (9, 1, "3,3,3,3")],
    )
    assert rating_files.append_rating_files(lines_df, target, 1) == (1, 1, 5)
    assert rating_files.append_rating_files(lines_df, target, 2) == (0, 1, 5)

    original_append = target.append

    def fail_ratings_append(name, df, load_id=None):
        if name == loads.RATINGS:
            raise OSError("disk full")
        return original_append(name, df, load_id)

    with monkeypatch.context() as patch, pytest.raises(
        loads.LoadError, match="write ratings"
    ):
        patch.setattr(target, "append", fail_ratings_append)
        rating_files.append_rating_files(lines_df, target, 3, strict=False)

    assert rating_files.append_rating_files(lines_df, target, 4, strict=False) == (
        2,
        3,
        None,
    )
    assert rating_files.append_rating_files(lines_df, target, 5, strict=False) == (
        0,
        3,
        None,
    )
    assert rows(target.read(loads.RATINGS).select("file_id", "run_no")) == [
        (2, 1),
        (5, 4),
        (9, 4),
    ]
    assert rows(
        target.read(loads.REJECTED_RATING_LINES).select("file_id", "line_no")
    ) == [(5, 2)]


def test_late_arriving_rating_file_with_lower_id_is_loaded_once(spark, target):
    lines = [(1, 1, "1,1,1,1"), (5, 1, "5,5,5,5"), (3, 1, "3,3,3,3")]
    results = [
        rating_files.append_rating_files(
            table(spark, "rating_lines", lines[:n]), target, n
        )
        for n in (2, 3, 4)
    ]
    assert results == [(2, 2, None), (1, 3, None), (0, 3, None)]
    assert rows(target.read(loads.RATINGS).select("file_id", "run_no")) == [
        (1, 2),
        (3, 3),
        (5, 2),
    ]


def test_load_log_is_contiguous_across_deliveries(spark, target):
    lines = [
        (4, 1, "1,1,1,1"),
        (4, 2, "2,2,2,2"),
        (6, 1, "bad"),
        (2, 1, "3,3,3,3"),
        (9, 1, "4,4,4,4"),
    ]
    for batch in (lines[:3], lines):
        rating_files.append_and_log(table(spark, "rating_lines", batch), target)
    log_df = target.read(rating_files.LOAD_LOG).select(
        "chunk_no", "file_id", "rows_from", "rows_to"
    )
    assert rows(log_df) == [(0, 4, 0, 2), (1, 6, 2, 2), (2, 2, 2, 3), (3, 9, 3, 4)]
    assert target.read(loads.RATINGS).count() == 4


def test_logs_warning_for_each_column_with_lossy_conversion(spark, caplog):
    raw_df = table(
        spark,
        "film_metadata",
        [{"adult": "False", "budget": "12d", "revenue": "NA"}, {"runtime": "junk"}],
    )
    with caplog.at_level(logging.WARNING):
        metadata.log_lossy_conversions(raw_df)
    assert caplog.messages == [
        "1 of 1 values in column budget do not convert, such as '12d'; they become null"
    ]


def test_only_accepted_exports_are_stored(spark, awkward_dir, target):
    validation_df = metadata.convert_exports_strictly(
        read_table(spark, awkward_dir, "metadata_updates"), target
    )
    stored_df = target.read(metadata.ACCEPTED_EXPORTS)
    assert {
        ("budget", "bigint"),
        ("popularity", "double"),
        ("release_date", "date"),
    } <= set(stored_df.dtypes)
    assert rows(validation_df.select("accepted").distinct()) == [(False,), (True,)]
    accepted_df = validation_df.filter("accepted").select("exported_at", "n_rows")
    assert rows(stored_df.groupBy("exported_at").count()) == rows(accepted_df)


def test_metadata_upsert_is_idempotent(spark, awkward_dir, target):
    metadata_table = upserts.metadata_table(target)
    updates_df = read_table(spark, awkward_dir, "metadata_updates")
    upserts.merge_base_metadata(
        metadata_table, read_table(spark, awkward_dir, "film_metadata")
    )
    upserts.merge_metadata_updates(metadata_table, updates_df)
    expected = rows(metadata_table.read())
    metadata_table.fold()
    upserts.merge_metadata_updates(metadata_table, updates_df)
    assert rows(metadata_table.read()) == expected


def test_late_or_duplicate_rating_does_not_overwrite_latest(spark, target):
    latest = upserts.latest_ratings_table(target)
    upserts.merge_ratings(
        latest,
        table(spark, "ratings", [(1, film, 3.0, 50) for film in range(4)]),
        upserts.STORED,
    )
    updates = [
        (1, 0, 5.0, 49),
        (1, 1, 3.0, 50),
        (1, 2, 3.5, 50),
        (1, 3, 1.0, 51),
        (1, 3, 7.0, 99),
    ]
    for _ in range(2):
        upserts.merge_ratings(
            latest, table(spark, "ratings", updates), upserts.DELIVERY
        )
        assert rows(latest.read().drop("user_id")) == [
            (0, 3.0, 50, "stored"),
            (1, 3.0, 50, "stored"),
            (2, 3.5, 50, "delivery"),
            (3, 1.0, 51, "delivery"),
        ]


def test_cli_runs_load_and_prints_report(spark, paths, target, capsys):
    args = [
        "load",
        "--infoboxes",
        paths[0],
        "--metadata",
        paths[1],
        "--target",
        target.root,
        "--first-load",
    ]
    assert cli.main(args) == 0
    assert "movies: 3 rows" in capsys.readouterr().out
    assert not target.exists("ratings")
    assert cli.main(args) == 1


def test_cli_quarantines_invalid_input_instead_of_failing(
    spark, paths, target, tmp_path
):
    (tmp_path / "cut-off.json").write_text("[{")
    (tmp_path / "scores.csv").write_text("\r\n".join([*RATINGS, "", "1,2"]))
    path_args = [
        "--infoboxes",
        str(tmp_path / "*.json"),
        "--metadata",
        paths[1],
        "--ratings",
        paths[2],
    ]
    assert cli.main(["load", *path_args, "--target", target.root, "--quarantine"]) == 0
    assert (target.read("movies").count(), target.read("ratings").count()) == (3, 5)
    assert (
        target.read(loads.REJECTED_INFOBOX_FILES)
        .first()
        .file_id.endswith("cut-off.json")
    )
    assert rows(
        target.read(loads.REJECTED_RATING_LINES).select("line_no", "line_text")
    ) == [(8, "1,2")]


def test_cli_combines_keep_text_and_chunk_rows_with_other_options(
    spark, paths, target, tmp_path
):
    malformed_film = {
        **FILMS[0],
        "id": "eleven",
        "budget": "1,500",
        "release_date": "2019-02-30",
    }
    write_metadata(tmp_path / "films.csv", films=[*FILMS, malformed_film])
    path_args = [
        "--infoboxes",
        paths[0],
        "--metadata",
        paths[1],
        "--ratings",
        paths[2],
        "--target",
        target.root,
    ]
    options = [
        "--keep-text",
        "--chunk-rows",
        "3",
        "--row-index",
        "--drop-bad-matches",
        "--rating-counts",
    ]
    assert cli.main(["load", *path_args, *options]) == 0
    rated_df = target.read("movies_with_ratings").select(
        "kaggle_id", "budget", "runtime", "`rating_4.0`"
    )
    assert rows(rated_df) == [
        ("11", "0", 102, 2),
        ("12", "0", 97, 0),
        ("eleven", "1,500", 102, 0),
    ]
    assert (
        len(target.loads("ratings")),
        target.read("ratings").select("index").distinct().count(),
    ) == (2, 5)


def test_cli_refresh_applies_successive_deliveries(spark, paths, target, tmp_path):
    path_args = [
        "--infoboxes",
        paths[0],
        "--metadata",
        paths[1],
        "--ratings",
        paths[2],
        "--target",
        target.root,
    ]
    assert cli.main(["refresh", *path_args]) == 0
    (tmp_path / "pages.json").write_text(json.dumps([page(4)]))
    write_metadata(tmp_path / "films.csv", films=[{**FILMS[1], "adult": "True"}])
    assert cli.main(["refresh", *path_args]) == 0
    assert rows(target.read("movies").select("kaggle_id")) == [(11,), (13,), (14,)]
    assert target.read("ratings").count() == 5


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "row_counts",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_numbering_ratings_avoids_shuffle_and_uses_minimal_storage(
    spark, tmp_path, target
):
    path, n_rows = tmp_path / "ratings.csv", 50_000
    path.write_text(
        f"{HEADER}\n" + "".join(f"{user},11,4.0,1\n" for user in range(n_rows))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_df = files.scan_numbered_ratings(spark, str(path), "place")
        assert "hashpartitioning" not in get_physical_plan(numbered_df)
        assert numbered_df.filter("place = user_id").count() == n_rows
    assert sum(map(target.size_in_bytes, numbered_df.inputFiles())) < n_rows


def write_rating_files(folder, row_counts) -> list[tuple]:
    """Write one ratings CSV per row count, including nulls and duplicates, and return all ratings in order."""
    folder.mkdir()
    ratings = []
    for file_no, n_rows in enumerate(row_counts):
        file_ratings = [
            (file_no, n // 2, 4.0, None) if n % 7 else (None, None, None, None)
            for n in range(n_rows)
        ]
        lines = (
            ",".join("" if value is None else str(value) for value in rating)
            for rating in file_ratings
        )
        (folder / f"{file_no:03d}.csv").write_text("\n".join([HEADER, *lines, ""]))
        ratings += file_ratings
    return ratings


def test_chunked_load_stages_ratings_once_before_writing_chunks(
    spark, paths, target, written_plans
):
    loads.run_file_load(spark, *paths, target, loads.LoadOptions(chunk_rows=3))
    assert (
        sum("rated_at" in plan or "userId" in plan for plan in written_plans) == 1 + 2
    )


@pytest.mark.parametrize(
    "sizes, rows_per_file",
    [([40, 0, 150, 7], 0), ([40, 0, 150, 7], 11), ([2] * 50, 0)],
    ids=["split_files", "small_stored_files", "scattered"],
)
def test_chunks_and_fingerprint_follow_file_order(
    spark, tmp_path, sizes, rows_per_file
):
    ratings = write_rating_files(tmp_path / "ratings", sizes)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(
        spark, {**split_conf, "spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    ):
        numbered_df = files.scan_numbered_ratings(
            spark, str(tmp_path / "ratings"), "place"
        )
    expected_df = table(
        spark,
        numbered_df.schema.toDDL(),
        [(index, *rating) for index, rating in enumerate(ratings)],
    )
    assert compute_fingerprint(numbered_df) == compute_fingerprint(expected_df)
    chunks = [
        Counter(rows(chunk.rows))
        for chunk in iter_chunks(numbered_df, "place", 9, len(ratings), 80)
    ]
    assert chunks == [
        Counter(ratings[start : start + 80]) for start in range(9, len(ratings), 80)
    ]


def test_chunk_scan_prunes_files_and_rows(spark, tmp_path):
    write_rating_files(tmp_path / "ratings", [100_000] * 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        numbered_df = files.scan_numbered_ratings(
            spark, str(tmp_path / "ratings"), "place"
        )
    chunk_df = next(iter_chunks(numbered_df, "place", 150_000, 200_000, 10)).rows
    assert len(chunk_df.collect()) == 10
    assert set(chunk_df.inputFiles()) <= set(numbered_df.inputFiles())
    scan_metrics = (
        chunk_df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert scan_metrics.apply("numFiles").value() == 1
    assert scan_metrics.apply("numOutputRows").value() < 50_000


def test_chunked_load_with_no_ratings_creates_empty_table(
    spark, paths, target, tmp_path
):
    (tmp_path / "scores.csv").write_text(HEADER)
    report = loads.run_file_load(spark, *paths, target, loads.LoadOptions(chunk_rows=3))
    assert (report.chunks, rows(target.read("ratings"))) == ([], [])
