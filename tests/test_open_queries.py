"""Test invariants and error bounds for queries that have more than one valid result."""

import json
from collections import Counter

import pytest

from reelsmith.plans import infobox_audit
from reelsmith.queries import (
    analytics,
    cleaning,
    deliveries,
    profiling,
    table_steps,
    text_steps,
)
from reelsmith.queries.expected import expand_sql_references
from reelsmith.sources.tables import read_records
from tests.support import assert_matches_sql, assert_rows, records, rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    return lambda sql: run_sql(data_dir, expand_sql_references(sql))[1]


def test_read_infobox_files_preserves_record_positions_and_content(
    spark, data_dir, exact
):
    def string_or_none(value):
        return value if isinstance(value, str) else None

    expected = []
    for file_id, text in exact("FROM infobox_files ORDER BY file_id"):
        try:
            elements = json.loads(text or "")
        except json.JSONDecodeError:
            continue
        for item_no, record in enumerate(
            elements if isinstance(elements, list) else []
        ):
            if isinstance(record, dict):
                identifiers = [
                    string_or_none(record.get(key))
                    for key in ("url", "title", "imdb_link")
                ]
                expected.append((file_id, item_no, len(record), *identifiers, record))
    actual = rows(deliveries.read_infobox_files(spark, data_dir))
    assert [(*row[:-1], json.loads(row[-1])) for row in actual] == expected


def test_wide_table_has_one_column_per_key(spark, data_dir):
    summary_df = cleaning.infobox_wide_table(spark, data_dir)
    column_names = [row.column_name.upper() for row in summary_df.collect()]
    assert len(set(column_names)) == len(column_names)
    key_usage_sql = """
        SELECT
            key AS source_key,
            count(*) FILTER (kind <> 'null') AS n_filled,
            (SELECT count(*) FROM infoboxes) - n_filled AS n_null,
            min(record_pos) FILTER (kind <> 'null') AS first_record_pos
        FROM ${infobox_cells}
        GROUP BY key
    """
    assert_matches_sql(
        summary_df.drop("column_name"), data_dir, expand_sql_references(key_usage_sql)
    )


def test_wide_table_round_trips_records(spark, sample_dir, target):
    columns = infobox_audit.write_wide_table(
        read_records(spark, sample_dir), target
    ).collect()
    restored = {
        row.record_pos: {
            col.source_key: json.loads(row[col.column_name])
            for col in columns
            if row[col.column_name]
        }
        for row in target.read(infobox_audit.WIDE_INFOBOXES).collect()
    }
    originals = {
        pos: json.loads(text) for pos, text in run_sql(sample_dir, "FROM infoboxes")[1]
    }
    assert restored == {
        pos: {k: v for k, v in record.items() if v is not None}
        for pos, record in originals.items()
    }


def test_only_dense_fields_are_stored(spark, target):
    pages = [{"Directed by": "Ana Bel", "imdb_link": f"tt000000{n}"} for n in range(10)]
    pages[0] |= {"Twice": [], "Once": "x", "French": "Le X"}
    pages[1] |= {"Twice": "", "Once": None, "Hangul": None}
    infobox_audit.write_dense_fields(records(spark, pages), target)
    stored_df = target.read(infobox_audit.DENSE_FILM_FIELDS)
    assert stored_df.columns == [
        "record_pos",
        "director",
        "twice",
        "alt_titles",
        "imdb_id",
        "imdb_link",
    ]
    assert rows(stored_df)[0] == (
        0,
        '"Ana Bel"',
        "[]",
        '{"French":"Le X"}',
        '"tt0000000"',
        '"tt0000000"',
    )


@pytest.mark.parametrize(
    "query, source",
    [
        (profiling.sample_metadata_rows, "film_metadata"),
        (table_steps.sample_rows, "infoboxes"),
    ],
)
def test_sample_returns_up_to_five_distinct_source_rows(
    spark, data_dir, exact, query, source
):
    population = set(exact(f"FROM {source}"))
    sample = rows(query(spark, data_dir))
    assert len(sample) == len(set(sample) & population) == min(5, len(population))


def test_sparse_metadata_columns_are_dropped(spark, data_dir, exact):
    dense_cols = {
        col
        for (col,) in exact(
            "SELECT column_name FROM ${schema_profile} WHERE n_null < 9 * n_filled"
        )
    }
    pruned_df = table_steps.drop_sparse_columns(spark, data_dir)
    assert set(pruned_df.columns) == dense_cols | {"row_pos"}
    assert_rows(
        pruned_df,
        exact(f"SELECT {', '.join(pruned_df.columns)} FROM ${{clean_metadata}}"),
    )


def test_exported_columns_are_cast_to_narrowest_type(spark, data_dir, exact):
    types = exact(
        "SELECT column_name, result_type FROM ${metadata_cast_or_keep} WHERE source = 'metadata_updates'"
    )
    assert set(table_steps.cast_or_keep(spark, data_dir).dtypes[1:]) <= set(types)


def test_parse_money_requires_amount_at_start_of_text(spark, data_dir):
    extracted = rows(text_steps.extract_money(spark, data_dir))
    parsed = rows(text_steps.parse_money(spark, data_dir))
    for (_, text, amount), (_, _, value) in zip(extracted, parsed, strict=True):
        assert (value is not None) == bool(
            amount and text.startswith(amount) and amount.count(".") <= 1
        )


def test_approx_distinct_raters_are_within_tolerance(spark, data_dir, exact):
    expected = exact("""
        WITH dated AS (SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y') AS year FROM ${valid_ratings})
        SELECT movie_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([year, 'all']) AS period FROM dated)
        GROUP BY ALL ORDER BY ALL
    """)
    estimates = rows(analytics.approx_distinct_raters(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_approx_field_cardinality_is_within_tolerance(spark, data_dir, exact):
    expected = exact("""
        SELECT field, count(*), count(DISTINCT cell_text) FROM ${field_cells} WHERE cell_text IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """)
    estimates = rows(profiling.approx_field_cardinality(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in expected], rel=0.05
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir, exact):
    column_stats = rows(profiling.approx_numeric_quartiles(spark, data_dir))
    assert len(column_stats) == 8
    for col, n, min_value, *quartiles, max_value in column_stats:
        source = "ratings" if col in ("rating", "rated_at") else "${clean_metadata}"
        values = [
            v
            for (v,) in exact(
                f"SELECT CAST({col} AS DOUBLE) AS v FROM {source} WHERE isfinite(v)"
            )
        ]
        assert (n, min_value, max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (quartile is None) == (n == 0)
            assert sum(v < quartile for v in values) <= (probability + 0.002) * n + 1
            assert sum(v <= quartile for v in values) >= (probability - 0.002) * n - 1


def test_approx_frequent_films_includes_frequent_and_excludes_rare(
    spark, data_dir, exact
):
    counts = Counter(
        film
        for (film,) in exact("SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL")
    )
    estimates = rows(profiling.approx_frequent_films(spark, data_dir))
    assert {film for film, n in counts.items() if n >= 0.005 * counts.total()} <= {
        film for film, _, _ in estimates
    }
    for film, estimate, n_total in estimates:
        assert n_total == counts.total()
        assert counts[film] >= 0.004 * n_total
        assert abs(estimate - counts[film]) <= 0.001 * n_total
