"""Test record repair, nested field parsing and version history. Inline inputs, valid or malformed, are synthetic."""

import ast
from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st

from reelsmith.plans.salvage import (
    NESTED_FIELDS,
    explode_nested_fields,
    repair_broken_records,
    build_version_history,
)
from reelsmith.queries import cleaning
from reelsmith.queries.expected import expand_sql_references
from reelsmith.sources.tables import METADATA_FIELDS
from tests.support import assert_rows, rows, run_sql, table


def test_repair_restores_split_records_unless_title_is_ambiguous(spark):
    def make_film(title: str) -> list[str]:
        values = {
            "adult": "False",
            "video": "False",
            "title": title,
            "original_title": title,
            "overview": "one\ntwo",
        }
        return [values.get(field, f"{field} of {title}") for field in METADATA_FIELDS]

    lines = [
        line.split(",")
        for title in ("A", "B", "B", "NA")
        for line in ",".join(make_film(title)).split("\n")
    ]
    padded = [
        (pos, *fields, *[None] * (21 - len(fields)))
        for pos, fields in enumerate([*reversed(lines), make_film("A")])
    ]
    schema = "row_pos long, " + ", ".join(
        f"{field} string" for field in METADATA_FIELDS
    )
    assert rows(repair_broken_records(table(spark, schema, padded))) == [
        (7, 6, *make_film("A"))
    ]


@given(
    st.lists(st.text(alphabet="'\"\\{}[],: aé", max_size=6), min_size=40, max_size=40)
)
def test_nested_names_preserve_quotes_and_braces(spark, names):
    schema = "kaggle_id long, " + ", ".join(
        f"{field} string" for field in NESTED_FIELDS
    )
    genres = repr([{"name": name, "id": pos} for pos, name in enumerate(names)])
    entries = explode_nested_fields(
        table(
            spark,
            schema,
            [{"kaggle_id": 1, "genres": genres, "spoken_languages": "[{'cut"}],
        )
    )
    assert rows(entries) == [
        (1, "genres", pos, str(pos), name) for pos, name in enumerate(names)
    ]


def test_nested_entries_match_literal_eval(spark, sample_dir):
    expected = []
    statement = expand_sql_references(
        f"SELECT kaggle_id, {', '.join(NESTED_FIELDS)} FROM ${{catalog_films}}"
    )
    for kaggle_id, *texts in run_sql(sample_dir, statement)[1]:
        for field, text in zip(NESTED_FIELDS, texts, strict=True):
            parsed = ast.literal_eval(text or "[]")
            for pos, entry in enumerate(
                parsed if isinstance(parsed, list) else [parsed]
            ):
                expected.append(
                    (
                        kaggle_id,
                        field,
                        pos,
                        str(entry.get("id", entry.get("code"))),
                        entry["name"],
                    )
                )
    assert_rows(cleaning.catalog_nested_entries(spark, sample_dir), expected)


def test_history_starts_new_version_only_when_a_value_changes(spark):
    exports = [
        (9, "5", "True"),
        (1, "5", "False"),
        (2, "5.0", "False"),
        (3, "9", "False"),
        (3, "7", "False"),
    ]
    updates = [
        {
            "row_pos": pos,
            "id": 1,
            "exported_at": datetime(2020, 1, day, 23),
            "budget": budget,
            "adult": adult,
        }
        for pos, (day, budget, adult) in enumerate(exports)
    ]
    history = build_version_history(
        table(spark, "metadata_updates", [*updates, {"row_pos": 9, "id": 1}])
    )
    assert rows(history.select("valid_from", "valid_to", "listed", "budget")) == [
        (date(2020, 1, 1), date(2020, 1, 3), True, 5),
        (date(2020, 1, 3), date(2020, 1, 9), True, 7),
        (date(2020, 1, 9), None, False, 5),
    ]
