"""Test parsing of JSON, semi-structured records and CSV. All inputs, including malformed ones, are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json, transform

from reelsmith.functions.cells import as_list, cell_kind, flatten_text
from reelsmith.functions.csv_text import csv_fields, split_csv_records
from reelsmith.functions.json_text import parse_json_object, split_json_array
from reelsmith.operators.columns import clean_money_column
from reelsmith.operators.records import (
    map_keys_to_column_names,
    explode_records,
    records_to_table,
)
from reelsmith.plans import infoboxes
from tests.support import evaluate, records, rows

ADVERSARIAL_TEXT = st.text(alphabet='"\\{}[],: \n/~u07bBé𠇁', max_size=8)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | ADVERSARIAL_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(ADVERSARIAL_TEXT, inner, max_size=3),
    max_leaves=6,
)


def parse_objects(spark, texts):
    results = evaluate(spark, lambda text: to_json(parse_json_object(text)), texts)
    return [result and json.loads(result) for result in results]


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '"{}"',
        "{",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} x',
        "{}, {}",
        "{}]",
    ]
    assert parse_objects(spark, [" {} ", *invalid]) == [{}, *[None] * len(invalid)]


def test_duplicate_key_keeps_last_value(spark):
    assert parse_objects(spark, ['{"a": 1, "b": 2, "a": null, "A": 3}']) == [
        {"a": None, "b": 2, "A": 3}
    ]


@given(
    st.lists(
        st.dictionaries(ADVERSARIAL_TEXT, JSON_VALUES | st.just("7"), max_size=4),
        min_size=20,
        max_size=20,
    )
)
def test_nested_duplicate_key_does_not_affect_other_cells(spark, objects):
    texts = [
        json.dumps({**cells, "odd": "hole"}).replace('"hole"', '{"k": 1, "k": 2}')
        for cells in objects
    ]
    assert parse_objects(spark, texts) == [
        {**cells, "odd": {"k": 2}} for cells in objects
    ]


def test_cell_with_duplicate_keys_is_parsed_at_any_depth(spark):
    cells = [
        '{"x":1,"x":2,"y":3}',
        '["p",{"x":1,"x":2}]',
        '[[{"x": [{"a": 1, "\\u0061": {"b": [], "b": null}}]}], {}]',
    ]
    texts = [f'{{"cell": {cell}, "n": 1, "n": "]"}}' for cell in cells]
    assert parse_objects(spark, texts) == list(map(json.loads, texts))


def test_split_json_array_preserves_numeric_literals(spark):
    element = '{"a":12345678901234567.25,"b":[1e400,-0.10,7,1E+2],"c":"1.50 \\" 2e3","4.5":true}'
    assert evaluate(spark, split_json_array, [f"[1.5, {element}]"]) == [[None, element]]
    assert (
        evaluate(spark, split_json_array, ["[{1.5: 2}]", "[01.5]", "[1.]", "[1.5.5]"])
        == [None] * 4
    )


@given(
    st.lists(st.lists(JSON_VALUES, max_size=5), min_size=20, max_size=20),
    st.sampled_from([None, 1]),
)
def test_split_json_array_preserves_object_elements(spark, arrays, indent):
    results = evaluate(
        spark, split_json_array, [json.dumps(array, indent=indent) for array in arrays]
    )
    expected = [
        [element if isinstance(element, dict) else None for element in array]
        for array in arrays
    ]
    assert [
        [text and json.loads(text) for text in texts] for texts in results
    ] == expected


def test_split_json_array_does_not_treat_strings_as_objects(spark):
    assert evaluate(spark, split_json_array, ['["{}", "\\u007b}", {}]']) == [
        [None, None, "{}"]
    ]


def test_split_json_array_returns_null_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "null",
        "{}",
        '[{"a": 1}, {"b"',
        '[{"a": 1}',
        "[] x",
        "[], []",
        "[1,]",
        "<html>",
    ]
    assert evaluate(spark, split_json_array, malformed) == [None] * len(malformed)


def test_cell_functions_distinguish_strings_from_lists(spark):
    record = {
        "a": "x",
        "b": ["x", "y"],
        "c": [],
        "d": ["x", None],
        "e": ["x", 1],
        "f": '["x"]',
        "g": 1.5,
        "h": None,
    }
    cell = col("cell")
    cells = explode_records(records(spark, [record]))
    assert rows(
        cells.select("field", cell_kind(cell), as_list(cell), flatten_text(cell))
    ) == [
        ("a", "string", ["x"], "x"),
        ("b", "list", ["x", "y"], "x y"),
        ("c", "list", [], ""),
        ("d", "list", None, None),
        ("e", "list", None, None),
        ("f", "string", ['["x"]'], '["x"]'),
        ("g", "number", None, None),
        ("h", "null", None, None),
    ]


def test_key_with_null_value_counts_as_present(spark):
    pages = [
        {"Director": None, "imdb_link": None},
        {"Director": "A", "imdb_link": "tt0000001", "No. of episodes": None},
        {"director": "A", "imdb_link": "tt0000002"},
    ]
    assert rows(
        infoboxes.filter_film_records(records(spark, pages)).select(
            "record_pos", "imdb_id"
        )
    ) == [(0, None)]


def test_normalize_records_merges_synonyms_and_nests_alternate_titles(spark):
    pages = [
        {"Story by": "A", "Written by": None, "Other": 1},
        {
            "Release date": "a",
            "Release Date": "b",
            "Released": "c",
            "French": ["Le X"],
            "Hangul": None,
        },
    ]
    normalized = infoboxes.normalize_records(records(spark, pages))
    result = rows(
        normalized.select("record_pos", to_json("record"), to_json("alt_titles"))
    )
    assert [
        (json.loads(record), titles and json.loads(titles))
        for _, record, titles in result
    ] == [
        ({"Writer(s)": None, "Other": 1}, None),
        ({"Release date": "c"}, {"French": ["Le X"], "Hangul": None}),
    ]


def test_column_names_are_unique_ignoring_case():
    keys = ["Budget", "budget", "budget 2", "", "?", "record_pos", "ı", "I"]
    names = list(map_keys_to_column_names(keys, taken=["record_pos"]).values())
    assert names == [
        "budget",
        "budget_2",
        "budget_2_2",
        "key",
        "key_2",
        "record_pos_2",
        "ı",
        "i_2",
    ]


@pytest.mark.parametrize("as_json", [True, False])
def test_records_to_table_creates_one_column_per_key(spark, as_json):
    wide_df = records_to_table(
        records(spark, [{"A": "x", "a": ["x"]}, {"A": None, "b.c": 1}, "7"]),
        as_json=as_json,
    )
    assert wide_df.columns == ["record_pos", "a", "a_2", "b_c"]
    json_df = (
        wide_df
        if as_json
        else wide_df.select("record_pos", *map(to_json, wide_df.columns[1:]))
    )
    assert rows(json_df) == [
        (0, '"x"', '["x"]', None),
        (1, None, None, "1"),
        (2, None, None, None),
    ]


def test_records_to_table_allows_reserved_corrupt_record_key(spark):
    assert rows(
        records_to_table(records(spark, [{"_corrupt_record": "x"}]), as_json=True)
    ) == [(0, '"x"')]


def test_clean_money_column_allows_case_only_rename(spark):
    raw = records(spark, [{"Budget": ["$4", "[2]", "million"]}]).select(
        col("record")["Budget"].alias("Budget")
    )
    cleaned = clean_money_column(raw, "Budget", "budget", citations=True)
    assert (cleaned.columns, rows(cleaned)) == (["budget"], [(4e6,)])


def csv_cells(text):
    return transform(split_csv_records(text), csv_fields)


CSV_FILES = st.lists(
    st.lists(st.text(alphabet='",\\ a\n\r𠇁', max_size=5), min_size=1, max_size=4),
    max_size=4,
)


@given(st.lists(CSV_FILES, min_size=20, max_size=20), st.sampled_from(["\n", "\r\n"]))
def test_csv_text_round_trips(spark, files, line_terminator):
    def to_csv_text(csv_rows):
        text = io.StringIO()
        csv.writer(text, lineterminator=line_terminator).writerows(csv_rows)
        return text.getvalue()

    assert evaluate(spark, csv_cells, map(to_csv_text, files)) == files


def test_large_quoted_field_is_not_truncated(spark):
    field = 'a "quoted", line\n' * 100_000
    text = '1,"' + field.replace('"', '""') + '"\n2,x'
    assert evaluate(spark, csv_cells, [text]) == [[["1", field], ["2", "x"]]]
