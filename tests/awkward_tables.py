"""Small source tables with dense edge-case coverage. All data, valid or malformed, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime

from reelsmith.plans.vocabulary import LIST_FIELDS, SYNONYMS
from reelsmith.sources.tables import METADATA_FIELDS

LARGE_ID_OFFSET = 2**40

EDGE_CASE_CELLS = [
    None,
    7,
    1.5,
    True,
    [],
    [None],
    ["a", None],
    ["a", 1],
    [["a"]],
    {"a": "b"},
    {},
    "",
    '["a"]',
    "null",
]
MONEY = [
    "$21.5 million",
    "$ 1.5 Billion",
    "$3 millon",
    "$3\xa0million",
    "US$8,250,000",
    "$10–12 million",
    "$10-$12 million",
    "$5 million (re-release)",
    "$5 million (1990–91)",
    "$4 [2] million",
    "$7.500",
    "$7.500.000",
    "$1,200 million",
    "$1,200,300 million",
    "$750",
    "£3 million",
    "$2 million\n(1990–91)",
    "$2 million\r(1990–91)",
    "$0 million",
    "$٣ million",
    "$4. million",
    ["$6 million", "(US)", "$9 million"],
    ["$1.4", "[9]", "million"],
]
DATES = [
    "March 14, 2001",
    "2001-03-14",
    "2001/03/14",
    "March 4, 2001",
    "March 2001",
    "14 March 2001",
    "march 14, 2001",
    "1999 (festival) March 14, 2001",
    "February 30, 2001",
    "9999",
    "TBA",
    "May\xa021,\xa01999",
    "2001-13-14",
    "1677-09-21",
    "1677-09-22",
    "2001003014",
    "1996",
    "1953",
    ["June 1999", "(", "1999-06", ")"],
    "2001-00-10",
]
DURATIONS = [
    "102 minutes",
    "102 min",
    "1 hour 42 minutes",
    "1h 42m",
    "2 hours",
    "1 hour, 30 minutes",
    "1.5 hours",
    "0 min",
    "90–95 minutes",
    "unknown",
    "102 Minutes",
    "95 minutes\n",
    "95 minutes",
    "minutes",
    ["88 minutes", "110 minutes"],
]
NAMES = [
    "Ana Bel",
    " Ana Bel ",
    "Cy Dø",
    ["Ana Bel", "Ana Bel ", "(voice)", " "],
    ["Cy Dø"],
    ['Eo "F"', "Cy Dø"],
]
TITLES = [
    "Night Train",
    "The Night Train",
    "Night Train (film)",
    "Nigt Train",
    "Night Trains",
    "night-train",
    "Nöght Train",
    "𠇁𠂺",
    "𠇁𠇓",
    "A",
    "B",
    "The ",
    "!?",
    "",
    " ",
    "NA",
    "The The",
    "A very long title " * 5,
    "A very long title " * 4 + "A very long tide",
]
FREE_TEXT_VALUES = [
    None,
    "",
    "NA",
    " NA",
    "plain",
    'say "hi", twice',
    "back\\slash\\",
    'ends in \\"',
    "two\nlines",
    "two\r\nlines",
    "\n\nblank lines\n",
    "  padded  ",
    '"',
    '""',
    ",",
    "𠇁 é",
    "#hash",
    "long " * 9000,
]
AMOUNTS = [
    "0",
    "0",
    "0",
    "0.0",
    "100",
    "102",
    " 95 ",
    "1e7",
    "12000000",
    "2.5",
    "0.4",
    ".5",
    "+3.",
    "-20",
    None,
    "",
    "NaN",
]
INVALID_AMOUNTS = [
    "12d",
    "1,500",
    "1e999",
    "Infinity",
    "0x10",
    "1_000",
    "\t5",
    "5\n",
    "٣",
    "9223372036854775808",
]
COUNTS = [
    "12",
    "12.0",
    "1.2e1",
    "12.5",
    "-0",
    "9223372036854775807",
    "9223372036854775808",
    "9007199254740993",
    "NA",
]
ISO_DATES = [
    "2001-03-14",
    "2001-07-01",
    "1999-01-01",
    "1953-08-05",
    "1965-01-01",
    "1995-05-05",
    " 2001-03-14 ",
    "1500-02-28",
    "2019-02-30",
    "2001-3-14",
    "2001",
    "2001-03-14 10:00",
    "0000-01-01",
    "soon",
    "",
    None,
]
GENRES = [
    "[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}]",
    "[{'name': 'drama'}, {'name': 'Noir'}]",
    "[]",
    None,
]
RARE_KEYS = [
    "No. of episodes",
    "French",
    "McCune–Reischauer",
    "McCune-Reischauer",
    "budget",
    "Budget ",
    "Productioncompany",
]
EDGE_CASE_TIMESTAMPS = [None, 0, 1, -1, 9_223_372_036, 9_223_372_037, -(2**63)]
EDGE_CASE_JSON_ELEMENTS = [
    None,
    7,
    "text",
    '{"title": "a string"}',
    ' {"a": 1}',
    [{"title": "nested"}],
    {"title": '{ "{', "url": " {"},
]
RAW_INFOBOXES = [
    "{}",
    "[]",
    "null",
    "7",
    '"{}"',
    "",
    "{",
    "{'title': 'single quotes'}",
    '{"title": "trailing"} text',
    '[{"Director": "In a list", "imdb_link": "tt0000001"}]',
    '{"a": 1}, {"b": 2}',
    ' {"Director": "First", "Budget": "$1 million", "imdb_link": "tt0000098", "Director": "Last", "Budget": null} ',
    '{"Dir\\u0065ctor": null, "imdb_link": "tt0000099", "imdb_id": "own", "alt_titles": 1,'
    ' "record_pos": 2, "": 3, "a.`b": 4, "record": 5, "place": null, "filled": 6, "${x}": 7}',
]
RATING_LINES = [
    None,
    "",
    " ",
    "userId,movieId,rating,timestamp",
    "userId,movieId,rating,timestamp ",
    ",,,",
    "NA,null,NaN,#N/A N/A",
    '"1","2","4","5"',
    "1,2,4.0,5",
    "01,2,4.00,5",
    '"",2,"NA",5',
    "-1,-2,-0.0,-5",
    "-1,-2,0,-5",
    "9223372036854775807,2,7,5",
]
BAD_RATING_LINES = [
    "1,2,3",
    "1,2,3,4,5",
    "1;2;3;4",
    "1, 2,3,4",
    "1,2,.5,4",
    "1,2,3.,4",
    "+1,2,3,4",
    "1.0,2,3,4",
    "1,2,3,2020-01-01",
    "9223372036854775808,2,3,4",
    '""1"",2,3,4',
    '",2,3,4',
    '"1,2",3,4',
    "1,2,3,4\n",
    "1,2,3,4\r",
]


def _random_link_id(rng: random.Random) -> str:
    return f"tt{rng.randrange(100):07d}"


def _random_infobox(rng: random.Random) -> dict:
    def random_cell(candidates: list):
        return rng.choice(EDGE_CASE_CELLS if rng.random() < 0.12 else candidates)

    imdb_id = _random_link_id(rng)
    record = {
        "url": random_cell([f"https://pages.example/{rng.randrange(600)}"]),
        "title": random_cell(TITLES),
        "imdb_link": random_cell(
            [f"/title/{imdb_id}/"] * 5
            + [f"/title/{imdb_id}9/", "/title/tt123/", imdb_id.upper()]
        ),
        "Directed by": random_cell(NAMES),
    }
    pools = {
        "Box office": MONEY,
        "Budget": MONEY,
        "Release date": DATES,
        "Running time": DURATIONS,
    }
    for field, pool in {**dict.fromkeys(LIST_FIELDS.values(), NAMES), **pools}.items():
        keys = [field, *SYNONYMS.get(field, ())]
        record.update(
            {
                key: random_cell(pool)
                for key in keys
                if rng.random() < 0.9 / math.sqrt(len(keys))
            }
        )
    record.update(
        {key: random_cell(TITLES) for key in RARE_KEYS if rng.random() < 0.08}
    )
    return {key: value for key, value in record.items() if rng.random() < 0.95}


def _random_metadata_row(rng: random.Random) -> dict:
    def random_amount() -> str | None:
        return rng.choice(INVALID_AMOUNTS if rng.random() < 0.1 else AMOUNTS)

    return {
        **{field: rng.choice(FREE_TEXT_VALUES[:-1]) for field in METADATA_FIELDS},
        "adult": rng.choice(
            ["False"] * 20
            + ["True", "false", "False ", "", None, "stray, text", "é", "𠇁", "￮"]
        ),
        "video": rng.choice(["False", "False", "True", "true", "", "NA", None]),
        "id": rng.choice([None] + [LARGE_ID_OFFSET + rng.randrange(90)] * 15),
        "imdb_id": rng.choice(
            [None, "", "NA", "0", " tt0000001"] + [_random_link_id(rng)] * 30
        ),
        "title": rng.choice([None, *TITLES]),
        "overview": rng.choice(FREE_TEXT_VALUES),
        "genres": rng.choice(GENRES),
        "release_date": rng.choice(ISO_DATES),
        "vote_average": rng.choice(["7", "8", "NA"]),
        "vote_count": rng.choice(COUNTS),
        **{
            field: random_amount()
            for field in ("budget", "revenue", "runtime", "popularity")
        },
    }


def _random_rating(rng: random.Random) -> tuple:
    def maybe_edge_case(value, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    return (
        maybe_edge_case(
            LARGE_ID_OFFSET + rng.choice([0, rng.randrange(60), rng.randrange(60)]),
            [None, -1],
        ),
        maybe_edge_case(
            LARGE_ID_OFFSET + rng.choice([1, rng.randrange(20), rng.randrange(110)]),
            [None, -(2**63)],
        ),
        maybe_edge_case(
            rng.randint(1, 10) / 2,
            [None, math.nan, math.inf, 0.0, -0.0, 7.0, 3.25, -1.0],
        ),
        maybe_edge_case(
            rng.randrange(1_480_000_000, 1_530_000_000), EDGE_CASE_TIMESTAMPS
        ),
    )


def _random_infobox_files(rng: random.Random) -> list[str | None]:
    def random_element():
        return (
            rng.choice(EDGE_CASE_JSON_ELEMENTS)
            if rng.random() < 0.2
            else {**_random_infobox(rng), "Gross": "$1,000"}
        )

    def random_json_array() -> str:
        elements = [random_element() for _ in range(9)]
        return json.dumps(
            elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    malformed = [None, "", " ", "null", "{}", "<html></html>", "[{'a': 1}]"]
    malformed += [
        random_json_array()[:-1],
        random_json_array()[:400],
        random_json_array() + "]",
        "[],[]",
    ]
    return [
        *malformed,
        "[]",
        " [ ]\n",
        "[null]",
        f"[{RAW_INFOBOXES[-2]}, {{}}]",
        *(random_json_array() for _ in range(12)),
    ]


def _random_metadata_files(rng: random.Random) -> list[str | None]:
    def random_csv() -> str:
        header = [field for field in (*METADATA_FIELDS, "status") if rng.random() < 0.9]
        rng.shuffle(header)
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(10):
            row = _random_metadata_row(rng)
            fields = [row.get(name) for name in header]
            writer.writerow(
                rng.choice([fields] * 8 + [fields[:5], [*fields, "surplus"], [], [""]])
            )
        return buffer.getvalue()

    edge_cases = [
        None,
        "",
        "\n\n",
        "imdb_id",
        "\nimdb_id,id\r\n",
        "IMDB_ID,id\nx,1",
        "id,imdb_id\n1e1,",
    ]
    return [*edge_cases, *(random_csv() for _ in range(14))]


def _random_rating_lines(rng: random.Random) -> list[tuple]:
    def random_line(allow_malformed: bool) -> str | None:
        user_id = LARGE_ID_OFFSET + rng.randrange(20)
        movie_id = LARGE_ID_OFFSET + rng.randrange(20)
        valid_line = f"{user_id},{movie_id},{rng.randint(1, 10) / 2},{rng.choice([1, 1_600_000_000])}"
        edge_cases = (
            BAD_RATING_LINES + RATING_LINES
            if allow_malformed
            else [None, "", ",,,", '"1","2","4","5"']
        )
        return rng.choice(edge_cases) if rng.random() < 0.5 else valid_line

    lines = [
        (LARGE_ID_OFFSET + 3 * file_no, line_no, random_line(file_no in (2, 5)))
        for file_no in range(7)
        for line_no in range(1, 150)
    ]
    return [*lines, (-5, 1, "userId,movieId,rating,timestamp")]


def build_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all seven source tables, in no particular order."""
    rng = random.Random(seed)

    def with_positions(values: list) -> list[tuple]:
        return list(
            zip(
                rng.sample(range(-LARGE_ID_OFFSET, LARGE_ID_OFFSET), len(values)),
                values,
            )
        )

    def random_update() -> dict:
        exported_at = rng.choice(
            [None, *(datetime(2020, 1, day) for day in range(1, 32))]
        )
        valid_fields = (
            {"budget": "5", "popularity": "NA", "release_date": "2001-03-14"}
            if rng.random() < 0.7
            else {}
        )
        row = {**_random_metadata_row(rng), **valid_fields, "exported_at": exported_at}
        return {
            **row,
            "id": rng.choice(
                [None, *range(LARGE_ID_OFFSET + 50, LARGE_ID_OFFSET + 110)]
            ),
        }

    infoboxes = [
        json.dumps(_random_infobox(rng), ensure_ascii=rng.random() < 0.5)
        for _ in range(260)
    ]
    ratings = [_random_rating(rng) for _ in range(3000)]
    return {
        "infoboxes": with_positions(RAW_INFOBOXES + infoboxes + infoboxes[:5]),
        "film_metadata": [
            {"row_pos": pos, **row}
            for pos, row in with_positions(
                [_random_metadata_row(rng) for _ in range(300)]
            )
        ],
        "ratings": ratings + ratings[:100] + [(None, None, None, None)] * 2,
        "metadata_updates": [
            {"row_pos": pos, **row}
            for pos, row in with_positions([random_update() for _ in range(130)])
        ],
        "infobox_files": with_positions(_random_infobox_files(rng)),
        "metadata_files": with_positions(_random_metadata_files(rng)),
        "rating_lines": _random_rating_lines(rng),
    }
