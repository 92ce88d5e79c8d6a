"""Infobox key definitions and field mappings. Register keys introduced by later crawls here."""

# A page is classified as a film if it has a director and an IMDb link but no episode count. The link contains the film's id.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"
IMDB_ID_PATTERN = r"tt\d{7}"

# Keys that hold the title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Canonical field names mapped to their synonyms, highest precedence first.
SYNONYMS = {
    "Director": ("Directed by",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Country": ("Country of origin",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
    "Release date": ("Released", "Release Date", "Original release"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
}

# Free-text fields parsed into numbers and dates, keyed by output column.
PARSED_FIELDS = {
    "box_office": "Box office",
    "budget": "Budget",
    "release_date": "Release date",
    "running_time": "Running time",
}

# String-or-list fields normalized to arrays, keyed by output column.
LIST_FIELDS = {
    "languages": "Language",
    "companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
