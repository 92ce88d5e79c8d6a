"""Parse dates, timestamps and durations independently of the session time zone and parser policy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from reelsmith.functions.basics import let, literal_map
from reelsmith.functions.patterns import extract_groups, first_match, to_java_regex

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = f"(?:{'|'.join(MONTHS)})"

# Supported date formats, most specific first: "March 14, 2001", "2001-03-14", "March 2001"
# and "2001". Days below 10 match neither full format, so those dates fall back to the year alone.
DATE_PATTERNS = (
    _MONTH + r"\s[123]\d,\s\d{4}",
    r"\d{4}.[01]\d.[123]\d",
    _MONTH + r"\s\d{4}",
    r"\d{4}",
)

# Matches hours with optional minutes ("1h 42m") or minutes alone ("102 min").
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"
DURATION_PARTS = ("hour_part", "minute_part", "plain_minutes")

# Range of a 64-bit nanosecond timestamp. Out-of-range values come from misparsed text or epoch
# milliseconds, and would overflow in pandas and other downstream readers.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"
MAX_EPOCH_SECONDS = 9_223_372_036

_SECONDS_PER_DAY = 86_400


def extract_date(text: Column) -> Column:
    """Extract the first date string, preferring the most specific format that matches at that position."""
    return first_match(text, "|".join(DATE_PATTERNS))


def _normalize_date_text(text: Column) -> Column:
    """Normalize a date string in any supported format to ``yyyy[-M[-d]]``."""
    month_numbers = literal_map(
        {name: str(number) for number, name in enumerate(MONTHS, start=1)}
    )
    month_name = regexp_extract(text, "^[A-Za-z]*", 0)
    year_first = regexp_replace(
        text, to_java_regex(r"^(\d{4}).(\d\d).(\d\d)\z"), "$1-$2-$3"
    )
    reordered = regexp_replace(
        text, to_java_regex(r"^(\w+)\s(?:(\d\d),\s)?(\d{4})\z"), "$3-$1-$2"
    )
    month_first = btrim(
        replace(reordered, month_name, month_numbers[month_name]), lit("-")
    )
    return when(month_name == "", year_first).otherwise(month_first)


def parse_mixed_date(text: Column) -> Column:
    """Parse a date matching one of :data:`DATE_PATTERNS`. A missing month or day defaults to 1.

    Invalid and out-of-range dates become null.
    """
    bounds = [lit(bound).cast("date") for bound in (EARLIEST_DATE, LATEST_DATE)]
    return let(
        let(text, _normalize_date_text).try_cast("date"),
        lambda date: when(date.between(*bounds), date),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces. Other values become null."""
    return regexp_extract(text, r"^ *((?!0000)\d{4}-\d\d-\d\d) *\z", 1).try_cast("date")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ``. Out-of-range values become null."""
    valid_seconds = when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds
    )
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL '1' SECOND") * valid_seconds
    )


def epoch_to_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).try_cast("int"))


def parse_duration_parts(text: Column) -> Column:
    """Parse the first duration into a struct of numeric :data:`DURATION_PARTS`.

    Missing parts default to 0. All parts are null for null input.
    """

    def to_numeric_struct(groups: Column) -> Column:
        numbers = (
            coalesce(groups[part].cast("double"), lit(0.0)).alias(part)
            for part in DURATION_PARTS
        )
        return when(groups.isNotNull(), struct(*numbers))

    return let(
        extract_groups(text, DURATION_PATTERN, DURATION_PARTS), to_numeric_struct
    )


def total_minutes(parts: Column) -> Column:
    """Convert a struct from :func:`parse_duration_parts` to total minutes."""
    # The two formats are mutually exclusive, so the parts of the unmatched one are 0.
    return parts["hour_part"] * 60 + parts["minute_part"] + parts["plain_minutes"]


def parse_minutes(text: Column) -> Column:
    """Return the first duration in minutes, 0 if none is found, or null for null input."""
    return let(parse_duration_parts(text), total_minutes)
