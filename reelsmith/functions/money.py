"""Extract and parse dollar amounts from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from reelsmith.functions.basics import let
from reelsmith.functions.patterns import first_match, replace_matches

# Patterns for the two amount formats ("$1.5 million", "$1,500,000") and the noise to strip: the
# lower bound of a range ("$10–" in "$10–12 million") and citation markers ("[3]").
SCALED_AMOUNT = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED_AMOUNT = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
RANGE_START = r"\$.*[-—–](?![a-z])"
CITATION = r"\[\d+\]\s*"

_AMOUNT = f"{SCALED_AMOUNT}|{GROUPED_AMOUNT}"


def collapse_range(text: Column) -> Column:
    """Replace a range with its upper bound.

    The match is greedy up to the last dash on the line, so a later year range causes the amount to be lost.
    """
    return replace_matches(text, RANGE_START, "$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers and the whitespace after them."""
    return replace_matches(text, CITATION, "")


def extract_money(text: Column) -> Column:
    """Extract the first dollar amount as a string, or null if there is none."""
    return first_match(text, _AMOUNT, ignore_case=True)


def _parse_dollar_amount(amount: Column) -> Column:
    number = regexp_replace(amount, "[^0-9.]", "").try_cast("double")
    return number * when(amount.rlike("[mM]"), 1e6).when(
        amount.rlike("[bB]"), 1e9
    ).otherwise(1.0)


def parse_money(text: Column) -> Column:
    """Parse the dollar amount at the start of ``text``, or return null if there is none.

    A dot is always a decimal point: ``$7.500`` is 7.5, and ``$7.500.000`` is null.
    """
    return let(
        first_match(text, f"^(?:{_AMOUNT})", ignore_case=True), _parse_dollar_amount
    )


def find_dollars(text: Column, citations: bool = False) -> Column:
    """Parse the first dollar amount in free text. Set ``citations`` to allow citation markers inside it."""
    collapsed_text = collapse_range(text)
    return parse_money(
        extract_money(strip_citations(collapsed_text) if citations else collapsed_text)
    )
