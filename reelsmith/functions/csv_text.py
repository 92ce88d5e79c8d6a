"""Parse CSV text stored in a column, where Spark's file reader cannot be used.

Fields are separated by commas and records by LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes. Backslashes are not escape characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Parser states at the end of a line. LOST is the error state, entered when text follows a closing quote.
BETWEEN_RECORDS, IN_QUOTES, LOST = QUOTING_STATES = range(3)

_UNCLOSED_FIELD = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD = rf'(?:{_UNCLOSED_FIELD}"|[^",][^,]*+)?+'


def quote_state_transitions(line: Column) -> Column:
    """Return the parser state after ``line`` for each initial state in :data:`QUOTING_STATES`."""

    def next_state(text: Column) -> Column:
        complete_pattern = rf"\A{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+\z"
        unclosed_pattern = rf"\A(?:{_COMPLETE_FIELD},)*+{_UNCLOSED_FIELD}\z"
        return (
            when(text.rlike(complete_pattern), BETWEEN_RECORDS)
            .when(text.rlike(unclosed_pattern), IN_QUOTES)
            .otherwise(LOST)
        )

    return array(next_state(line), next_state(concat(lit('"'), line)), lit(LOST))


def split_csv_records(text: Column) -> Column:
    """Split the contents of a CSV file into an array of record strings, skipping empty lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1), _unquote
    )
