"""Independent DuckDB reference SQL that computes the expected query results from the source tables."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in Path(__file__).with_name("sql").glob("*/*.sql")
}


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` placeholder in ``statement`` with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )


def load_expected_sql(name: str) -> str:
    """Load ``sql/<module>/<name>.sql`` and expand its references into a self-contained statement."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES
