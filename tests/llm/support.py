"""Helpers for generating synthetic text and small document DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "a b doc version found computed score label start node place piece_ids kept_text verdict x.y".split()


def random_words(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def random_text(
    rng: Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))


def make_near_duplicates(rng: Random, n_words: int, n_copies: int) -> list[str]:
    """Return copies of a random text, where copy ``n`` has a unique word at position ``n % n_words``."""
    words = random_words(rng, n_words)
    return [
        " ".join([*words[: n % n_words], f"own{n}", *words[n % n_words + 1 :]])
        for n in range(n_copies)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ids and texts, with extra columns to expose column name collisions in operators."""
    return with_conflicting_columns(table(spark, DOCS_SCHEMA, rows))
