"""An exact similarity join for strings within edit distance 1, using blocking to avoid a cross join.

Two strings that differ by one insertion, deletion or substitution are equal once the edit position
is masked in both. The masked variants of each string serve as blocking keys, and only strings that
share a key are compared. Long strings mask one of a fixed number of segments instead of a single
character, which keeps the cost linear in string length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    floor,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from reelsmith.functions.basics import named
from reelsmith.operators.joins import join_null_safe

_MAX_SEGMENTS = 32

_LEFT_TEXT_COL = "_left_text"
_RIGHT_TEXT_COL = "_right_text"


def _build_blocking_keys(
    df: DataFrame, col: str, exact_keys: Sequence[str]
) -> DataFrame:
    """Build blocking keys for each distinct string, at its own length and for matches one character longer."""
    text = F.col(col)
    text_len = length(text)
    longer_len = F.col("_longer")
    segment = F.col("_stretch")
    n_segments = least(longer_len, lit(_MAX_SEGMENTS))
    start, end = (
        floor(boundary.cast("long") * longer_len / n_segments).cast("int")
        for boundary in (segment, segment + 1)
    )
    signature = xxhash64(
        longer_len, segment, F.left(text, start), F.right(text, longer_len - end)
    )
    return (
        df.select(*map(named, exact_keys), text)
        .distinct()
        .withColumn("_longer", explode(array(text_len, text_len + 1)))
        .filter(longer_len > 0)
        .withColumn("_stretch", explode(sequence(lit(0), n_segments - 1)))
        .select(*map(named, exact_keys), text, signature.alias("_signature"))
    )


def join_within_one_edit(
    left: DataFrame, right: DataFrame, on: str, exact_keys: Sequence[str] = ()
) -> DataFrame:
    """Join rows that match on ``exact_keys`` and whose ``on`` strings are within edit distance 1.

    Returns the other columns of both sides, one copy of ``exact_keys``, and ``distance`` (0 or 1). Nulls
    never match. Duplicate strings are compared once. Each side is scanned twice.
    """
    left = left.withColumnRenamed(on, _LEFT_TEXT_COL)
    right = right.withColumnRenamed(on, _RIGHT_TEXT_COL)
    matches_df = (
        _build_blocking_keys(left, _LEFT_TEXT_COL, exact_keys)
        .join(
            _build_blocking_keys(right, _RIGHT_TEXT_COL, exact_keys),
            [*exact_keys, "_signature"],
        )
        .drop("_signature")
        .distinct()
        .withColumn("distance", levenshtein(_LEFT_TEXT_COL, _RIGHT_TEXT_COL, 1))
        .filter(F.col("distance") >= 0)
    )
    left_matches_df = join_null_safe(left, matches_df, [*exact_keys, _LEFT_TEXT_COL])
    return join_null_safe(left_matches_df, right, [*exact_keys, _RIGHT_TEXT_COL]).drop(
        _LEFT_TEXT_COL, _RIGHT_TEXT_COL
    )
