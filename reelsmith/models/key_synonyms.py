"""Schema matching: suggest which known field a new key from a later crawl maps to.

Each key has two feature vectors: the character trigrams of its name, and the tokens and format patterns
in its cells. A new key is compared with the keys that the cleaning step already handles by TF-IDF cosine
similarity, so features found in fewer fields weigh more. Co-occurrence separates similar fields such as
budget and box office: a key is not a rename of a field that appears in the same records.

The known keys are a fixed list, so the join fan-out is bounded however common a feature is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    to_json,
    transform,
    xxhash64,
)

from reelsmith.functions.basics import literal_map
from reelsmith.functions.cells import cell_value, flatten_text
from reelsmith.operators.grouping import top_k_per_group
from reelsmith.operators.joins import join_null_safe
from reelsmith.operators.records import RECORD_COL, explode_records
from reelsmith.plans import vocabulary
from reelsmith.plans.infoboxes import ALT_TITLES
from reelsmith.scratch import materialize

NAME_WEIGHT = 0.3
MIN_SCORE = 0.25

_FIELDS = (
    "url",
    "title",
    vocabulary.LINK_KEY,
    *vocabulary.PARSED_FIELDS.values(),
    *vocabulary.LIST_FIELDS.values(),
)
_SINGLE_FIELD_BY_KEY = {
    key: field
    for field in _FIELDS
    for key in (field, *vocabulary.SYNONYMS.get(field, ()))
}
FIELD_BY_KEY = {
    **_SINGLE_FIELD_BY_KEY,
    **dict.fromkeys(vocabulary.ALTERNATE_TITLE_KEYS, ALT_TITLES),
}
KNOWN_FIELDS = (*_FIELDS, ALT_TITLES)

_LATIN_WORD_PATTERN = "[a-zß-ɏ]+"
_OTHER_WORD_PATTERN = r"[\p{L}\p{M}&&[^a]]+"
_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[^\p{L}\p{M}\p{Z}\s]+"


def _extract_content_features(cells: DataFrame) -> DataFrame:
    """Return one row per cell and distinct feature: tokens, with numbers normalized, and each item's format."""
    cell = col("cell")
    cell_text = coalesce(flatten_text(cell, "\n"), to_json(cell_value(cell)))
    formats = split(
        regexp_replace(
            regexp_replace("text", _LATIN_WORD_PATTERN, "a"), _OTHER_WORD_PATTERN, "ω"
        ),
        "\n",
    )
    features = array_union(regexp_extract_all("text", lit(_TOKEN_PATTERN), 0), formats)
    texts = cells.select(
        "key", regexp_replace(lower(cell_text), "[0-9]+", "9").alias("text")
    )
    return texts.select(
        "key", lit("content").alias("view"), explode(features).alias("feature")
    )


def _extract_name_features(keys: DataFrame) -> DataFrame:
    padded = concat(
        lit("^"), regexp_replace(lower("key"), r"[^\p{L}\p{N}]", ""), lit("$")
    )
    trigrams = array_distinct(regexp_extract_all(padded, lit("(?=(...))"), 1))
    return (
        keys.select("key")
        .distinct()
        .select("key", lit("name").alias("view"), explode(trigrams).alias("feature"))
    )


def _compute_cosine_similarities(feature_counts: DataFrame) -> DataFrame:
    """Return, per new ``key`` and ``field``, the maximum name and content cosine similarity over the field's keys."""
    labeled = feature_counts.withColumn("field", literal_map(FIELD_BY_KEY)[col("key")])
    doc_freqs = labeled.groupBy("view", "feature").agg(
        count_distinct("field").alias("n_fields")
    )
    idf = log((len(KNOWN_FIELDS) + 1) / greatest("n_fields", lit(1)))
    weights = join_null_safe(labeled, doc_freqs, ["view", "feature"]).withColumn(
        "weight", col("count") * idf
    )
    weights = materialize(
        weights.select("key", "field", "view", "feature", "weight"), "weights"
    )

    norms = weights.groupBy("key", "view").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    normalized = join_null_safe(weights, norms, ["key", "view"]).withColumn(
        "weight", expr("weight / length")
    )
    new_vectors = normalized.filter("field IS NULL").select(
        "key", "view", "feature", "weight"
    )
    known_vectors = normalized.dropna().selectExpr(
        "key AS known_key", "field", "view", "feature", "weight AS known_weight"
    )
    similarities = (
        join_null_safe(new_vectors, known_vectors, ["view", "feature"])
        .groupBy("key", "known_key", "field", "view")
        .agg(F.round(F.sum(col("weight") * col("known_weight")), 6).alias("cosine"))
    )
    return similarities.groupBy("key", "field").agg(
        expr("max(cosine) FILTER (WHERE view = 'name') AS name_similarity"),
        expr("max(cosine) FILTER (WHERE view = 'content') AS content_similarity"),
    )


def _compute_cooccurrence_rates(new_cells: DataFrame) -> DataFrame:
    """Return, per new ``key`` and known ``field``, the fraction of the key's records that also contain the field."""
    rates = array(
        *(avg(array_contains("fields", field).cast("int")) for field in KNOWN_FIELDS)
    )
    key_stats = new_cells.groupBy("key").agg(
        count("*").alias("n_records"), rates.alias("shares")
    )
    by_field = explode(map_from_arrays(lit(list(KNOWN_FIELDS)), "shares"))
    return key_stats.select(
        "key", "n_records", by_field.alias("field", "share_beside_field")
    )


def suggest_key_synonyms(
    old_records: DataFrame, new_records: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` most similar known fields for each unknown key that appears only in ``new_records``.

    ``score`` ranges from 0 to 1. The top field is marked ``suggested`` if its score is high
    enough to warrant manual review.
    """
    is_known = col("key").isin(*FIELD_BY_KEY)
    old_cells = explode_records(old_records.select(RECORD_COL), "key")
    old_keys = materialize(old_cells.select("key").distinct(), "keys")
    fields = transform(
        map_keys(RECORD_COL), lambda key: literal_map(_SINGLE_FIELD_BY_KEY)[key]
    )
    unknown_cells = explode_records(
        new_records.select(RECORD_COL, array_compact(fields).alias("fields")), "key"
    ).filter(~is_known)
    new_cells = materialize(
        join_null_safe(unknown_cells, old_keys, ["key"], "left_anti"), "new-cells"
    )

    features = _extract_content_features(
        old_cells.filter(is_known).unionByName(new_cells.drop("fields"))
    ).unionByName(
        _extract_name_features(
            old_keys.filter(is_known).unionByName(new_cells.select("key"))
        )
    )
    feature_counts = materialize(
        features.groupBy("key", "view", xxhash64("feature").alias("feature")).count(),
        "features",
    )

    similarity = NAME_WEIGHT * col("name_similarity") + (1 - NAME_WEIGHT) * col(
        "content_similarity"
    )
    candidates = (
        _compute_cooccurrence_rates(new_cells)
        .join(_compute_cosine_similarities(feature_counts), ["key", "field"], "left")
        .fillna(0.0)
    )
    scored = candidates.withColumn(
        "score", F.round(similarity * (1 - col("share_beside_field")), 6)
    )
    top_k = top_k_per_group(
        scored, ["key"], [desc("score"), "field"], k
    ).withColumnRenamed("key", "new_key")
    return top_k.select(
        "new_key",
        "n_records",
        "place",
        "field",
        "name_similarity",
        "content_similarity",
        "share_beside_field",
        "score",
        ((col("place") == 1) & (col("score") >= MIN_SCORE)).alias("suggested"),
    )
