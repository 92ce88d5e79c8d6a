"""Entity resolution for films that cannot be matched by IMDb id alone."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    regexp_replace,
    translate,
    year,
)

from reelsmith.operators.components import connected_components
from reelsmith.operators.joins import left_join_lookup
from reelsmith.operators.near_match import join_within_one_edit
from reelsmith.operators.records import filter_by_keys
from reelsmith.plans import infoboxes
from reelsmith.plans.metadata import clean_metadata
from reelsmith.plans.vocabulary import DIRECTOR_KEYS, LINK_KEY, SERIES_KEY
from reelsmith.scratch import materialize


def normalize_title(title: Column) -> Column:
    """Lowercase ASCII letters and strip a trailing "(film)", a leading "the", and ASCII punctuation and whitespace."""
    lowered = translate(title, ascii_uppercase, ascii_lowercase)
    return regexp_replace(
        regexp_replace(lowered, r" \(film\)\z", ""), r"^the |[\p{ASCII}&&[^a-z0-9]]", ""
    )


def _select_title_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Select ``cols`` and the join keys ``release_year`` and normalized ``title``, dropping rows missing either key."""
    join_keys = [
        year("release_date").alias("release_year"),
        normalize_title(col("title")).alias("title"),
    ]
    return materialize(df.select(*cols, *join_keys), "titles").filter(
        "release_year IS NOT NULL AND title != ''"
    )


def find_title_match_candidates(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fuzzy match film pages without a valid IMDb link to all same-year metadata rows with a title within one edit."""
    pages = filter_by_keys(records, any_of=DIRECTOR_KEYS, none_of=[SERIES_KEY])
    unlinked = pages.filter(
        infoboxes.extract_id(infoboxes.string_of(LINK_KEY)).isNull()
    )
    parsed = infoboxes.with_parsed_fields(unlinked, "release_date").select(
        "*", infoboxes.string_of("title")
    )
    matches = join_within_one_edit(
        _select_title_keys(parsed, "record_pos"),
        _select_title_keys(clean_metadata(metadata), "row_pos", "imdb_id"),
        "title",
        ["release_year"],
    )
    return matches.select(
        "record_pos", "row_pos", "imdb_id", "release_year", "distance"
    )


def cluster_film_records(records: DataFrame) -> DataFrame:
    """Cluster film records that are transitively connected by a shared IMDb id or page URL.

    Returns each record with its ``cluster_id`` (the lowest ``record_pos`` in the cluster) and the cluster's
    ``n_records`` and ``n_ids``.
    """
    films = materialize(infoboxes.get_film_identifiers(records).drop("title"), "films")

    # Collapse records with the same id into one node, so connected components only iterates over URLs linking nodes.
    node_by_id = films.groupBy("imdb_id").agg(F.min("record_pos").alias("node"))
    nodes = left_join_lookup(films, node_by_id, "imdb_id").withColumn(
        "node", coalesce("node", "record_pos")
    )
    nodes = materialize(nodes, "nodes")
    node_urls = nodes.filter("url != ''").select("url", "node").distinct()
    min_node_by_url = node_urls.groupBy("url").agg(F.min("node").alias("first"))
    components = connected_components(
        left_join_lookup(node_urls, min_node_by_url, "url"), "node", "first"
    )

    members = left_join_lookup(nodes, components, "node").withColumn(
        "cluster_id", coalesce("component", "node")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("n_records"),
        count_if(expr("record_pos = node AND imdb_id IS NOT NULL")).alias("n_ids"),
    )
    return left_join_lookup(
        members.select("record_pos", "imdb_id", "cluster_id"),
        cluster_sizes,
        "cluster_id",
    )
