"""Reconcile infoboxes and metadata into the film catalog.

The metadata is the better structured source and takes precedence for every shared field. The infobox
adds the credits, and is the fallback where the metadata uses 0 for unknown values.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from reelsmith.functions.dates import parse_iso_date
from reelsmith.operators.columns import fallback_on_zero, rename_columns, select_ordered
from reelsmith.operators.filters import drop_nulls, drop_where, within_bounds
from reelsmith.operators.grouping import deduplicate_keep_first
from reelsmith.operators.joins import join_with_suffixes
from reelsmith.plans.infoboxes import clean_infobox
from reelsmith.plans.metadata import clean_metadata

# The columns of the catalog, in order.
CATALOG_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# A page release date after the first cutoff with a metadata date before the second indicates a wrong IMDb link.
RECENT_PAGE_BOUNDS = {"release_date_wiki": date(1996, 1, 1)}
OLD_METADATA_BOUNDS = {"release_date_kaggle": date(1965, 1, 1)}


class MeasureColumns(NamedTuple):
    """The infobox and metadata columns that hold the same measure after the join."""

    infobox: str
    metadata: str


MEASURES = {
    "runtime": MeasureColumns("running_time", "runtime"),
    "budget": MeasureColumns("budget_wiki", "budget_kaggle"),
    "revenue": MeasureColumns("box_office", "revenue"),
}

_METADATA_SUFFIX = "_kaggle"
_SUFFIXES = ("_wiki", _METADATA_SUFFIX)


def join_cleaned_sources(films: DataFrame, cleaned_metadata: DataFrame) -> DataFrame:
    """Join the cleaned sources on ``imdb_id``. Duplicate metadata rows each produce an output row."""
    # Force a sort-merge join: both sides grow with the film count, but after column pruning Spark would broadcast one.
    return join_with_suffixes(
        films, cleaned_metadata.hint("merge"), "imdb_id", _SUFFIXES
    )


def clean_and_join_sources(
    records: DataFrame, metadata: DataFrame, keep_text: Collection[str] = ()
) -> DataFrame:
    """Clean both raw sources and join them with :func:`join_cleaned_sources`."""
    return join_cleaned_sources(
        clean_infobox(records), clean_metadata(metadata, keep_text)
    )


def remove_bad_matches(joined_df: DataFrame) -> DataFrame:
    """Drop rows that match a recent page to an old film. Rows with a missing or unparseable date are kept."""
    is_old = within_bounds({}, OLD_METADATA_BOUNDS)
    if ("release_date_kaggle", "string") in joined_df.dtypes:
        is_old = (
            parse_iso_date(F.col("release_date_kaggle"))
            < OLD_METADATA_BOUNDS["release_date_kaggle"]
        )
    return drop_where(joined_df, within_bounds(RECENT_PAGE_BOUNDS, {}) & is_old)


def reconcile(joined_df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Map the joined sources to the catalog schema, followed by the ``extra`` columns."""
    for measure in MEASURES.values():
        joined_df = fallback_on_zero(joined_df, measure.metadata, measure.infobox)
    column_mapping = {
        col: col.removesuffix(_METADATA_SUFFIX) for col in joined_df.columns
    }
    renamed_df = rename_columns(
        joined_df, {**column_mapping, "id": "kaggle_id", "url": "wikipedia_url"}
    )
    return select_ordered(renamed_df, [*CATALOG_COLUMNS, *extra])


def build_catalog(
    records: DataFrame,
    metadata: DataFrame,
    drop_bad_matches: bool = False,
    keep_text: Collection[str] = (),
) -> DataFrame:
    """Build the film catalog from infobox records and raw metadata. Metadata fields in ``keep_text`` stay strings."""
    joined_df = clean_and_join_sources(records, metadata, keep_text)
    return reconcile(remove_bad_matches(joined_df) if drop_bad_matches else joined_df)


def build_deduplicated_catalog(joined_df: DataFrame) -> DataFrame:
    """Build the catalog deduplicated on ``kaggle_id``, keeping each film's last metadata row."""
    valid_df = drop_nulls(reconcile(joined_df, extra=["row_pos"]), "kaggle_id")
    return deduplicate_keep_first(valid_df, ["kaggle_id"], [desc("row_pos")]).drop(
        "row_pos"
    )
