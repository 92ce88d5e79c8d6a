"""Audit the join between the two film sources: how well matched rows agree and which rows are dropped.

Most functions take the matched pairs returned by ``catalog.clean_and_join_sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    covar_pop,
    explode,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reelsmith.functions.basics import is_true, stack_rows, literal_map
from reelsmith.functions.casts import null_if_missing
from reelsmith.functions.cells import as_list, cell_kind
from reelsmith.operators.columns import replace_zero
from reelsmith.operators.distributions import median_per_group, compute_histogram_2d
from reelsmith.operators.filters import (
    filter_column_mismatches,
    drop_nulls,
    filter_bounds,
    is_missing,
    within_bounds,
)
from reelsmith.operators.joins import join_null_safe, left_join_lookup
from reelsmith.operators.outliers import clip_outliers
from reelsmith.operators.profile import (
    count_by_condition,
    profile_constant_columns,
    row_counts,
)
from reelsmith.operators.records import has_keys
from reelsmith.plans import infoboxes
from reelsmith.plans.catalog import (
    MEASURES,
    OLD_METADATA_BOUNDS,
    RECENT_PAGE_BOUNDS,
    join_cleaned_sources,
    reconcile,
)
from reelsmith.plans.metadata import clean_metadata, is_catalog_eligible
from reelsmith.plans.vocabulary import DIRECTOR_KEYS, LINK_KEY, SERIES_KEY
from reelsmith.scratch import materialize

BIN_WIDTHS = {"runtime": 10, "budget": 10**7, "revenue": 10**8, "revenue_zoom": 10**7}
ZOOM_BELOW = 10**9

# Two values are close if they differ by at most 1 / TOLERANCE_DIVISOR of the metadata value.
TOLERANCE_DIVISOR = 20


def compute_filter_funnel(
    records: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the ``n_rows`` remaining after each ``stage``, from the raw sources to the date-validated matches."""
    has_director_and_link = has_keys(DIRECTOR_KEYS, [LINK_KEY])
    parsed = infoboxes.with_parsed_fields(records, "release_date").select(
        "record_pos",
        "release_date",
        infoboxes.extract_id(infoboxes.string_of(LINK_KEY)).alias("imdb_id"),
        has_director_and_link.alias("linked"),
        (has_director_and_link & has_keys(none_of=[SERIES_KEY])).alias("is_film"),
    )
    parsed = materialize(parsed, "pages")
    page_counts = parsed.agg(
        count("*").alias("infobox_raw"),
        count_if("linked").alias("infobox_linked"),
        count_if("is_film").alias("infobox_films"),
        # Wrap the ID in a struct so null counts as a distinct value, consistent with film deduplication.
        count_distinct(when(F.col("is_film"), struct("imdb_id"))).alias("infobox_kept"),
    )
    always_true = lit(True)
    is_plausible = ~is_true(within_bounds(RECENT_PAGE_BOUNDS, OLD_METADATA_BOUNDS))
    pairs = join_cleaned_sources(
        infoboxes.deduplicate_films(parsed.filter("is_film")), clean_metadata(metadata)
    )
    return (
        page_counts.unpivot([], page_counts.columns, "stage", "n_rows")
        .unionByName(
            count_by_condition(
                metadata,
                {"metadata_raw": always_true, "metadata_kept": is_catalog_eligible()},
                "stage",
            )
        )
        .unionByName(
            count_by_condition(
                pairs, {"matched": always_true, "screened": is_plausible}, "stage"
            )
        )
        .unionByName(row_counts({"ratings_raw": ratings}))
    )


def find_title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return pairs where either title is missing or the titles are not exactly equal."""
    return filter_column_mismatches(pairs, "title_wiki", "title_kaggle").select(
        "row_pos", "imdb_id", "title_wiki", "title_kaggle"
    )


def find_missing_titles_and_dates(pairs: DataFrame) -> DataFrame:
    """Return one row for each missing title or release date in each pair."""
    cols = ("title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle")
    checks = stack_rows(
        "column_name", ["missing"], {col: [is_missing(pairs, col)] for col in cols}
    )
    return (
        pairs.select("row_pos", checks, "record_pos", "imdb_id")
        .filter("missing")
        .drop("missing")
    )


def find_bad_date_matches(pairs: DataFrame) -> DataFrame:
    """Return pairs where an incorrect link joins a recent film's page to an old film's metadata."""
    return filter_bounds(pairs, RECENT_PAGE_BOUNDS, OLD_METADATA_BOUNDS).select(
        "row_pos",
        "record_pos",
        "imdb_id",
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
    )


def unpivot_measures(pairs: DataFrame, whole: bool = True) -> DataFrame:
    """Unpivot to one row per pair and ``measure``, with infobox value ``x`` and metadata value ``y``.

    Values are rounded to whole numbers if ``whole`` is set.
    """
    values = pairs.select(
        "row_pos", "imdb_id", stack_rows("measure", ["x", "y"], MEASURES)
    )
    return (
        values.withColumns({"x": F.round("x"), "y": F.round("y")}) if whole else values
    )


def compute_measure_histograms(pairs: DataFrame) -> DataFrame:
    """Compute a 2D histogram of both sources' values per measure, plus a finer one for revenues below a billion."""
    histogram_specs = {
        name: [*measure, lit(True)] for name, measure in MEASURES.items()
    }
    histogram_specs["revenue_zoom"] = [
        *MEASURES["revenue"],
        F.col(MEASURES["revenue"].infobox) < ZOOM_BELOW,
    ]
    points = pairs.select(
        stack_rows("measure", ["x", "y", "shown"], histogram_specs)
    ).filter("shown")
    rounded = points.withColumns({"x": F.round("x"), "y": F.round("y")})
    return compute_histogram_2d(
        rounded, "x", "y", literal_map(BIN_WIDTHS)[F.col("measure")], ["measure"]
    )


def compute_release_year_histogram(pairs: DataFrame) -> DataFrame:
    """Count pairs by infobox release year and metadata release year."""
    histogram = compute_histogram_2d(pairs, "release_date_wiki", "release_date_kaggle")
    return histogram.selectExpr(
        "CAST(x_bin AS INT) AS year_wiki",
        "CAST(y_bin AS INT) AS year_kaggle",
        "n_pairs",
    )


def count_languages(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count pairs by source and language value. Strings and single-element lists are counted separately."""
    cell = infoboxes.resolve_field_cell("Language")
    pages = infoboxes.filter_film_records(records).select(
        "record_pos",
        "imdb_id",
        cell_kind(cell).alias("kind"),
        as_list(cell).alias("languages"),
    )
    pairs = join_cleaned_sources(
        infoboxes.deduplicate_films(pages), clean_metadata(metadata)
    )
    original_language = F.col("original_language")
    cols_by_source = {
        "infobox": ["kind", "languages"],
        "metadata": [
            lit("string"),
            when(original_language.isNotNull(), array(original_language)),
        ],
    }
    kind = (
        when(F.col("languages").isNull(), "missing")
        .otherwise(F.col("kind"))
        .alias("kind")
    )
    values = pairs.select(stack_rows("source", ["kind", "languages"], cols_by_source))
    return values.groupBy("source", kind, "languages").agg(count("*").alias("n_pairs"))


def profile_constant_catalog_columns(pairs: DataFrame) -> DataFrame:
    """Report whether each catalog column and the ``video`` flag is constant across all pairs."""
    return profile_constant_columns(reconcile(pairs, extra=["video"]))


def compute_source_agreement(pairs: DataFrame) -> DataFrame:
    """Compute source coverage, count within tolerance, median ratio and correlation for each measure."""
    values = materialize(
        unpivot_measures(pairs).select("measure", "x", "y"), "measures"
    )
    has_x = is_true(F.col("x") > 0)
    has_y = is_true(F.col("y") > 0)
    x, y = (when(has_x & has_y, F.col(col)) for col in ("x", "y"))
    conditions = {
        "n_both": has_x & has_y,
        "n_infobox_only": has_x & ~has_y,
        "n_metadata_only": ~has_x & has_y,
        "n_neither": ~has_x & ~has_y,
        "n_close": TOLERANCE_DIVISOR * F.abs(x - y) <= y,
    }
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_have_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    totals = values.groupBy("measure").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        correlation.alias("correlation"),
    )
    medians = median_per_group(
        values.withColumn("ratio", try_divide(x, y)),
        "ratio",
        ["measure"],
        "median_ratio",
    )

    measures = pairs.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(MEASURES))).alias("measure")
    )
    report = measures.join(totals, "measure", "left").join(medians, "measure", "left")
    return report.fillna(0, list(conditions)).select(
        "measure", *conditions, "median_ratio", "correlation"
    )


def clip_source_outliers(pairs: DataFrame) -> DataFrame:
    """Find large discrepancies between the sources by clipping outliers in the log ratio of their values."""
    positive_values = unpivot_measures(pairs).filter("x > 0 AND y > 0")
    log_ratios = positive_values.select(
        "measure", "row_pos", log(F.col("x") / F.col("y")).alias("log_ratio")
    )
    return clip_outliers(
        log_ratios, "log_ratio", "measure", list(MEASURES)
    ).withColumnRenamed("pass_no", "round_no")


def get_fallback_provenance(pairs: DataFrame) -> DataFrame:
    """Return the catalog value and its ``origin`` for each pair and measure, flagging unused fallback values."""
    fallback, primary = F.col("x"), F.col("y")
    origin = (
        when(primary != 0, "metadata")
        .when(~is_true(fallback != 0), "unknown")
        .when(primary.isNull(), "unused_backup")
        .otherwise("infobox")
    )
    return unpivot_measures(pairs, whole=False).select(
        "row_pos",
        "measure",
        "imdb_id",
        replace_zero(primary, fallback).alias("final_value"),
        origin.alias("origin"),
    )


def find_unmatched_films(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return unmatched rows from both cleaned sources, noting whether the match is absent or was filtered out."""
    pages = materialize(
        infoboxes.clean_infobox(records).select("record_pos", "imdb_id", "title"),
        "pages",
    )
    metadata_eligibility = metadata.groupBy(
        null_if_missing(F.col("imdb_id")).alias("imdb_id")
    ).agg(F.max(is_catalog_eligible()).alias("listed"))
    is_match_filtered = F.col("listed").isNotNull() & F.col("imdb_id").isNotNull()
    unmatched_pages = (
        join_null_safe(pages, metadata_eligibility, ["imdb_id"], "left")
        .filter(~is_true(F.col("listed")))
        .withColumn(
            "reason",
            when(is_match_filtered, "partner_filtered").otherwise("no_partner"),
        )
        .selectExpr(
            "'infobox' AS source",
            "record_pos AS source_pos",
            "imdb_id",
            "title",
            "reason",
        )
    )
    unmatched_metadata = join_null_safe(
        clean_metadata(metadata), pages.select("imdb_id"), ["imdb_id"], "left_anti"
    )
    return unmatched_pages.union(
        unmatched_metadata.selectExpr(
            "'metadata'", "row_pos", "imdb_id", "title", "'no_partner'"
        )
    )


def find_duplicate_keys(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return film keys that are duplicated within a source, with the number of distinct titles for each."""
    page_keys = infoboxes.get_film_identifiers(records).selectExpr(
        "'infobox_imdb_id' AS key_kind",
        "imdb_id AS key_value",
        "record_pos AS pos",
        "title",
    )
    metadata_key_cols = {
        "metadata_imdb_id": ["imdb_id"],
        "metadata_id": [F.col("id").cast("string")],
    }
    metadata_keys = clean_metadata(metadata).select(
        stack_rows("key_kind", ["key_value"], metadata_key_cols),
        F.col("row_pos").alias("pos"),
        "title",
    )
    return (
        drop_nulls(page_keys.unionByName(metadata_keys), "key_value")
        .groupBy("key_kind", "key_value")
        .agg(
            count("*").alias("n_rows"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count_distinct("title").alias("n_titles"),
        )
        .filter("n_rows > 1")
    )


def find_orphan_ratings(
    records: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return rated films missing from the catalog, with rating count, distinct user count and exclusion reason."""
    pages = (
        infoboxes.filter_film_records(records)
        .select("imdb_id", lit(True).alias("has_page"))
        .distinct()
    )
    metadata_keys = metadata.select(
        "id",
        null_if_missing(F.col("imdb_id")).alias("imdb_id"),
        is_catalog_eligible().alias("listed"),
    )
    film_status = (
        join_null_safe(metadata_keys, pages, ["imdb_id"], "left")
        .groupBy("id")
        .agg(
            F.max("listed").alias("listed"),
            F.max(F.col("listed") & F.col("has_page")).alias("in_catalog"),
        )
    )
    rating_counts = (
        drop_nulls(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users"))
    )
    is_eligible = F.col("listed")
    reason = (
        when(is_eligible, "no_infobox")
        .when(~is_eligible, "filtered_out")
        .otherwise("unknown_film")
    )
    orphans = left_join_lookup(rating_counts, film_status, "movie_id", "id").filter(
        ~is_true(F.col("in_catalog"))
    )
    return orphans.select("movie_id", "n_ratings", "n_users", reason.alias("reason"))
