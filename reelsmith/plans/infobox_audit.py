"""Profile the infoboxes and audit their cleaning for silent data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    is_variant_null,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    min_by,
    posexplode,
    sort_array,
    to_variant_object,
    try_divide,
    when,
)

from reelsmith.functions.basics import stack_rows, literal_strings, quoted
from reelsmith.functions.cells import cell_kind, cell_value, flatten_text
from reelsmith.functions.money import (
    GROUPED_AMOUNT,
    SCALED_AMOUNT,
    collapse_range,
    extract_money,
)
from reelsmith.functions.patterns import matches_pattern, text_shape
from reelsmith.functions.synonyms import canonical_field_name, overriding_key
from reelsmith.operators.columns import is_dense
from reelsmith.operators.filters import drop_nulls, drop_where
from reelsmith.operators.ordering import first_rows, last_rows, slice_rows
from reelsmith.operators.profile import compute_pattern_coverage, union_with_labels
from reelsmith.operators.records import (
    RECORD_COL,
    filter_non_strings,
    explode_records,
    collect_record_keys,
    records_to_table,
)
from reelsmith.operators.sketches import estimate_distinct_count, distinct_sketch
from reelsmith.plans import infoboxes
from reelsmith.plans.infoboxes import ALT_TITLES, PARSERS, resolve_field_cell, text_of
from reelsmith.plans.vocabulary import PARSED_FIELDS, SYNONYMS
from reelsmith.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from reelsmith.sources.targets import Target

WIDE_INFOBOXES = "infoboxes_wide"
DENSE_FILM_FIELDS = "film_fields"

# Formats to measure coverage for: the strict patterns, and the lenient ones that the parsers use.
MONEY_FORMATS = {
    "scaled_strict": r"\$\d+\.?\d*\s*[mb]illion",
    "grouped_strict": r"\$\d{1,3}(?:,\d{3})+",
    "scaled": SCALED_AMOUNT,
    "grouped": GROUPED_AMOUNT,
}
MINUTE_FORMATS = {"minutes_only": r"^\d*\s*minutes$", "minutes_start": r"^\d*\s*m"}
KNOWN_FORMATS = {
    "Box office": MONEY_FORMATS,
    "Budget": MONEY_FORMATS,
    "Running time": MINUTE_FORMATS,
}


def preview_records(raw: DataFrame, n: int = 5, middle_offset: int = 3600) -> DataFrame:
    """Return the first ``n`` raw records, the last ``n``, and ``n`` from ``middle_offset``, with the row index as ``place``."""
    order_by = ["record_pos"]
    positions = raw.select(*order_by)

    def index_rows(df: DataFrame, start: int) -> DataFrame:
        sorted_positions = df.agg(
            sort_array(collect_list("record_pos")).alias("positions")
        )
        indexed = sorted_positions.select(
            posexplode("positions").alias("place", "record_pos")
        )
        return indexed.withColumn("place", F.col("place").cast("long") + start)

    sections = {
        "head": index_rows(first_rows(positions, n, order_by), 0),
        "middle": index_rows(
            slice_rows(positions, middle_offset, middle_offset + n, order_by),
            middle_offset,
        ),
        "tail": index_rows(last_rows(positions, n, order_by), max(raw.count() - n, 0)),
    }
    # Sort only the positions, then fetch the at most 3 * n selected records with a broadcast join.
    selected = broadcast(union_with_labels(sections, "section"))
    return raw.join(selected, "record_pos").select("section", "place", *raw.columns)


def write_wide_table(records: DataFrame, target: Target) -> DataFrame:
    """Write the raw records with one JSON string column per key, and return a profile of those columns."""
    keys = collect_record_keys(records)
    n_rows = target.replace(
        WIDE_INFOBOXES, records_to_table(records, keys, as_json=True)
    )

    wide_df = target.read(WIDE_INFOBOXES)
    column_names = wide_df.columns[len(wide_df.columns) - len(keys) :]
    not_null_sql = ", ".join(f"{quoted(name)} IS NOT NULL" for name in column_names)
    column_stats = (
        wide_df.selectExpr(
            "record_pos",
            f"posexplode(CAST(array({not_null_sql}) AS ARRAY<BOOLEAN>)) AS (place, filled)",
        )
        .groupBy("place")
        .agg(
            count_if("filled").alias("n_filled"),
            expr("min(record_pos) FILTER (WHERE filled) AS first"),
        )
    )
    return column_stats.select(
        literal_strings(keys)[F.col("place")].alias("source_key"),
        literal_strings(column_names)[F.col("place")].alias("column_name"),
        "n_filled",
        (n_rows - F.col("n_filled")).alias("n_null"),
        F.col("first").alias("first_record_pos"),
    )


def write_dense_fields(
    records: DataFrame, target: Target, max_null_share: float = 0.9
) -> DataFrame:
    """Write the deduplicated film records without their sparse fields, and return every field's null count.

    Sparsity is measured on the map entries, so the long tail of rare keys is never expanded into columns.
    """
    derived = {
        ALT_TITLES: to_variant_object(ALT_TITLES),
        "imdb_id": F.col("imdb_id").cast("variant"),
    }
    with_derived = map_concat(
        map_filter(RECORD_COL, lambda key, _: ~key.isin(*derived)),
        map_from_arrays(lit(list(derived)), array(*derived.values())),
    )
    normalized = infoboxes.normalize_records(
        infoboxes.get_deduplicated_film_records(records)
    )
    films, n_rows = materialize_with_count(
        normalized.select("record_pos", with_derived.alias(RECORD_COL)), "films"
    )

    total = lit(n_rows).cast("long")
    field_stats = (
        explode_records(films)
        .groupBy("field")
        .agg(
            total.alias("n_rows"),
            (total - count(cell_value(F.col("cell")))).alias("n_null"),
        )
        .withColumn("kept", is_dense(F.col("n_null"), total, max_null_share))
    )
    # Safe to collect: the number of dense fields is bounded by a constant multiple of the average keys per record.
    dense_fields = sorted(row.field for row in field_stats.filter("kept").collect())
    target.replace(
        DENSE_FILM_FIELDS, records_to_table(films, dense_fields, as_json=True)
    )
    return field_stats


def _select_deduplicated_films(
    records: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Deduplicate the film records, projecting ``columns`` first to avoid shuffling the full record."""
    return infoboxes.deduplicate_films(
        infoboxes.filter_film_records(records).withColumns(columns).drop(RECORD_COL)
    )


def _unpivot_fields(df: DataFrame, fields: list[str], value_col: str) -> DataFrame:
    return df.select(
        "record_pos",
        stack_rows("field", [value_col], {field: [field] for field in fields}),
    )


def find_non_string_cells(records: DataFrame) -> DataFrame:
    """Return the non-string money, date and duration cells of the deduplicated films, with their flattened text."""
    fields = list(PARSED_FIELDS.values())
    cells = _unpivot_fields(
        _select_deduplicated_films(
            records, {field: resolve_field_cell(field) for field in fields}
        ),
        fields,
        "cell",
    )
    cell = F.col("cell")
    return filter_non_strings(cells, "cell").select(
        "record_pos",
        "field",
        cell_kind(cell).alias("kind"),
        array_size(cell.try_cast("array<variant>")).alias("n_items"),
        flatten_text(cell).alias("cell_text"),
    )


def get_money_and_runtime_texts(records: DataFrame) -> DataFrame:
    """Return the money and runtime strings of the deduplicated films, one column per field."""
    return _select_deduplicated_films(
        records, {field: text_of(field) for field in KNOWN_FORMATS}
    )


def compute_format_coverage(records: DataFrame) -> DataFrame:
    """Count the values in the deduplicated films that match each of the :data:`KNOWN_FORMATS`."""
    return compute_pattern_coverage(get_money_and_runtime_texts(records), KNOWN_FORMATS)


def find_unmatched_format_values(records: DataFrame) -> DataFrame:
    """Return the values in the deduplicated films that match no known format, even with money ranges collapsed."""
    texts = drop_nulls(
        _unpivot_fields(
            get_money_and_runtime_texts(records), list(KNOWN_FORMATS), "cell_text"
        ),
        "cell_text",
    )
    text = F.col("cell_text")
    is_minutes = matches_pattern(text, MINUTE_FORMATS["minutes_start"])
    is_money = extract_money(collapse_range(text)).isNotNull()
    return drop_where(
        texts, when(F.col("field") == "Running time", is_minutes).otherwise(is_money)
    )


def profile_parse_failures(records: DataFrame) -> DataFrame:
    """Group the values that fail to parse by text shape, to show which format is worth supporting next."""
    parse_results = {}
    for col, field in PARSED_FIELDS.items():
        parsed = PARSERS[col](F.col(col))
        parse_results[field] = [
            col,
            parsed == 0 if col == "running_time" else parsed.isNull(),
        ]
    texts = records.withColumns(
        {col: text_of(field) for col, field in PARSED_FIELDS.items()}
    )
    cells = texts.select(
        "record_pos", stack_rows("field", ["text", "lost"], parse_results)
    )

    # Successfully parsed values are grouped under a null shape, so the same pass also yields the totals.
    shape_counts = materialize(
        drop_nulls(cells, "text")
        .groupBy("field", when(F.col("lost"), text_shape(F.col("text"))).alias("shape"))
        .agg(
            count("*").alias("n_cells"), min_by("text", "record_pos").alias("example")
        ),
        "shapes",
    )
    field_totals = broadcast(
        shape_counts.groupBy("field").agg(F.sum("n_cells").alias("n_texts"))
    )
    failures = drop_nulls(shape_counts, "shape").join(field_totals, "field")
    return failures.selectExpr(
        "field", "shape", "n_cells", "example", "n_cells / n_texts AS loss_share"
    )


def find_synonym_overwrites(records: DataFrame) -> DataFrame:
    """Find values overwritten by a higher-priority synonym in the same record; ``blanked`` flags overwrites by JSON null."""
    record = F.col(RECORD_COL)
    lost_key = F.col("lost_key")
    lost_value = F.col("lost")
    overridden = map_filter(
        record, lambda key, _: overriding_key(record, key, SYNONYMS).isNotNull()
    )
    overwrites = records.select(
        "record_pos", RECORD_COL, explode(overridden).alias("lost_key", "lost")
    )
    return overwrites.withColumn(
        "winning_key", overriding_key(record, lost_key, SYNONYMS)
    ).select(
        "record_pos",
        "lost_key",
        canonical_field_name(lost_key, SYNONYMS).alias("field"),
        "winning_key",
        flatten_text(lost_value).alias("lost_text"),
        (
            is_variant_null(record[F.col("winning_key")]) & ~is_variant_null(lost_value)
        ).alias("blanked"),
    )


def detect_key_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare raw key frequencies between two crawls, labelling each key ``new``, ``gone`` or ``both``."""
    labels = ("old", "new")
    crawls = drop_nulls(
        union_with_labels(
            {"old": old_df.select(RECORD_COL), "new": new_df.select(RECORD_COL)},
            "crawl",
        ),
        RECORD_COL,
    )
    # Append a null sentinel key to every record, so the maximum key count equals the record count.
    keys = crawls.select(
        "crawl", explode(array_append(map_keys(RECORD_COL), None)).alias("source_key")
    )
    counts, n_records = materialize_with_metric(
        keys.groupBy("source_key").agg(
            *(count_if(F.col("crawl") == side).alias(f"n_{side}") for side in labels)
        ),
        array(*(F.max(f"n_{side}") for side in labels)),
        "key-counts",
    )
    shares = [
        try_divide(f"n_{side}", lit(n)).alias(f"share_{side}")
        for side, n in zip(labels, n_records)
    ]
    status = (
        when(F.col("n_old") == 0, "new")
        .when(F.col("n_new") == 0, "gone")
        .otherwise("both")
    )
    return drop_nulls(counts, "source_key").select("*", *shares, status.alias("status"))


def estimate_field_cardinality(records: DataFrame) -> DataFrame:
    """Return each field's value count and approximate distinct count, to distinguish keys, categories and constants."""
    cells = explode_records(infoboxes.normalize_records(records))
    texts = cells.select("field", flatten_text(F.col("cell")).alias("text"))
    n_values = count("text")
    estimate = estimate_distinct_count(distinct_sketch(F.col("text")), n_values)
    field_stats = texts.groupBy("field").agg(
        n_values.alias("n_values"), estimate.alias("approx_distinct")
    )
    return field_stats.filter("n_values > 0")
