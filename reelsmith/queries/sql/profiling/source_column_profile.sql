WITH metadata_counts AS (
    SELECT {dtype: typeof(any_value(COLUMNS(*))), n_filled: count(COLUMNS(*)), n_rows: count(*)} FROM film_metadata
),
rating_counts AS (
    SELECT {dtype: typeof(any_value(COLUMNS(*))), n_filled: count(COLUMNS(*)), n_rows: count(*)}
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating) FROM ratings)
),
findings AS (
    SELECT 'film_metadata' AS source, * FROM (UNPIVOT metadata_counts ON COLUMNS(*) INTO NAME column_name VALUE found)
    UNION ALL
    SELECT 'ratings', * FROM (UNPIVOT rating_counts ON COLUMNS(*) INTO NAME column_name VALUE found)
)
SELECT
    source,
    column_name,
    replace(lower(found.dtype), 'varchar', 'string') AS data_type,
    found.n_filled,
    found.n_rows - found.n_filled AS n_null
FROM findings
