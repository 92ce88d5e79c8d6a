WITH counts AS (
    SELECT {dtype: typeof(any_value(COLUMNS(*))), n_filled: count(COLUMNS(*)), n_rows: count(*)} FROM ${clean_metadata}
)
SELECT
    column_name,
    replace(lower(found.dtype), 'varchar', 'string') AS data_type,
    found.n_filled,
    found.n_rows - found.n_filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE found)
