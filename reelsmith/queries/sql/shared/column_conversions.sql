-- Per convertible column of the listed metadata rows: its values, its failures and its narrowest type.
WITH cells AS (
    SELECT *, if(column_name = 'release_date', as_date IS NULL, as_number IS NULL) AS failed FROM ${metadata_values}
),
names AS (
    SELECT unnest([
        'budget', 'popularity', 'revenue', 'runtime', 'vote_average', 'vote_count', 'release_date'
    ]) AS column_name
)
SELECT
    column_name,
    count(text) AS n_values,
    count(*) FILTER (failed) AS n_failed,
    arg_min(text, row_pos) FILTER (failed) AS first_failed,
    CASE
        WHEN n_failed > 0 THEN 'string'
        WHEN column_name = 'release_date' THEN 'date'
        WHEN count(as_integer) = n_values THEN 'bigint'
        ELSE 'double'
    END AS result_type
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
